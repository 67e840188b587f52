"""Accepted pairs, the strike join and the unified chain layout.

The strike join is an inner equi-join of quotes lines and Greeks lines on
(symbol, snapshot_date, expiry, strike): repeated strikes multiply and a
strike in one file only gives no row. The join key includes the strike, so
even the widest index chains spread across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.operators.catalog import PAIR_KEY as PAIR_KEY_ORDER
from chainlens.operators.catalog import pair_id
from chainlens.operators.scan import body_cells, kind_fields, parse_both_layouts
from chainlens.schema import CHAIN_COLUMNS, CHAIN_KEY

PAIR_COLUMNS = ["symbol", "expiry", "snapshot_date", "pair_id"]


VERDICT_COLUMNS = ["passes", "is_ragged", "n_kept"]


def pair_verdicts(by_key: DataFrame) -> DataFrame:
    """Complete pairs with the header and width verdicts of both files.

    ``by_key`` comes from ``chain_files`` carrying ``VERDICT_COLUMNS``.
    """
    q, g = F.col("quotes_file"), F.col("greeks_file")
    both = by_key.where(q.isNotNull() & g.isNotNull())
    headers_pass = F.coalesce(q.getField("passes") & g.getField("passes"), F.lit(False))
    any_ragged = F.coalesce(q.getField("is_ragged") | g.getField("is_ragged"), F.lit(False))
    return both.select(
        *PAIR_KEY_ORDER,
        pair_id().alias("pair_id"),
        q.getField("file_id").alias("quotes_file_id"),
        g.getField("file_id").alias("greeks_file_id"),
        F.coalesce(q.getField("n_kept"), F.lit(0)).cast("long").alias("n_quote_strikes"),
        F.coalesce(g.getField("n_kept"), F.lit(0)).cast("long").alias("n_greek_strikes"),
        headers_pass.alias("headers_pass"),
        any_ragged.alias("any_ragged"),
        (headers_pass & ~any_ragged).alias("accepted"),
    )


def pair_members(pairs: DataFrame) -> DataFrame:
    """Two rows per pair: each file with its kind and the pair's key."""
    return pairs.select(
        *PAIR_COLUMNS,
        F.inline(
            F.array(
                F.struct(F.col("quotes_file_id").alias("file_id"), F.lit("quotes").alias("kind")),
                F.struct(F.col("greeks_file_id").alias("file_id"), F.lit("greeks").alias("kind")),
            )
        ),
    )


def accepted_strike_lines(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Parsed strike lines of both files of every accepted pair, from one
    scan of the line table and one join to the pair members."""
    return parse_both_layouts(body_cells(lines, pair_members(accepted)), keep=PAIR_COLUMNS)


def strike_sides(strike_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The quotes lines and the Greeks lines of ``accepted_strike_lines``."""
    return (
        kind_fields(strike_lines, "quotes", keep=PAIR_COLUMNS),
        kind_fields(strike_lines, "greeks", keep=PAIR_COLUMNS),
    )


def join_strikes(quotes: DataFrame, greeks: DataFrame) -> DataFrame:
    """Every quotes line paired with every Greeks line of equal strike in the
    same pair. Both sides' parsed fields are kept under ``q_`` / ``g_``."""
    q = quotes.select(
        *CHAIN_KEY,
        "pair_id",
        "strike",
        *[F.col(c).alias(f"q_{c}") for c in quotes.columns if c not in CHAIN_KEY + ["pair_id", "strike"]],
    )
    g = greeks.select(
        *CHAIN_KEY,
        "strike",
        *[F.col(c).alias(f"g_{c}") for c in greeks.columns if c not in CHAIN_KEY + ["pair_id", "strike"]],
    )
    return q.join(g, [*CHAIN_KEY, "strike"], "inner")


def join_strike_keys(joined: DataFrame) -> DataFrame:
    return joined.select(
        *CHAIN_KEY,
        "strike",
        F.col("q_file_id").alias("quotes_file_id"),
        F.col("q_line_no").alias("quotes_line_no"),
        F.col("g_file_id").alias("greeks_file_id"),
        F.col("g_line_no").alias("greeks_line_no"),
    )


def iv_fallback(joined: DataFrame) -> DataFrame:
    """Per side, the Greeks IV when present (0 counts), else the quotes IV."""

    def source(side: str):
        return (
            F.when(F.col(f"g_{side}_iv").isNotNull(), F.lit("greeks"))
            .when(F.col(f"q_{side}_iv").isNotNull(), F.lit("quotes"))
        )

    return joined.select(
        F.col("q_file_id").alias("quotes_file_id"),
        F.col("q_line_no").alias("quotes_line_no"),
        F.col("g_line_no").alias("greeks_line_no"),
        F.coalesce("g_call_iv", "q_call_iv").alias("call_iv"),
        F.coalesce("g_put_iv", "q_put_iv").alias("put_iv"),
        source("call").alias("call_iv_source"),
        source("put").alias("put_iv_source"),
    )


def chain_projection(joined: DataFrame) -> DataFrame:
    """Joined strike rows in the unified chain layout, unrounded: Greeks from
    the Greeks line, volume and open interest from the quotes line, IV with
    fallback; spot and vanna are empty."""
    null = F.lit(None).cast("double")
    sources = {
        "spot": null,
        "call_delta": F.col("g_call_delta"),
        "call_gamma": F.col("g_call_gamma"),
        "call_theta": F.col("g_call_theta"),
        "call_oi": F.col("q_call_oi"),
        "call_volume": F.col("q_call_volume"),
        "call_iv": F.coalesce("g_call_iv", "q_call_iv"),
        "call_vanna": null,
        "put_delta": F.col("g_put_delta"),
        "put_gamma": F.col("g_put_gamma"),
        "put_theta": F.col("g_put_theta"),
        "put_oi": F.col("q_put_oi"),
        "put_volume": F.col("q_put_volume"),
        "put_iv": F.coalesce("g_put_iv", "q_put_iv"),
        "put_vanna": null,
        "call_vega": F.col("g_call_vega"),
        "put_vega": F.col("g_put_vega"),
    }
    return joined.select(
        *[F.col(c) if c in CHAIN_KEY + ["strike"] else sources[c].alias(c) for c in CHAIN_COLUMNS]
    )


def disjoint_pairs(accepted: DataFrame, processed_keys: DataFrame) -> DataFrame:
    """Accepted pairs that share no strike, with each file's strike-line count."""
    return accepted.join(processed_keys, CHAIN_KEY, "left_anti").select(
        *CHAIN_KEY, "pair_id", "n_quote_strikes", "n_greek_strikes"
    )
