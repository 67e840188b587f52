"""Landing-file catalog: listing, name keys, newest versions and pairs.

All of these work on the file listing (one row per file), which is tiny next
to the line table; their shuffles carry file rows, never lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.text import clean_symbol, parse_mdy_date, parse_ymd_date
from chainlens.schema import GREEKS_NAME_PATTERN, QUOTES_NAME_PATTERN

PAIR_KEY = ["symbol", "expiry", "snapshot_date"]

QUOTES_MARKER = "-options-exp-"
GREEKS_MARKER = "-volatility-greeks-exp-"
KINDS = ["quotes", "greeks"]


def file_catalog(files: DataFrame, landing_dir: str) -> DataFrame:
    """CSV files directly in ``landing_dir``: the path is the folder followed
    by the name, and the name ends in '.csv' exactly. Subfolders and other
    endings are left out; empty files stay."""
    folder = landing_dir if landing_dir.endswith("/") else landing_dir + "/"
    return files.where(
        (F.col("path") == F.concat(F.lit(folder), F.col("file_name"))) & F.col("file_name").endswith(".csv")
    ).select("file_id", "path", "file_name", "modified_at", "size_bytes", *(
        ["arrived_at"] if "arrived_at" in files.columns else []
    ))


def _whole(pattern: str) -> str:
    return "(?i)^" + pattern + "$"


def file_keys(catalog: DataFrame) -> DataFrame:
    """Kind and chain key of every catalog file whose name has a vendor shape.

    The quotes shape is tried first. ``symbol`` is the cleaned ticker;
    ``expiry`` and ``snapshot_date`` are null when the name holds an
    impossible calendar date. Names of other shapes give no row.
    """
    name = F.col("file_name")
    lower = F.lower(name)
    quotes, greeks = _whole(QUOTES_NAME_PATTERN), _whole(GREEKS_NAME_PATTERN)
    # A whole-name match implies the kind marker and the '.csv' ending, so
    # these literal checks are exact pre-filters that spare the backtracking
    # regular expression on names of the other kind.
    csv = lower.endswith(".csv")
    maybe_quotes = csv & lower.contains(QUOTES_MARKER)
    maybe_greeks = csv & lower.contains(GREEKS_MARKER)
    kind = F.when(maybe_quotes & name.rlike(quotes), F.lit("quotes")).when(
        maybe_greeks & name.rlike(greeks), F.lit("greeks")
    )

    def group(i: int):
        return F.when(
            F.col("kind") == "quotes", F.regexp_extract(name, quotes, i)
        ).otherwise(F.regexp_extract(name, greeks, i))

    keyed = catalog.withColumn("kind", kind).where(F.col("kind").isNotNull())
    return keyed.select(
        "file_id",
        "kind",
        group(1).alias("raw_ticker"),
        clean_symbol(group(1)).alias("symbol"),
        parse_ymd_date(group(2)).alias("expiry"),
        parse_mdy_date(group(3)).alias("snapshot_date"),
        group(3).alias("run_date_text"),
        "path",
        "modified_at",
        *(["arrived_at"] if "arrived_at" in catalog.columns else []),
    )


def chain_files(keyed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per chain key with the newest file of each kind, in one
    aggregation over the file rows.

    For each kind, ``<kind>_file`` is a struct of ``file_id`` and the
    ``carry`` columns of the latest-modified file (ties go to the greatest
    path), or null when the key has no file of that kind, and
    ``<kind>_versions`` counts the key's files of that kind. Files with an
    impossible expiry or run date are left out. Header validity plays no part
    in the choice: a newer bad file still hides older good ones.
    """
    carry = carry or []
    dated = keyed.where(F.col("expiry").isNotNull() & F.col("snapshot_date").isNotNull())
    aggs = []
    for kind in KINDS:
        mine = F.col("kind") == kind
        aggs += [
            F.max_by(
                F.when(mine, F.struct("file_id", *carry)), F.when(mine, F.struct("modified_at", "path"))
            ).alias(f"{kind}_file"),
            F.count_if(mine).alias(f"{kind}_versions"),
        ]
    return dated.groupBy(*PAIR_KEY).agg(*aggs)


def newest_files(by_key: DataFrame) -> DataFrame:
    """The latest-modified file per chain key and kind, with its version count."""
    entries = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.col(f"{kind}_file.file_id").alias("file_id"),
                F.col(f"{kind}_versions").alias("n_versions"),
            )
            for kind in KINDS
        ]
    )
    return by_key.select(*PAIR_KEY, F.inline(entries)).where(F.col("file_id").isNotNull())


def pair_id(symbol="symbol", expiry="expiry", snapshot_date="snapshot_date"):
    return F.concat_ws(
        "_",
        F.col(symbol),
        F.date_format(F.col(expiry), "yyyy-MM-dd"),
        F.date_format(F.col(snapshot_date), "yyyy-MM-dd"),
    )


def with_pair_columns(by_key: DataFrame) -> DataFrame:
    return by_key.select(
        "*",
        F.col("quotes_file.file_id").alias("quotes_file_id"),
        F.col("greeks_file.file_id").alias("greeks_file_id"),
    )


def pair_files(by_key: DataFrame) -> DataFrame:
    """Chain keys that have both kinds, with a readable pair id."""
    both = with_pair_columns(by_key).where(
        F.col("quotes_file_id").isNotNull() & F.col("greeks_file_id").isNotNull()
    )
    return both.select(*PAIR_KEY, pair_id().alias("pair_id"), "quotes_file_id", "greeks_file_id")


def incomplete_pairs(by_key: DataFrame) -> DataFrame:
    """Chain keys that have only a quotes file or only a Greeks file."""
    chosen = with_pair_columns(by_key)
    return chosen.where(
        F.col("quotes_file_id").isNull() != F.col("greeks_file_id").isNull()
    ).select(
        *PAIR_KEY,
        F.when(F.col("quotes_file_id").isNotNull(), F.lit("quotes")).otherwise(F.lit("greeks")).alias(
            "present_kind"
        ),
        F.coalesce("quotes_file_id", "greeks_file_id").alias("file_id"),
    )
