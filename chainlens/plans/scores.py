"""Strike scoring job: z-scores, band labels, flags and diagnostics.

``compute_scores`` is the whole job as one plan: aliasing and coercion
(narrow), one aggregation for group statistics, one join back, then bands,
label lookups against the six-row decision slices and flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.operators.ordering import with_position
from chainlens.operators.scoring import score_numeric_rows, scored_rows
from chainlens.operators.signals import add_bands, add_flags, add_labels
from chainlens.schema import CHAIN_KEY, LABEL_FIELDS, SCORE_METRICS, SCORE_REQUIRED, SNAPSHOT_KEY

VOL_SHOCK_SOURCE = "vega_x_oi_proxy"

SHEET_IDENTITY = ["cell_id", "sheet_id"]
SCORE_COLUMNS = (
    ["spot", "strike"]
    + [f"{m}_z" for m in SCORE_METRICS]
    + [f"{m}_{f}" for m in SCORE_METRICS for f in LABEL_FIELDS]
    + ["vol_shock_source"]
)
FLAG_COLUMNS = ["csp_flag", "cc_flag"]
DIAGNOSTIC_COLUMNS = ["dex_total", "net_gex_total", "gex_skew_total", "vega_expo_total", "eps", "m", "window_percent"]


def with_verdicts(scored: DataFrame, labels: DataFrame, window_percent: float | None = None) -> DataFrame:
    """Scored rows with their bands, labels, flags and the parameters used."""
    return add_flags(add_labels(add_bands(scored), labels)).select(
        "*",
        F.lit(VOL_SHOCK_SOURCE).alias("vol_shock_source"),
        F.lit(100).cast("int").alias("m"),
        F.lit(window_percent).cast("double").alias("window_percent"),
    )


def compute_scores(
    sheet: DataFrame,
    labels: DataFrame,
    window_percent: float | None = None,
    include_flags: bool = False,
    include_diagnostics: bool = False,
    identity: list[str] | None = None,
    group: list[str] | None = None,
    reject_by: list[str] | None = None,
) -> DataFrame:
    """The score output: identity, expiry, spot, strike, four z-scores, sixteen
    labels and the provenance tag, optionally with flags and diagnostics.

    By default ``sheet`` holds uploaded sheets. Any other table with the ten
    numeric inputs can be scored too: ``identity`` names its columns to keep,
    ``group`` the columns (``expiry`` or kept ones) within which z-scores are
    taken, and ``reject_by`` those that share a rejection, none meaning the
    whole table."""
    identity = SHEET_IDENTITY if identity is None else identity
    cols = [*identity, "expiry", *SCORE_COLUMNS]
    if include_flags:
        cols += FLAG_COLUMNS
    if include_diagnostics:
        cols += DIAGNOSTIC_COLUMNS
    scored = scored_rows(sheet, window_percent, identity, group, reject_by)
    return with_verdicts(scored, labels, window_percent).select(*cols)


def score_chains(chains: DataFrame, labels: DataFrame) -> DataFrame:
    """Score stored chain rows the way sheets are scored, one group per chain
    (symbol, snapshot_date, expiry): dealer z-scores over the chain's eligible
    strikes and their band labels. A chain holding a negative open interest
    or gamma is left out. ``chains`` carries ``row_id``, the chain key and the
    ten numeric inputs (spot, strike and each side's delta, gamma, open
    interest and vega)."""
    rows = chains.select("row_id", *CHAIN_KEY, *SCORE_REQUIRED)
    scored = score_numeric_rows(rows, group=CHAIN_KEY, reject_by=CHAIN_KEY)
    return with_verdicts(scored, labels).select("row_id", *CHAIN_KEY, *SCORE_COLUMNS)


def score_snapshots(chains: DataFrame, labels: DataFrame, window_percent: float) -> DataFrame:
    """Score chain rows per chain over the strikes within ``window_percent`` of
    the spot, with flags and diagnostics. A symbol and date holding a negative
    open interest or gamma is left out."""
    rows = chains.select(*CHAIN_KEY, *SCORE_REQUIRED)
    scored = score_numeric_rows(rows, window_percent, group=CHAIN_KEY, reject_by=SNAPSHOT_KEY)
    return with_verdicts(scored, labels, window_percent).select(
        *CHAIN_KEY, *SCORE_COLUMNS, *FLAG_COLUMNS, *DIAGNOSTIC_COLUMNS
    )


def sort_scores(scores: DataFrame, sort_by: str = "strike") -> DataFrame:
    """Order score rows with a position: by strike over the whole result
    ('strike') or by distance from spot, then strike ('proximity'); ties
    break on (sheet_id, expiry), nulls last."""
    tail: list[Column] = [F.asc_nulls_last("sheet_id"), F.asc_nulls_last("expiry")]
    if sort_by == "strike":
        order = [F.asc_nulls_last("strike"), *tail]
    elif sort_by == "proximity":
        scores = scores.withColumn("distance", F.abs(F.col("strike") - F.col("spot")))
        order = [F.asc_nulls_last("distance"), F.asc_nulls_last("strike"), *tail]
    else:
        raise ValueError(f"unknown sort: {sort_by!r}")
    return with_position(scores, order)


def flag_summary(scored: DataFrame) -> DataFrame:
    """Per score group, counts of each put and call flag level."""
    def n(flag: str, value: str):
        return F.count_if(F.col(flag) == value).alias(value.lower())

    return scored.groupBy("sheet_id", "expiry").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n("csp_flag", "CSP_OK"),
        n("csp_flag", "CSP_CONDITIONAL"),
        n("csp_flag", "CSP_NO"),
        n("cc_flag", "CC_OK"),
        n("cc_flag", "CC_CONDITIONAL"),
        n("cc_flag", "CC_NO"),
    )
