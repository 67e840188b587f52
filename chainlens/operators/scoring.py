"""Dealer-exposure scoring of uploaded score sheets.

Rows are grouped by (sheet_id, expiry), a null expiry forming its own group.
Group statistics (masked mean and population deviation of four metrics,
plus totals) come from one ``groupBy`` aggregation, which combines map-side,
and are joined back to the rows. A hot group therefore never lands whole in
one task: the aggregate shuffles partial rows and the join back is a
broadcast when the group table is small, or a sort-merge join that adaptive
skew handling splits when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.numeric import sum_or_zero
from chainlens.functions.text import parse_plain_number, parse_ymd_date
from chainlens.schema import CONTRACT_MULTIPLIER, SCORE_ALIASES, SCORE_METRICS, SCORE_REQUIRED

GROUP = ["sheet_id", "expiry"]
ID_COLUMNS = ["cell_id", "sheet_id", "row_no"]
SCORE_INPUTS = ["expiry"] + SCORE_REQUIRED


class MissingColumnsError(ValueError):
    """Raised when a score input lacks required columns."""


def resolve_aliases(sheet: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename alias columns to canonical names; the first alias present wins.
    Values stay as they are. Fails naming every missing required column."""
    keep = [c for c in (ID_COLUMNS if keep is None else keep) if c in sheet.columns]
    present = {c: c for c in sheet.columns}
    lowered = {c.lower(): c for c in sheet.columns}
    chosen: dict[str, str] = {}
    for canonical, aliases in SCORE_ALIASES.items():
        for alias in aliases:
            if alias in present:
                chosen[canonical] = present[alias]
                break
        else:
            for alias in aliases:
                if alias.lower() in lowered:
                    chosen[canonical] = lowered[alias.lower()]
                    break
    missing = [c for c in SCORE_REQUIRED if c not in chosen]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))
    expiry = F.col(chosen["expiry"]).cast("string") if "expiry" in chosen else F.lit(None).cast("string")
    return sheet.select(
        *keep,
        expiry.alias("expiry"),
        *[F.col(chosen[c]).cast("string").alias(c) for c in SCORE_REQUIRED],
    )


def coerce_required(resolved: DataFrame) -> DataFrame:
    """Expiry as a yyyy-MM-dd date and the ten required columns as doubles;
    junk becomes null (commas and '%' are not removed)."""
    other = [c for c in resolved.columns if c not in SCORE_INPUTS]
    return resolved.select(
        *other,
        parse_ymd_date("expiry").alias("expiry"),
        *[parse_plain_number(c).alias(c) for c in SCORE_REQUIRED],
    )


def negative_inputs(df: DataFrame) -> Column:
    """True when any open interest or gamma of the row is below zero; missing
    values pass."""
    checks = [F.coalesce(F.col(c) < 0, F.lit(False)) for c in ("call_oi", "put_oi", "call_gamma", "put_gamma")]
    return checks[0] | checks[1] | checks[2] | checks[3]


def domain_check(coerced: DataFrame) -> DataFrame:
    """Per sheet: rows with a negative open interest or gamma, and whether the
    sheet is rejected for it. Missing values pass."""
    return coerced.groupBy("sheet_id").agg(
        F.count_if(negative_inputs(coerced)).alias("n_negative")
    ).select("sheet_id", "n_negative", (F.col("n_negative") > 0).alias("rejected"))


def sheet_rejections(coerced: DataFrame) -> DataFrame:
    """Per rejected sheet, its cells of negative open interest and of negative gamma."""
    def negative_cells(kind: str) -> Column:
        cells = [F.coalesce((F.col(f"{side}_{kind}") < 0).cast("long"), F.lit(0)) for side in ("call", "put")]
        return F.sum(cells[0] + cells[1])

    counts = coerced.groupBy("sheet_id").agg(
        negative_cells("oi").alias("n_negative_oi"), negative_cells("gamma").alias("n_negative_gamma")
    )
    return counts.where((F.col("n_negative_oi") > 0) | (F.col("n_negative_gamma") > 0))


def delta_ok() -> Column:
    return F.coalesce(
        F.col("call_delta").between(0.0, 1.0) & F.col("put_delta").between(-1.0, 0.0), F.lit(False)
    )


def in_window(window_percent: float | None) -> Column:
    """Strike within ``window_percent`` (a fraction) of spot; always true
    without a window; false when strike or spot is missing."""
    if window_percent is None:
        return F.lit(True)
    return F.coalesce(
        F.abs(F.col("strike") - F.col("spot")) <= F.col("spot") * F.lit(float(window_percent)), F.lit(False)
    )


def moneyness(df: DataFrame) -> DataFrame:
    """At-the-money tolerance and call/put signs by strike against spot."""
    spot, strike = F.col("spot"), F.col("strike")
    eps = F.when(spot.isNotNull(), F.greatest(F.lit(0.0001) * spot, F.lit(0.01)))
    sign_call = (
        F.when(spot.isNull() | strike.isNull(), F.lit(None))
        .when(F.abs(spot - strike) < F.col("eps"), F.lit(0))
        .when(spot > strike, F.lit(1))
        .otherwise(F.lit(-1))
        .cast("int")
    )
    return df.withColumn("eps", eps).withColumn("sign_call", sign_call).withColumn(
        "sign_put", (-F.col("sign_call")).cast("int")
    )


def dealer_metrics(df: DataFrame) -> DataFrame:
    """Signed dealer delta, gamma, skew and vega exposures; a missing input
    gives a missing result (nothing is zero-filled)."""
    m = F.lit(float(CONTRACT_MULTIPLIER))
    df = moneyness(df)
    return df.select(
        "*",
        (-F.col("call_delta") * F.col("call_oi") * m).alias("call_dex"),
        (-F.col("put_delta") * F.col("put_oi") * m).alias("put_dex"),
        (F.col("sign_call").cast("double") * F.col("call_gamma") * F.col("call_oi") * m).alias("call_gex"),
        (F.col("sign_put").cast("double") * F.col("put_gamma") * F.col("put_oi") * m).alias("put_gex"),
        (-F.col("call_vega") * F.col("call_oi") * m).alias("call_vega_expo"),
        (-F.col("put_vega") * F.col("put_oi") * m).alias("put_vega_expo"),
    ).select(
        "*",
        (F.col("call_dex") + F.col("put_dex")).alias("dex"),
        (F.col("call_gex") + F.col("put_gex")).alias("gex"),
        (F.col("put_gex") - F.col("call_gex")).alias("gex_skew"),
        (F.col("call_vega_expo") + F.col("put_vega_expo")).alias("vega_expo"),
    ).withColumn("vol_shock", F.col("vega_expo"))


def eligibility(window_percent: float | None = None) -> dict[str, Column]:
    """Per metric: the value may enter its z-score."""
    w = in_window(window_percent)
    return {
        "dex": F.col("dex").isNotNull() & delta_ok() & w,
        "gex": F.col("gex").isNotNull() & w,
        "gex_skew": F.col("gex_skew").isNotNull() & w,
        "vol_shock": F.col("vol_shock").isNotNull() & w,
    }


def measured_rows(rows: DataFrame, window_percent: float | None = None) -> DataFrame:
    """Numeric score inputs with their dealer metrics and eligibility masks."""
    rows = dealer_metrics(rows).withColumn("delta_ok", delta_ok())
    return rows.select("*", *[e.alias(f"{m}_eligible") for m, e in eligibility(window_percent).items()])


def accepted_rows(sheet: DataFrame, window_percent: float | None = None) -> DataFrame:
    """Measured rows of non-rejected sheets, without group statistics."""
    rows = coerce_required(resolve_aliases(sheet))
    rejected = rows.where(negative_inputs(rows)).select("sheet_id").distinct()
    return measured_rows(rows, window_percent).join(rejected, "sheet_id", "left_anti")


def scored_rows(
    sheet: DataFrame,
    window_percent: float | None = None,
    identity: list[str] | None = None,
    group: list[str] | None = None,
    reject_by: list[str] | None = None,
) -> DataFrame:
    """Coerced rows of non-rejected sheets with their dealer metrics, masks
    and the group statistics needed for z-scores and totals. ``identity``
    names the columns kept beside the score inputs."""
    return score_numeric_rows(coerce_required(resolve_aliases(sheet, identity)), window_percent, group, reject_by)


def score_numeric_rows(
    rows: DataFrame,
    window_percent: float | None = None,
    group: list[str] | None = None,
    reject_by: list[str] | None = None,
) -> DataFrame:
    """Rows that already hold the ten numeric score inputs, scored within
    ``group`` (default: sheet and expiry; null group values form their own
    group). Every row of a ``reject_by`` scope (default: the sheet) holding a
    negative open interest or gamma is dropped; an empty ``reject_by`` makes the
    whole table one scope."""
    group = GROUP if group is None else group
    reject_by = ["sheet_id"] if reject_by is None else reject_by
    rows = measured_rows(rows, window_percent)
    if not reject_by:
        rows = rows.withColumn("whole_table", F.lit(True))
        group, reject_by = [*group, "whole_table"], ["whole_table"]

    stats_aggs = [F.count_if(negative_inputs(rows)).alias("group_negative")]
    for m in SCORE_METRICS:
        masked = F.when(F.col(f"{m}_eligible"), F.col(m))
        stats_aggs += [
            F.avg(masked).alias(f"{m}_mean"),
            F.stddev_pop(masked).alias(f"{m}_sd"),
            F.min(masked).alias(f"{m}_min"),
            F.max(masked).alias(f"{m}_max"),
        ]
    stats_aggs += [
        sum_or_zero("dex").alias("dex_total"),
        sum_or_zero("gex").alias("net_gex_total"),
        sum_or_zero("gex_skew").alias("gex_skew_total"),
        sum_or_zero("vega_expo").alias("vega_expo_total"),
    ]
    stats = rows.groupBy(*group).agg(*stats_aggs)
    # A scope is rejected when any of its groups holds a negative input; this
    # second aggregation runs over the (small) group table only.
    rejected = stats.groupBy(*reject_by).agg(F.max(F.col("group_negative") > 0).alias("scope_rejected"))
    stats = stats.join(
        rejected.select(*[F.col(c).alias(f"_r_{c}") for c in reject_by], "scope_rejected"),
        [stats[c].eqNullSafe(F.col(f"_r_{c}")) for c in reject_by],
    ).where(~F.col("scope_rejected")).drop(*[f"_r_{c}" for c in reject_by], "scope_rejected")
    renamed = stats.select(*[F.col(c).alias(f"_g_{c}") for c in group], *[c for c in stats.columns if c not in group])
    joined = rows.join(
        renamed, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group], "inner"
    ).drop(*[f"_g_{c}" for c in group])
    return joined.select("*", *[zscore(m).alias(f"{m}_z") for m in SCORE_METRICS])


def zscore(metric: str) -> Column:
    """Population z-score over the group's eligible rows; 0 for every eligible
    row when those values are all equal; null for ineligible rows."""
    x = F.col(metric)
    mean, sd = F.col(f"{metric}_mean"), F.col(f"{metric}_sd")
    constant = (F.col(f"{metric}_min") == F.col(f"{metric}_max")) | (sd == 0)
    return F.when(
        F.col(f"{metric}_eligible"), F.when(constant, F.lit(0.0)).otherwise((x - mean) / sd)
    )


def chain_totals(scored: DataFrame) -> DataFrame:
    """One row per score group with its four totals."""
    return scored.select(*GROUP, "dex_total", "net_gex_total", "gex_skew_total", "vega_expo_total").dropDuplicates(
        GROUP
    )
