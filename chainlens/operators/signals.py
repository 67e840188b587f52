"""Bands, labels and trade flags derived from dealer z-scores.

Everything here is a ``when`` chain or a join with the small decision table,
so scoring stays inside generated code with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.schema import LABEL_FIELDS, SCORE_METRICS

N_BANDS = 6


def z_band(z: Column) -> Column:
    """Six asymmetric bands: z <= -2, <= -1.5, <= -0.75, < 0.75, < 1.5, else 5
    (there is no separate band above 2); null for a null score."""
    return (
        F.when(z.isNull(), F.lit(None))
        .when(z <= -2, F.lit(0))
        .when(z <= -1.5, F.lit(1))
        .when(z <= -0.75, F.lit(2))
        .when(z < 0.75, F.lit(3))
        .when(z < 1.5, F.lit(4))
        .otherwise(F.lit(5))
        .cast("int")
    )


def add_bands(df: DataFrame) -> DataFrame:
    return df.select("*", *[z_band(F.col(f"{m}_z")).alias(f"{m}_band") for m in SCORE_METRICS])


def add_labels(df: DataFrame, labels: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Look up the four label fields of each metric's band; a null score
    gives four empty strings.

    The decision table is unique on (metric, band) and filtered to one metric
    and the six bands before each join, so each broadcast side holds at most
    six rows.
    """
    for m in metrics or SCORE_METRICS:
        table = labels.where((F.col("metric") == m) & F.col("band").between(0, N_BANDS - 1)).select(
            F.col("band").cast("int").alias(f"{m}_band"),
            *[F.col(f).alias(f"_{m}_{f}") for f in LABEL_FIELDS],
        )
        df = df.join(F.broadcast(table), f"{m}_band", "left")
        df = df.select(
            *[c for c in df.columns if not c.startswith(f"_{m}_")],
            *[
                F.when(F.col(f"{m}_z").isNull(), F.lit("")).otherwise(F.coalesce(F.col(f"_{m}_{f}"), F.lit(""))).alias(
                    f"{m}_{f}"
                )
                for f in LABEL_FIELDS
            ],
        )
    return df


def _cmp(c: Column) -> Column:
    """A comparison with a null score is false."""
    return F.coalesce(c, F.lit(False))


def _levels(prefix: str) -> tuple[str, str, str]:
    return f"{prefix}_NO", f"{prefix}_CONDITIONAL", f"{prefix}_OK"


def _step_down(level: Column, prefix: str) -> Column:
    no, cond, ok = _levels(prefix)
    return F.when(level == ok, F.lit(cond)).otherwise(F.lit(no))


def put_flag(dex: Column, gex: Column, skew: Column, vol: Column) -> Column:
    """Cash-secured-put flag from the four z-scores."""
    no, cond, ok = _levels("CSP")
    any_null = dex.isNull() | gex.isNull() | skew.isNull() | vol.isNull()
    calm = _cmp(dex >= 0) & _cmp(gex >= 0)
    base = (
        F.when(
            _cmp(dex <= -1.5) | _cmp(gex <= -1.5) | _cmp(vol >= 1.5) | (_cmp(vol <= -2) & ~calm), F.lit(no)
        )
        .when(any_null, F.lit(cond))
        .otherwise(F.lit(ok))
    )
    return (
        F.when(_cmp(skew <= -1.5), _step_down(base, "CSP"))
        .when((base == cond) & _cmp(skew >= 0.75), F.lit(ok))
        .otherwise(base)
    )


def call_flag(dex: Column, gex: Column, skew: Column, vol: Column) -> Column:
    """Covered-call flag from the four z-scores."""
    no, cond, ok = _levels("CC")
    any_null = dex.isNull() | gex.isNull() | skew.isNull() | vol.isNull()
    base = (
        F.when(_cmp(dex >= 1.5) | _cmp(vol >= 1.5), F.lit(no))
        .when(_cmp(gex <= -1.5) | any_null, F.lit(cond))
        .otherwise(F.lit(ok))
    )
    return (
        F.when(_cmp(skew >= 1.5), _step_down(base, "CC"))
        .when((base == cond) & _cmp(skew <= -0.75), F.lit(ok))
        .otherwise(base)
    )


def add_flags(df: DataFrame) -> DataFrame:
    z = [F.col(f"{m}_z") for m in SCORE_METRICS]
    return df.select("*", put_flag(*z).alias("csp_flag"), call_flag(*z).alias("cc_flag"))
