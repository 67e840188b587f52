"""Numeric column helpers: NaN handling and half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.functions.text import col_of

DECIMALS = 3


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that no comparison or aggregate sees it."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def round_half_even(c: Column | str, decimals: int = DECIMALS) -> Column:
    """Round half to even at ``decimals`` places as ``rint(x * 10^d) / 10^d``.

    This matches NumPy's rounding of binary doubles (Spark's ``round`` and
    ``bround`` work on the decimal expansion and differ on values such as
    0.5015). NaN becomes null and -0.0 becomes 0.0.
    """
    scale = float(10**decimals)
    return F.rint(nan_to_null(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def round_floats(df: DataFrame, decimals: int = DECIMALS) -> DataFrame:
    """Round every floating-point column of ``df``; other columns are kept."""
    doubles = set(double_columns(df))
    return df.select(
        *[
            round_half_even(F.col(c), decimals).cast("double").alias(c) if c in doubles else F.col(c)
            for c in df.columns
        ]
    )


def nulls_for_nan(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating-point column."""
    doubles = set(double_columns(df))
    return df.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns])


def sum_or_zero(c: Column | str) -> Column:
    """Sum skipping nulls, 0 when nothing was summed."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0.0))
