"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, group: str, order: list[str], name: str, buckets: int = 64) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``name``.

    Rows are numbered inside hash buckets of their ``order`` columns, and each
    bucket starts where the earlier ones end, so that no task holds a whole
    group. ``df`` is read twice. Equal rows get different numbers.
    """
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    counts = df.groupBy(group, "_bucket").count()
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return df.join(starts, [group, "_bucket"]).withColumn(name, F.col("_start") + inside).drop("_bucket", "_start")
