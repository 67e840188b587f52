"""Global orderings that expose a 1-based position column.

A global sort is a range exchange followed by a per-partition sort, so no
task holds more than its range. Positions then come from per-partition row
counts: the sorted data is checkpointed to the session's checkpoint folder
(fixing its partitions), each partition's count is aggregated into a table
with one row per partition, and a running sum of those counts gives every
partition its offset. No window runs over all rows and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.session import require_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1..n following ``order``; ties take any order."""
    require_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition of the sorted data, a bounded side to broadcast.
    joined = tagged.join(F.broadcast(offsets), "_part")
    local = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + local + F.lit(1)).cast("long").alias(name)
    )
