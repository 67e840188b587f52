"""Weighted rendezvous hashing of record keys over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _distance(key: Column, shard: int, weight: float) -> Column:
    """Exponential variable of rate ``weight`` that key and shard number decide."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The nearest shard of ``key``; each shard gets keys in proportion to its
    weight. One more shard takes keys only into itself, and a change of one
    weight moves keys only to or from that shard. Equal keys share a shard, as
    do all null keys."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    key = F.coalesce(key.cast("string"), F.lit(""))
    nearest = F.array_min(
        F.array(*[F.struct(_distance(key, i, w).alias("distance"), F.lit(i).alias("shard")) for i, w in enumerate(weights)])
    )
    return nearest["shard"]


def write_shards(records: DataFrame, key_column: str, weights: Sequence[float], path: str) -> None:
    """Write ``records`` as one Parquet folder per shard; large shards are
    written by several tasks. ``path`` must not exist."""
    placed = records.withColumn("shard", rendezvous_shard(F.col(key_column), weights))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
