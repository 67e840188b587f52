"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.storage import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "toward"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b).

    ``component`` is the smallest node that can be reached. Every round points
    each node's larger neighbours at its smallest one, and then its smaller
    neighbours, until only stars are left; the number of rounds grows with the
    logarithm of the longest chain. Links with a null end and self-links
    count for nothing; an empty table gives an empty table.
    """
    current = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("toward"))
        .where("a is not null and b is not null and a <> b")
        .distinct(),
        "links",
    )
    before = _fingerprint(current)
    while True:
        both = current.unionAll(current.select(F.col("toward").alias("node"), F.col("node").alias("toward")))
        low = both.groupBy("node").agg(F.least(F.min("toward"), "node").alias("low"))
        large = (
            both.where("toward > node")
            .join(low, "node")
            .select(F.col("toward").alias("node"), F.col("low").alias("toward"))
            .distinct()
        )
        low = large.groupBy("node").agg(F.min("toward").alias("low"))
        small = large.join(low, "node").where("toward <> low").select(F.col("toward").alias("node"), "low")
        current = stored(small.unionAll(low).distinct().withColumnRenamed("low", "toward"), "links")
        after = _fingerprint(current)
        if after == before:
            roots = current.select("toward").distinct().select("toward", F.col("toward").alias("component"))
            return current.unionAll(roots).withColumnRenamed("toward", "component")
        before = after
