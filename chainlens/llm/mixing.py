"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key whose rate is its quality, so documents
of higher quality tend to come first in their source. A source gives all its
documents once for each whole time that its target holds its size, and then the
first ones by key up to what is left of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.storage import stored

# Keys are counted in this many steps per source; only the step in which a target ends is sorted.
STEPS = 1 << 13
MIN_QUALITY = 0.1


def plain_share(text: Column) -> Column:
    """Share of a text's characters that are neither digits nor symbols, as a
    quality weight from ``MIN_QUALITY`` to 1; an empty or null text has 1."""
    marks = F.length(text) - F.length(F.translate(text, "0123456789#*$%&|<>{}[]=_~^@/\\+", ""))
    share = 1 - marks / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share, F.lit(1.0)), F.lit(MIN_QUALITY))


def draw_key(seed: int, quality: Column, *identity: Column) -> Column:
    """Exponential variable of rate ``quality`` that seed and identity decide."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / quality


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``target`` of each source of ``sizes`` (source, source_size).

    The targets share ``share`` times the total size by weight; ``weights``
    repeat over the sources by code point, null last. A target stops at ``most``
    times its source's size, and the others share the rest by weight. The windows
    hold one row for each source."""
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1
    )
    rated = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    rated = rated.withColumn("reach", F.col("most") / F.col("weight"))
    everyone = Window.partitionBy()
    # Sources fill up in order of reach: each one is offered its part of what the earlier ones leave.
    order = Window.orderBy("reach", F.asc_nulls_last("source"))
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everyone) * F.lit(float(share))
    offer = (total - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    level = F.max(F.when(F.col("offer") < F.col("reach"), F.col("offer"))).over(everyone)
    return rated.withColumn("offer", offer).withColumn("level", level).select(
        "source", "source_size", F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")).alias("target")
    )


def mix_sources(
    documents: DataFrame,
    size: Column,
    quality: Column | None = None,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document (doc_id, source, text).

    Returns doc_id, size, source, source_size, target and times. The last
    document of a source is taken if at least half of it lies within the target,
    so a source misses its target by half a document at most. Runs with one seed
    agree. Null sources form one source; documents of size 0 are taken like
    others and add nothing. Repeated rows are separate documents. An empty table
    gives no rows."""
    quality = plain_share(F.col("text")) if quality is None else quality
    # A source's name as a join key that is never null.
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    drawn = documents.select(
        "doc_id", "source", name.alias("name"), size.cast("long").alias("size"),
        draw_key(seed, quality, F.col("doc_id"), F.col("text")).alias("key"),
    )
    step = F.least((STEPS * (1 - F.exp(-F.col("key")))).cast("int"), F.lit(STEPS - 1))
    drawn = stored(drawn.withColumn("step", step), "mix-keys")

    steps = drawn.groupBy("name", "source", "step").agg(F.sum("size").alias("step_size"))
    sizes = steps.groupBy("source").agg(F.sum("step_size").alias("source_size"))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (
        source_targets(sizes, weights, share, most)
        .select(name.alias("name"), "source_size", "target", rounds.alias("rounds"))
        .withColumn("left", F.col("target") - F.col("rounds") * F.col("source_size"))
    )
    up_to = F.sum("step_size").over(Window.partitionBy("name").orderBy("step"))
    ends = (
        steps.select("name", "step", "step_size", up_to.alias("up_to"))
        .join(targets, "name")
        .groupBy("name", "source_size", "target", "rounds", "left")
        .agg(F.min(F.when(F.col("up_to") > F.col("left"), F.struct("step", (F.col("up_to") - F.col("step_size")).alias("before")))).alias("end"))
    )
    placed = drawn.join(ends, "name")
    in_order = Window.partitionBy("name", "step").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("end.before") + F.sum("size").over(in_order) - F.col("size") / 2
    last = placed.where("step = end.step").withColumn("more", (middle <= F.col("left")).cast("long"))
    others = placed.where("end is null or step <> end.step").withColumn(
        "more", F.coalesce(F.col("step") < F.col("end.step"), F.lit(False)).cast("long")
    )
    return others.unionByName(last).select(
        "doc_id", "size", "source", "source_size", "target", (F.col("rounds") + F.col("more")).alias("times")
    )
