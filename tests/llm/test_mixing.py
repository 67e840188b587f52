"""Source mixing: targets by hand, and what each source gives."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from chainlens.llm import queries
from chainlens.llm.mixing import mix_sources, source_targets


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Hand out the budget by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, budget = {}, share * sum(sizes.values())
    while True:
        open_ones = [s for s in names if s not in target]
        part = (budget - sum(target.values())) / sum(weight[s] for s in open_ones) if open_ones else 0
        above = [s for s in open_ones if part * weight[s] >= most * sizes[s]]
        target |= {s: most * sizes[s] for s in above}
        if not above:
            return target | {s: part * weight[s] for s in open_ones}


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 900, "é": 50, "z": 0, None: 400}, {"a": 10}, {"a": 0, "b": 0}, {"B": 5, "a": 1000, "c": 5, "d": 7, "e": 9},
])
def test_targets_share_the_budget_by_weight(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 1.5, 2).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(plain_targets(sizes))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_source_meets_its_target(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text").collect()
    size = {d.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in docs}
    source = {d.doc_id: d.source for d in docs}
    totals = {s: sum(size[i] for i in size if source[i] == s) for s in source.values()}
    targets = plain_targets(totals)
    rows = queries.mixed_sources(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(size)
    taken = dict.fromkeys(totals, 0)
    for r in rows:
        assert (r.size, r.source_size, r.target) == (size[r.doc_id], totals[source[r.doc_id]], pytest.approx(targets[source[r.doc_id]]))
        assert r.taken in [size[r.doc_id] * times for times in (0, 1, 2)]
        taken[source[r.doc_id]] += r.taken
    for s, total in taken.items():
        assert abs(total - targets[s]) <= max(size[i] for i in size if source[i] == s) / 2 + 1e-6
    assert sorted(map(tuple, rows)) == sorted(map(tuple, queries.mixed_sources(spark, root).collect()))


def test_better_documents_come_first_and_odd_rows_count(spark, make_docs):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "x").alias("source"), F.lit("w").alias("text"), F.lit(7).alias("key")
    )
    quality = F.when(F.col("doc_id") % 4 < 2, 1.0).otherwise(0.25)
    mixed = mix_sources(rows, F.lit(1), quality, weights=(1,), share=0.5).groupBy((F.col("doc_id") % 4 < 2).alias("good")).agg(F.sum("times").alias("n"))
    taken = {r.good: r.n for r in mixed.collect()}
    assert taken[True] + taken[False] == 2000 and taken[True] > 1.8 * taken[False]
    nulls = make_docs([None, "", "a"]).withColumn("source", F.lit(None).cast("string")).unionAll(
        make_docs(["a"], first=2).withColumn("source", F.lit(None).cast("string"))
    )
    assert mix_sources(nulls, F.coalesce(F.length("text"), F.lit(0))).count() == 4
    assert mix_sources(nulls.limit(0), F.lit(1)).collect() == []
