"""Sinks by exact round trip and global orders by brute force.

The order checks walk the rows by position and check that the sort columns
never decrease; the sink checks compare what was written and read back with
the rows computed without writing.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from chainlens.jobs import unify_landing, write_scores
from chainlens.operators.ordering import with_position
from chainlens.queries import landing, scores, stored
from tests.compare import diff, spark_rows

FOLDERS = ["sf0.001", "odd"]


def _sort_key(values):
    """Ascending with nulls last, as a Python tuple key."""
    return tuple((v is None, v if v is not None else 0) for v in values)


def _assert_ordered(rows, key_fields):
    positions = [r["position"] for r in rows]
    assert sorted(positions) == list(range(1, len(rows) + 1))
    by_position = sorted(rows, key=lambda r: r["position"])
    keys = [_sort_key([r[f] for f in key_fields]) for r in by_position]
    assert all(a <= b for a, b in zip(keys, keys[1:]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_sort_chain_is_a_total_order_of_the_chain_rows(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    ordered = landing.sort_chain(spark, root)
    _assert_ordered(ordered.collect(), ["symbol", "snapshot_date", "expiry", "strike"])
    chains = landing.landing_run(spark, root).chains
    assert not diff(spark_rows(ordered.drop("position")), spark_rows(chains))


@pytest.mark.parametrize("folder", FOLDERS)
def test_sort_strike_and_proximity(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _assert_ordered(scores.sort_strike(spark, root).collect(), ["strike", "sheet_id", "expiry"])
    _assert_ordered(scores.sort_proximity(spark, root).collect(), ["distance", "strike", "sheet_id", "expiry"])
    assert scores.sort_strike(spark, root).count() == scores.strike_scores(spark, root).count()


def test_with_position_over_odd_rows_spanning_partitions(spark):
    # Made-up rows: ties, nulls and a hot value spread over many partitions.
    rows = [(i % 3 if i % 7 else None, float(i % 5)) for i in range(500)] + [(1, 2.0)] * 200
    df = spark.createDataFrame(rows, "a int, b double").repartition(13)
    ordered = with_position(df, [F.asc_nulls_last("a"), F.asc_nulls_last("b")])
    _assert_ordered(ordered.collect(), ["a", "b"])
    assert not diff(spark_rows(ordered.drop("position")), spark_rows(df))


@pytest.mark.parametrize("folder", FOLDERS)
def test_sink_csv_round_trip_with_header_and_order(spark, data_dir, folder, tmp_path):
    root = f"{data_dir}/{folder}"
    back = landing.sink_csv(spark, root)
    chains = landing.landing_run(spark, root).chains
    assert back.columns == chains.columns
    assert not diff(spark_rows(back), spark_rows(chains))


def test_unify_job_writes_chains_and_reports(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    target = str(tmp_path / "unified")
    run = landing.landing_run(spark, root)
    back = unify_landing(run, target)
    fresh = landing.landing_run(spark, root)
    assert not diff(spark_rows(back), spark_rows(fresh.chains))
    incomplete = spark.read.parquet(f"{target}/reports/incomplete_pairs")
    disjoint = spark.read.parquet(f"{target}/reports/disjoint_pairs")
    rejected = spark.read.parquet(f"{target}/reports/rejected_pairs")
    assert incomplete.count() == fresh.incomplete.count()
    assert not diff(spark_rows(disjoint), spark_rows(fresh.disjoint))
    expected_rejected = fresh.pair_verdicts.where(~F.col("accepted")).count()
    assert rejected.count() == expected_rejected
    assert {r[0] for r in rejected.select("pair_status").distinct().collect()} <= {"bad_header", "ragged"}


def test_score_writer_keeps_empty_labels_and_nulls(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    computed = scores._scores(spark, root)
    target = str(tmp_path / "scores")
    back = write_scores(computed, target, json_target=target + "-json")
    assert not diff(spark_rows(back), spark_rows(computed))
    records = [json.loads(ln) for p in glob.glob(f"{target}-json/part-*") for ln in open(p)]
    assert len(records) == computed.count()
    assert all(set(r) == set(computed.columns) for r in records)


def test_exposure_jobs_read_back_what_they_computed(spark, data_dir):
    root = f"{data_dir}/odd"
    assert not diff(spark_rows(stored.exposure_report(spark, root)), spark_rows(stored._exposure_report(spark, root)))
    assert not diff(spark_rows(stored.priced_exposures(spark, root)), spark_rows(stored.priced_chains(spark, root)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_union_chains_keeps_every_row(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    union = landing.union_chains(spark, root)
    n_stored = stored.scan_chains(spark, root).count()
    n_landing = landing.landing_run(spark, root).chains.count()
    counts = {r["origin"]: r["count"] for r in union.groupBy("origin").count().collect()}
    assert counts.get("stored", 0) == n_stored
    assert counts.get("landing", 0) == n_landing
