"""Scoring stored chains equals scoring the same rows uploaded as sheets,
one sheet per chain, through the sheet scorer (which is checked against SQL
elsewhere)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainlens.operators.spot import with_spot
from chainlens.plans.scores import compute_scores
from chainlens.queries import stored
from chainlens.schema import CHAIN_KEY, SCORE_REQUIRED
from chainlens.sources import tables
from tests.compare import diff, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chain_scores_equal_sheet_scores(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = stored.chain_scores(spark, root)

    priced = with_spot(stored.scan_chains(spark, root), tables.spot_prices(spark, root))
    sheet = priced.select(
        F.col("row_id").alias("cell_id"),
        F.xxhash64(*CHAIN_KEY).alias("sheet_id"),
        F.lit(0).alias("row_no"),
        F.date_format("expiry", "yyyy-MM-dd").alias("expiry"),
        *[F.col(c).cast("string").alias(c) for c in SCORE_REQUIRED],
    )
    want = compute_scores(sheet, tables.band_labels(spark, root)).drop("sheet_id")
    got_cols = got.drop("symbol", "snapshot_date").withColumnRenamed("row_id", "cell_id")
    assert got_cols.columns == want.columns
    assert got.count() > 0 or folder == "odd"
    assert not diff(spark_rows(got_cols), spark_rows(want))
