"""Readers for the Parquet tables a landing run works from.

A folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT_FILES = "export_files"
EXPORT_LINES = "export_lines"
SPOT_PRICES = "spot_prices"
CHAIN_SNAPSHOTS = "chain_snapshots"
SCORE_SHEETS = "score_sheets"
DIAGNOSIS_REQUESTS = "diagnosis_requests"
BAND_LABELS = "band_labels"
HEADER_SYNONYMS = "header_synonyms"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def export_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file seen in the landing area: id, path, name, times, size."""
    return read_table(spark, root, EXPORT_FILES)


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per text line of a landing file: file_id, line_no, text."""
    return read_table(spark, root, EXPORT_LINES)


def spot_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SPOT_PRICES)


def chain_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHAIN_SNAPSHOTS)


def score_sheets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SCORE_SHEETS)


def diagnosis_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DIAGNOSIS_REQUESTS)


def band_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BAND_LABELS)


def header_synonyms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HEADER_SYNONYMS)
