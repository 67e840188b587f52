"""Landing-area queries over a folder of tables (``export_files``,
``export_lines``, optionally ``header_synonyms`` and ``spot_prices``).

Each function takes the session and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.jobs import unify_landing
from chainlens.operators import levels as lv
from chainlens.operators import pairing as pr
from chainlens.operators import scan as sc
from chainlens.operators.ordering import with_position
from chainlens.plans.landing import DEFAULT_LANDING_DIR, LandingRun
from chainlens.plans.stored import scan_chains
from chainlens.schema import CHAIN_COLUMNS, CHAIN_SCHEMA
from chainlens.session import scratch_path
from chainlens.sinks import read_csv, write_ordered_csv
from chainlens.sources import tables

CHAIN_ORDER = ["symbol", "snapshot_date", "expiry", "strike"]


def landing_run(spark: SparkSession, root: str, with_synonyms: bool = False) -> LandingRun:
    return LandingRun(
        tables.export_files(spark, root),
        tables.export_lines(spark, root),
        DEFAULT_LANDING_DIR,
        tables.header_synonyms(spark, root) if with_synonyms else None,
    )


def _listing(spark: SparkSession, root: str) -> LandingRun:
    """A run for the stages that need no file body."""
    return LandingRun(tables.export_files(spark, root))


def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _listing(spark, root).catalog.select("file_id", "path", "file_name", "modified_at", "size_bytes")


def file_keys(spark: SparkSession, root: str) -> DataFrame:
    return _listing(spark, root).keys.select("file_id", "kind", "raw_ticker", "symbol", "expiry", "snapshot_date")


def clean_dates(spark: SparkSession, root: str) -> DataFrame:
    return _listing(spark, root).keys.select("file_id", "run_date_text", "snapshot_date")


def newest_file(spark: SparkSession, root: str) -> DataFrame:
    return _listing(spark, root).newest.select(
        "symbol", "expiry", "snapshot_date", "kind", "file_id", "n_versions"
    )


def pair_files(spark: SparkSession, root: str) -> DataFrame:
    return _listing(spark, root).pairs


def incomplete_pairs(spark: SparkSession, root: str) -> DataFrame:
    return _listing(spark, root).incomplete


def header_contract(spark: SparkSession, root: str) -> DataFrame:
    return landing_run(spark, root).headers


def header_synonym_contract(spark: SparkSession, root: str) -> DataFrame:
    return landing_run(spark, root, with_synonyms=True).headers


def ragged_files(spark: SparkSession, root: str) -> DataFrame:
    return landing_run(spark, root).ragged


def valid_strikes(spark: SparkSession, root: str) -> DataFrame:
    return landing_run(spark, root).strikes_per_file


def clean_numbers(spark: SparkSession, root: str) -> DataFrame:
    run = landing_run(spark, root)
    return sc.clean_numbers(run.lines, run.keys)


def clean_percents(spark: SparkSession, root: str) -> DataFrame:
    run = landing_run(spark, root)
    return sc.clean_percents(run.lines, run.keys)


def scan_quotes(spark: SparkSession, root: str) -> DataFrame:
    run = landing_run(spark, root)
    return sc.scan_kind(run.lines, run.keys, "quotes").select(
        "file_id", "line_no", "strike", "call_volume", "call_oi", "call_iv", "put_volume", "put_oi", "put_iv"
    )


def scan_greeks(spark: SparkSession, root: str) -> DataFrame:
    run = landing_run(spark, root)
    return sc.scan_kind(run.lines, run.keys, "greeks").select(
        "file_id", "line_no", "strike", "call_iv", "call_delta", "call_gamma", "call_theta", "call_vega",
        "put_iv", "put_delta", "put_gamma", "put_theta", "put_vega",
    )


def invalid_cells(spark: SparkSession, root: str) -> DataFrame:
    return landing_run(spark, root).invalid_cells()


def join_strikes(spark: SparkSession, root: str) -> DataFrame:
    return pr.join_strike_keys(landing_run(spark, root).joined)


def disjoint_pairs(spark: SparkSession, root: str) -> DataFrame:
    return landing_run(spark, root).disjoint


def iv_fallback(spark: SparkSession, root: str) -> DataFrame:
    return pr.iv_fallback(landing_run(spark, root).joined)


def chain_projection(spark: SparkSession, root: str) -> DataFrame:
    return landing_run(spark, root).projected


def unify_chains(spark: SparkSession, root: str) -> DataFrame:
    """The unify job: writes the chain table partitioned by symbol and
    snapshot date, with the incomplete, rejected and disjoint pair reports,
    into a new folder under the shared checkpoint folder and returns the
    chain table read back."""
    return unify_landing(landing_run(spark, root), scratch_path(spark, "unified"), keep_other_partitions=False)


def open_interest_changes(spark: SparkSession, root: str) -> DataFrame:
    """How open interest moved at each strike since the previous snapshot."""
    run = landing_run(spark, root)
    run.freeze()
    return lv.open_interest_changes(run.chains)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return landing_run(spark, root).summary()


def landing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return landing_run(spark, root).quality_report()


def pair_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return landing_run(spark, root).diagnose(tables.diagnosis_requests(spark, root))


def union_chains(spark: SparkSession, root: str) -> DataFrame:
    stored = scan_chains(tables.chain_snapshots(spark, root)).select(*CHAIN_COLUMNS, F.lit("stored").alias("origin"))
    landed = landing_run(spark, root).chains.select(*CHAIN_COLUMNS, F.lit("landing").alias("origin"))
    return stored.unionByName(landed)


def sort_chain(spark: SparkSession, root: str) -> DataFrame:
    chains = landing_run(spark, root).chains
    return with_position(chains, [F.asc_nulls_last(c) for c in CHAIN_ORDER])


def sink_csv(spark: SparkSession, root: str) -> DataFrame:
    """Writes the unified chains as one ordered CSV dataset into a new folder
    under the shared checkpoint folder, then reads it back."""
    target = scratch_path(spark, "chains-csv")
    write_ordered_csv(landing_run(spark, root).chains, target, CHAIN_ORDER)
    return read_csv(spark, target, CHAIN_SCHEMA)

