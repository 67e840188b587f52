"""Runnable jobs: compute a result and write it where the caller says.

Each job writes its outputs under a target folder given by the caller and
returns the main output read back from storage, with an explicit schema.
Reading back cuts the lineage of a long plan (the landing run joins, pairs
and parses before it writes) at a durable copy on shared storage, so a lost
executor recomputes from the written files, not from the raw exports.

Layouts:

* unify: ``chains/`` partitioned by symbol and snapshot_date, plus
  ``reports/incomplete_pairs``, ``reports/rejected_pairs`` and
  ``reports/disjoint_pairs``;
* exposure report: one folder per symbol and snapshot_date;
* landed scores: ``scores/`` and ``reports/rejected_snapshots``;
* priced exposures: one folder per symbol, snapshot_date and expiry;
* priced folder: ``exposures/`` like that, and the pair reports of the unify job
  with ``reports/unpriced_chains``;
* scored sheets: ``csv/`` with one folder per sheet, ``json/`` and
  ``reports/rejected_sheets``;
* strike scores: one CSV dataset with a header and, if asked, JSON Lines.

Partitioned writes replace only the partitions present in the new result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators.pairing import disjoint_pairs
from chainlens.operators.partitions import mark_empty, touched_partitions, without_markers
from chainlens.operators.scoring import coerce_required, negative_inputs, sheet_rejections
from chainlens.operators.spot import with_spot
from chainlens.operators.volatility import volatility_range, volatility_summaries
from chainlens.plans.landing import LandingRun
from chainlens.plans.scores import compute_scores, score_snapshots
from chainlens.plans.stored import exposure_table
from chainlens.schema import CHAIN_KEY, CHAIN_SCHEMA, LABEL_FIELDS, SCORE_METRICS, SNAPSHOT_KEY
from chainlens.sinks import read_csv, read_json_lines, read_partitioned, write_json_lines, write_partitioned
from chainlens.sources.csv_folders import read_score_sheets, read_spot_prices
from chainlens.sources.landing_folder import list_landing_files, read_landing_lines
from chainlens.sources.stored_folder import read_stored_chains

REJECTED_STATUSES = ("bad_header", "ragged")
# Landed chains are scored over the strikes within this share of the spot.
LANDED_WINDOW = 0.02


def _join(target: str, *parts: str) -> str:
    return "/".join([target.rstrip("/"), *parts])


def unify_landing(run: LandingRun, target: str, keep_other_partitions: bool = True) -> DataFrame:
    """Landing folder to the unified chain table, written partitioned by
    symbol and snapshot_date, with the incomplete, rejected and disjoint pair
    reports beside it. Returns the written chain table.

    With ``keep_other_partitions``, each symbol and date that a file of this
    run names holds exactly this run's rows afterwards. One left without rows
    keeps a marker row with a null strike, which the result leaves out.

    The per-file verdicts and parsed strike lines are stored once and shared
    by the chain table and the reports; the reports take the processed chain
    keys from the written table instead of joining strikes again."""
    spark = run.files.sparkSession
    run.freeze()
    chains_path = _join(target, "chains")
    rows = mark_empty(run.chains, touched_partitions(run.keys)) if keep_other_partitions else run.chains
    write_partitioned(rows, chains_path, SNAPSHOT_KEY, keep_other_partitions=keep_other_partitions)
    chains = without_markers(read_partitioned(spark, chains_path, CHAIN_SCHEMA))
    _report_pairs(run, chains.select(*CHAIN_KEY).distinct(), target)
    return chains


def _report_pairs(run: LandingRun, processed: DataFrame, target: str) -> None:
    """Write the incomplete, rejected and disjoint pairs of a run whose chains
    in ``processed`` have rows."""
    rejected = run.pair_status(processed).where(F.col("pair_status").isin(*REJECTED_STATUSES))
    reports = {"incomplete_pairs": run.incomplete, "rejected_pairs": rejected, "disjoint_pairs": disjoint_pairs(run.accepted, processed)}
    for name, rows in reports.items():
        rows.write.mode("overwrite").parquet(_join(target, "reports", name))


def open_landing_folder(spark: SparkSession, folder: str) -> LandingRun:
    """A run over the CSV files directly in ``folder``: any path that the session
    can read, relative ones included. Fails if none is a vendor export."""
    run = LandingRun(list_landing_files(spark, folder), read_landing_lines(spark, folder), folder)
    if run.keys.isEmpty():
        raise FileNotFoundError(f"no vendor exports in {folder!r}")
    return run


def unify_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """``unify_landing`` over a folder of vendor exports. A rerun replaces each
    symbol and date that the files name, and keeps all others."""
    return unify_landing(open_landing_folder(spark, folder), target)


def price_folder(spark: SparkSession, folder: str, prices_file: str, target: str) -> DataFrame:
    """Exposures and ranks of a folder of vendor exports, priced with the spots
    in a CSV file and written one output per chain.

    A chain without an accepted spot gives no rows and is listed in
    ``reports/unpriced_chains``. A rerun replaces the chains that it prices and
    keeps all others. Returns all rows at the target."""
    run = open_landing_folder(spark, folder)
    run.freeze()
    exposures = exposure_table(run.projected, CHAIN_KEY, read_spot_prices(spark, prices_file)).checkpoint()
    written = write_priced_exposures(exposures.where("spot is not null"), _join(target, "exposures"))
    _report_pairs(run, exposures.select(*CHAIN_KEY).distinct(), target)
    unpriced = exposures.where("spot is null").groupBy(*CHAIN_KEY).agg(F.count("*").alias("n_rows"))
    unpriced.write.mode("overwrite").parquet(_join(target, "reports", "unpriced_chains"))
    return written


def score_folder(spark: SparkSession, folder: str, labels: DataFrame, target: str) -> DataFrame:
    """Scores of the sheets in a folder of CSV files, written as CSV, one folder
    per sheet ordered by strike, and as JSON Lines.

    A sheet that lacks a required column or holds negative open interest or gamma
    has no scores; ``reports/rejected_sheets`` says why. Returns the scores."""
    sheets = read_score_sheets(spark, folder).checkpoint()
    rows = sheets.where(F.size("missing") == 0).select("sheet_id", F.inline("rows"))
    scores = compute_scores(rows, labels, identity=["sheet_id"])
    write_json_lines(scores, _join(target, "json"))
    scores = read_json_lines(spark, _join(target, "json"), scores.schema)
    ordered = scores.repartition("sheet_id").sortWithinPartitions("sheet_id", "strike")
    ordered.write.mode("overwrite").partitionBy("sheet_id").option("header", "true").csv(_join(target, "csv"))
    negative = sheet_rejections(coerce_required(rows))
    lacking = sheets.where(F.size("missing") > 0).select("sheet_id", F.array_join("missing", ",").alias("missing_columns"))
    rejected = lacking.unionByName(negative, allowMissingColumns=True)
    rejected.write.mode("overwrite").parquet(_join(target, "reports", "rejected_sheets"))
    return scores


def report_stored_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Exposure report of a folder of stored chain CSV files, written one
    output per symbol and snapshot date. These files hold no vega."""
    report = exposure_table(read_stored_chains(spark, folder), SNAPSHOT_KEY)
    return write_exposure_report(report.drop("call_vega", "put_vega"), target)


def score_landing(
    run: LandingRun, prices: DataFrame, labels: DataFrame, target: str, window_percent: float = LANDED_WINDOW
) -> DataFrame:
    """Landing folder to scored strikes, written under ``scores/``.

    Each chain is priced with its validated spot and scored by itself over the
    strikes within ``window_percent`` of it. A symbol and date with a negative
    open interest or gamma has no scores and is listed in
    ``reports/rejected_snapshots``. Returns the written scores."""
    spark = run.files.sparkSession
    run.freeze()
    priced = with_spot(run.chains, prices).checkpoint()
    scores = score_snapshots(priced, labels, window_percent)
    scores.write.mode("overwrite").parquet(_join(target, "scores"))
    rejected = priced.where(negative_inputs(priced)).groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("n_rows"))
    rejected.write.mode("overwrite").parquet(_join(target, "reports", "rejected_snapshots"))
    return spark.read.schema(scores.schema).parquet(_join(target, "scores"))


def summarize_volatility(chains: DataFrame, target: str) -> DataFrame:
    """Store a summary of implied volatility per symbol and snapshot date at
    ``target``, in place of those of the same dates, and return each symbol's
    usual range over all dates stored there."""
    summaries = volatility_summaries(chains)
    write_partitioned(summaries, target, ["snapshot_date"])
    return volatility_range(read_partitioned(chains.sparkSession, target, summaries.schema))


def write_exposures(
    exposures: DataFrame, target: str, partition_by: list[str], keep_other_partitions: bool = True
) -> DataFrame:
    """Write an exposure table partitioned by ``partition_by`` and read it
    back with the same columns and types."""
    write_partitioned(exposures, target, partition_by, keep_other_partitions=keep_other_partitions)
    return read_partitioned(exposures.sparkSession, target, exposures.schema)


def write_exposure_report(report: DataFrame, target: str, keep_other_partitions: bool = True) -> DataFrame:
    """One output per symbol and snapshot_date."""
    return write_exposures(report, target, SNAPSHOT_KEY, keep_other_partitions)


def write_priced_exposures(priced: DataFrame, target: str, keep_other_partitions: bool = True) -> DataFrame:
    """One output per chain: symbol, snapshot_date and expiry."""
    return write_exposures(priced, target, CHAIN_KEY, keep_other_partitions)


def write_scores(scores: DataFrame, target: str, json_target: str | None = None) -> DataFrame:
    """Write the score output as CSV with a header (nulls as empty fields)
    and, when ``json_target`` is given, as JSON Lines with null fields kept.
    Returns the CSV output read back; the JSON copy is written from that
    read-back, so the scoring plan runs once.

    CSV writes an empty string and a null alike. Label fields are never null
    in the score output (a missing z-score gives empty labels), so they are
    read back as empty strings."""
    spark: SparkSession = scores.sparkSession
    scores.write.mode("overwrite").option("header", "true").csv(target)
    labels = {f"{m}_{f}" for m in SCORE_METRICS for f in LABEL_FIELDS}
    written = read_csv(spark, target, scores.schema).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in labels else F.col(c) for c in scores.columns]
    )
    if json_target is not None:
        write_json_lines(written, json_target)
    return written
