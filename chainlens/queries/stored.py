"""Queries over stored chains (``chain_snapshots``), spot prices
(``spot_prices``) and priced landing chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.numeric import round_floats
from chainlens.functions.text import clean_symbol
from chainlens.jobs import score_landing, write_exposure_report, write_priced_exposures
from chainlens.operators import exposures as ex
from chainlens.operators import levels as lv
from chainlens.operators import spot as sp
from chainlens.operators.spot import with_spot
from chainlens.plans import stored as st
from chainlens.plans.landing import LandingRun
from chainlens.plans.scores import score_chains
from chainlens.queries.landing import landing_run
from chainlens.schema import CHAIN_KEY, STORED_CHAIN_COLUMNS
from chainlens.session import scratch_path
from chainlens.sinks import check_separate, read_partitioned, write_partitioned
from chainlens.sources import tables


def _chains(spark: SparkSession, root: str) -> DataFrame:
    return st.scan_chains(tables.chain_snapshots(spark, root))


def _measured(spark: SparkSession, root: str) -> DataFrame:
    return st.exposures_with_validated_spot(_chains(spark, root), tables.spot_prices(spark, root))


def scan_chains(spark: SparkSession, root: str) -> DataFrame:
    return _chains(spark, root)


def zero_fill(spark: SparkSession, root: str) -> DataFrame:
    return ex.zero_fill(_chains(spark, root), keep=["row_id"])


def round_floats_query(spark: SparkSession, root: str) -> DataFrame:
    return round_floats(tables.chain_snapshots(spark, root).select(*STORED_CHAIN_COLUMNS))


def clean_symbols(spark: SparkSession, root: str) -> DataFrame:
    prices = tables.spot_prices(spark, root)
    return prices.select("price_id", F.col("symbol").alias("symbol_raw"), clean_symbol("symbol").alias("symbol"))


def spot_audit(spark: SparkSession, root: str) -> DataFrame:
    return sp.spot_audit(tables.spot_prices(spark, root))


def attach_spot(spark: SparkSession, root: str) -> DataFrame:
    return st.attach_spot(_chains(spark, root), tables.spot_prices(spark, root))


def _measures(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    return _measured(spark, root).select("row_id", *names)


def gamma_exposure(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root, ["call_gex", "put_gex", "net_gex", "total_gex"])


def delta_exposure(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root, ["call_dex", "put_dex", "net_dex"])


def vanna_exposure(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root, ["call_vex", "put_vex", "net_vex"])


def theta_exposure(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root, ["call_theta_exp", "put_theta_exp", "net_tex", "net_theta_exp"])


def iv_weighted_oi(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root, ["call_ivxoi", "put_ivxoi", "ivxoi"])


def spot_distance(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root, ["distance_to_spot", "rel_dist"])


def oi_imbalance(spark: SparkSession, root: str) -> DataFrame:
    return ex.add_exposures(_chains(spark, root), "spot").select("row_id", "oi_imbalance")


def exposure_ranks(spark: SparkSession, root: str) -> DataFrame:
    ranked = ex.add_exposure_ranks(_measured(spark, root), ["symbol", "snapshot_date"])
    return ranked.select("row_id", *ex.RANKED_MEASURES.values())


def _exposure_report(spark: SparkSession, root: str) -> DataFrame:
    return st.exposure_report(tables.chain_snapshots(spark, root))


def exposure_report(spark: SparkSession, root: str) -> DataFrame:
    """The exposure report job: writes one output per symbol and snapshot
    date into a new folder under the shared checkpoint folder and returns
    the rows read back."""
    return write_exposure_report(
        _exposure_report(spark, root), scratch_path(spark, "exposure-report"), keep_other_partitions=False
    )


def select_chain(spark: SparkSession, root: str) -> DataFrame:
    return st.select_chain(_chains(spark, root), tables.diagnosis_requests(spark, root))


def reround_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Re-rounds every stored chain row into a new folder under the shared
    checkpoint folder and returns the rows read back from it."""
    source = tables.table_path(root, tables.CHAIN_SNAPSHOTS)
    target = scratch_path(spark, "rerounded-chains")
    return reround(spark, source, target)


def reround(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Backfill: round every double column of the stored chains at ``source``
    to 3 places and write them to ``target``, which must not overlap it."""
    check_separate(source, target)
    rows = round_floats(spark.read.parquet(source))
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*rows.columns)


def sink_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Writes the exposure report partitioned by symbol and snapshot date into
    a new dataset folder and reads it back."""
    target = scratch_path(spark, "exposures")
    report = _exposure_report(spark, root)
    write_partitioned(report, target, ["symbol", "snapshot_date"])
    return read_partitioned(spark, target, report.schema)


# -- priced landing chains ---------------------------------------------------


def priced_chains(spark: SparkSession, root: str, freeze: bool = False) -> DataFrame:
    run = landing_run(spark, root)
    if freeze:
        run.freeze()
    return st.exposure_table(run.projected, CHAIN_KEY, tables.spot_prices(spark, root))


def priced_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Landing pairs priced with validated spots, ranked per chain, rounded;
    written one folder per chain into a new folder under the shared
    checkpoint folder and read back."""
    return write_priced_exposures(
        priced_chains(spark, root, freeze=True), scratch_path(spark, "priced-exposures"), keep_other_partitions=False
    )


def gamma_leaders(spark: SparkSession, root: str) -> DataFrame:
    priced = priced_chains(spark, root)
    return priced.where(F.col("net_gex_rank") <= 3).select(*CHAIN_KEY, "strike", "net_gex", "net_gex_rank")


def chain_exposure_summary(spark: SparkSession, root: str) -> DataFrame:
    priced = priced_chains(spark, root)
    return priced.groupBy(*CHAIN_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("spot").alias("spot"),
        *[F.sum(c).alias(c) for c in ["net_gex", "net_dex", "net_theta_exp", "ivxoi", "call_oi", "put_oi"]],
    )


def gamma_levels(spark: SparkSession, root: str) -> DataFrame:
    """Support, resistance and gamma-flip strikes of each priced landing chain."""
    return lv.gamma_levels(priced_chains(spark, root))


def exposure_by_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Net exposures of each expiry of the priced landing chains."""
    return lv.exposure_by_expiry(priced_chains(spark, root))


def landed_scores(spark: SparkSession, root: str) -> DataFrame:
    """Unify, price and score the landing folder; the scores are written to a
    new folder under the shared checkpoint folder and read back."""
    return score_run(landing_run(spark, root), root)


def score_run(run: LandingRun, root: str) -> DataFrame:
    """``landed_scores`` of a run, whose stored stages serve further queries."""
    spark = run.files.sparkSession
    prices, labels = tables.spot_prices(spark, root), tables.band_labels(spark, root)
    return score_landing(run, prices, labels, scratch_path(spark, "landed-scores"))


def chain_scores(spark: SparkSession, root: str) -> DataFrame:
    """Dealer z-scores and band labels for every stored chain row, scored per
    chain with the chain's validated spot from the price table."""
    priced = with_spot(_chains(spark, root), tables.spot_prices(spark, root))
    return score_chains(priced, tables.band_labels(spark, root))
