"""Score-sheet queries over ``score_sheets`` and ``band_labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.jobs import write_scores
from chainlens.operators import scoring as sg
from chainlens.operators.signals import add_bands, add_flags, add_labels
from chainlens.plans import scores as sc
from chainlens.schema import LABEL_FIELDS
from chainlens.session import scratch_path
from chainlens.sinks import read_json_lines, write_json_lines
from chainlens.sources import tables

STRIKE_WINDOW = 0.1


def _sheet(spark: SparkSession, root: str) -> DataFrame:
    return tables.score_sheets(spark, root)


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return sg.scored_rows(_sheet(spark, root))


def _measured(spark: SparkSession, root: str) -> DataFrame:
    return sg.accepted_rows(_sheet(spark, root))


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    return add_flags(_scored(spark, root))


def resolve_aliases(spark: SparkSession, root: str) -> DataFrame:
    return sg.resolve_aliases(_sheet(spark, root))


def coerce_required(spark: SparkSession, root: str) -> DataFrame:
    return sg.coerce_required(sg.resolve_aliases(_sheet(spark, root)))


def domain_check(spark: SparkSession, root: str) -> DataFrame:
    return sg.domain_check(coerce_required(spark, root))


def sheet_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Sheets without scores, with their cells of negative open interest and gamma."""
    return sg.sheet_rejections(coerce_required(spark, root))


def delta_valid(spark: SparkSession, root: str) -> DataFrame:
    return _measured(spark, root).select("cell_id", "delta_ok")


def strike_window(spark: SparkSession, root: str) -> DataFrame:
    return _measured(spark, root).select("cell_id", sg.in_window(STRIKE_WINDOW).alias("in_window"))


def score_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return _measured(spark, root).select(
        "cell_id",
        F.col("dex_eligible"),
        F.col("gex_eligible"),
        F.col("gex_skew_eligible").alias("skew_eligible"),
        F.col("vol_shock_eligible").alias("vol_eligible"),
    )


def dealer_delta(spark: SparkSession, root: str) -> DataFrame:
    return _measured(spark, root).select("cell_id", "call_dex", "put_dex", "dex")


def moneyness_sign(spark: SparkSession, root: str) -> DataFrame:
    return _measured(spark, root).select("cell_id", "eps", "sign_call", "sign_put")


def dealer_gamma(spark: SparkSession, root: str) -> DataFrame:
    return _measured(spark, root).select("cell_id", "call_gex", "put_gex", "gex")


def gamma_skew(spark: SparkSession, root: str) -> DataFrame:
    return _measured(spark, root).select("cell_id", "gex_skew")


def vol_shock(spark: SparkSession, root: str) -> DataFrame:
    return _measured(spark, root).select("cell_id", "call_vega_expo", "put_vega_expo", "vega_expo", "vol_shock")


def masked_zscores(spark: SparkSession, root: str) -> DataFrame:
    return _scored(spark, root).select("cell_id", "dex_z", "gex_z", "gex_skew_z", "vol_shock_z")


def chain_totals(spark: SparkSession, root: str) -> DataFrame:
    return sg.chain_totals(_scored(spark, root))


def z_bands(spark: SparkSession, root: str) -> DataFrame:
    return add_bands(_scored(spark, root)).select(
        "cell_id", "dex_band", "gex_band", "gex_skew_band", "vol_shock_band"
    )


def _labels(spark: SparkSession, root: str, metric: str) -> DataFrame:
    labelled = add_labels(add_bands(_scored(spark, root)), tables.band_labels(spark, root), [metric])
    return labelled.select("cell_id", *[f"{metric}_{f}" for f in LABEL_FIELDS])


def delta_labels(spark: SparkSession, root: str) -> DataFrame:
    return _labels(spark, root, "dex")


def gamma_labels(spark: SparkSession, root: str) -> DataFrame:
    return _labels(spark, root, "gex")


def skew_labels(spark: SparkSession, root: str) -> DataFrame:
    return _labels(spark, root, "gex_skew")


def vol_shock_labels(spark: SparkSession, root: str) -> DataFrame:
    return _labels(spark, root, "vol_shock")


def put_flag(spark: SparkSession, root: str) -> DataFrame:
    return _flagged(spark, root).select("cell_id", "csp_flag")


def call_flag(spark: SparkSession, root: str) -> DataFrame:
    return _flagged(spark, root).select("cell_id", "cc_flag")


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return sc.compute_scores(_sheet(spark, root), tables.band_labels(spark, root))


def strike_scores(spark: SparkSession, root: str) -> DataFrame:
    """The scoring job: writes the score output as CSV, with a JSON Lines
    copy, into new folders under the shared checkpoint folder and returns
    the CSV output read back."""
    target = scratch_path(spark, "scores-csv")
    return write_scores(_scores(spark, root), target, json_target=target + "-json")


def score_projection(spark: SparkSession, root: str) -> DataFrame:
    return sc.compute_scores(
        _sheet(spark, root), tables.band_labels(spark, root), include_flags=True, include_diagnostics=True
    )


def sort_strike(spark: SparkSession, root: str) -> DataFrame:
    return sc.sort_scores(_scores(spark, root), "strike").select(
        "cell_id", "sheet_id", "expiry", "strike", "position"
    )


def sort_proximity(spark: SparkSession, root: str) -> DataFrame:
    return sc.sort_scores(_scores(spark, root), "proximity").select(
        "cell_id", "sheet_id", "expiry", "distance", "strike", "position"
    )


def flag_summary(spark: SparkSession, root: str) -> DataFrame:
    return sc.flag_summary(_flagged(spark, root))


def sink_json(spark: SparkSession, root: str) -> DataFrame:
    """Writes the score output as JSON Lines into a new folder under the
    shared checkpoint folder and reads it back."""
    scores = _scores(spark, root)
    target = scratch_path(spark, "scores-json")
    write_json_lines(scores, target)
    return read_json_lines(spark, target, scores.schema)
