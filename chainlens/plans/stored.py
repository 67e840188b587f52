"""Jobs over stored chain tables: scan, exposures, ranks and re-rounding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.numeric import nan_to_null, round_floats
from chainlens.functions.text import clean_symbol, parse_ymd_date
from chainlens.operators.exposures import add_exposure_ranks, add_exposures
from chainlens.operators.spot import with_spot
from chainlens.schema import CHAIN_COLUMNS, CHAIN_DOUBLES, CHAIN_KEY, EXPOSURE_COLUMNS, MASTER_CHAIN_FILE, SNAPSHOT_KEY


def scan_chains(snapshots: DataFrame, master_file: str = MASTER_CHAIN_FILE) -> DataFrame:
    """Stored chain rows from the per-symbol, per-date files. The master file
    repeats their rows and is skipped. NaN becomes null; values are otherwise
    as stored."""
    rows = snapshots.where(F.col("stored_path") != F.lit(master_file))
    return rows.select(
        "row_id",
        *[nan_to_null(c).alias(c) if c in CHAIN_DOUBLES else F.col(c) for c in CHAIN_COLUMNS],
    )


def exposures_with_validated_spot(chains: DataFrame, prices: DataFrame) -> DataFrame:
    """Chain rows with the validated spot and the twenty measures, unrounded."""
    return add_exposures(with_spot(chains, prices), "spot")


def attach_spot(chains: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per chain key with its validated spot and where it came from."""
    keys = chains.select(*CHAIN_KEY).distinct()
    return with_spot(keys, prices).select(*CHAIN_KEY, "spot", "spot_level")


def exposure_table(chains: DataFrame, rank_scope: list[str], spot_prices: DataFrame | None = None) -> DataFrame:
    """Chain rows to the 47-column exposure table: measures, ranks within
    ``rank_scope`` (computed before rounding), then every double rounded.

    With ``spot_prices`` the validated spot replaces the row's own spot.
    """
    rows = with_spot(chains, spot_prices) if spot_prices is not None else chains
    measured = add_exposures(rows, "spot")
    ranked = add_exposure_ranks(measured, rank_scope)
    return round_floats(ranked.select(*EXPOSURE_COLUMNS))


def exposure_report(snapshots: DataFrame) -> DataFrame:
    """Stored chains (master file excluded) to exposures with each row's own
    stored spot, ranked per symbol and date across expiries, rounded."""
    return exposure_table(scan_chains(snapshots).drop("row_id"), SNAPSHOT_KEY)


def select_chain(chains: DataFrame, requests: DataFrame) -> DataFrame:
    """Chain rows whose key was requested (ticker cleaned, dates exact
    yyyy-MM-dd); a row appears once however many requests match it."""
    keys = requests.select(
        clean_symbol("ticker").alias("symbol"),
        parse_ymd_date("expiry").alias("expiry"),
        parse_ymd_date("run_date").alias("snapshot_date"),
    )
    return chains.join(keys, ["symbol", "expiry", "snapshot_date"], "left_semi").select(*chains.columns)
