"""Per-strike exposure measures and their ranks.

Measures are plain column arithmetic (one projection). Missing Greeks, open
interest and IV count as zero inside the formulas; strike and spot are never
filled, so a missing spot makes the spot-based measures missing. Products
keep the written left-to-right order so results are bit-for-bit stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.numeric import nan_to_null
from chainlens.functions.pricing import vanna, years
from chainlens.schema import CHAIN_KEY, CONTRACT_MULTIPLIER, EXPOSURE_MEASURES, RANKED_MEASURES, ZERO_FILLED

SPOT_EPSILON = 1e-9


def filled(side: str, name: str) -> Column:
    """Zero-filled input ``<side>_<name>`` (NaN counts as missing)."""
    return F.coalesce(nan_to_null(F.col(f"{side}_{name}")), F.lit(0.0))


def zero_fill(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The zero-filled Greeks, open interest and IV of each row."""
    keep = keep or []
    return df.select(
        *keep,
        *[filled(side, name).alias(f"{side}_{name}") for side in ("call", "put") for name in ZERO_FILLED],
    )


def exposure_columns(spot: Column) -> dict[str, Column]:
    """The twenty measures as columns, given the spot column to use."""
    m = F.lit(float(CONTRACT_MULTIPLIER))
    s = spot
    cols: dict[str, Column] = {}
    for side in ("call", "put"):
        oi = filled(side, "oi")
        cols[f"{side}_gex"] = filled(side, "gamma") * (s * s) * oi * m
        cols[f"{side}_dex"] = filled(side, "delta") * s * oi * m
        cols[f"{side}_vex"] = filled(side, "vanna") * oi * m
        cols[f"{side}_theta_exp"] = filled(side, "theta") * oi * m
        cols[f"{side}_ivxoi"] = filled(side, "iv") * oi
    cols["net_gex"] = cols["call_gex"] - cols["put_gex"]
    cols["total_gex"] = cols["call_gex"] + cols["put_gex"]
    cols["net_dex"] = cols["call_dex"] - cols["put_dex"]
    cols["net_vex"] = cols["call_vex"] - cols["put_vex"]
    cols["net_tex"] = cols["call_theta_exp"] - cols["put_theta_exp"]
    cols["net_theta_exp"] = cols["call_theta_exp"] + cols["put_theta_exp"]
    cols["ivxoi"] = cols["call_ivxoi"] + cols["put_ivxoi"]
    distance = F.abs(nan_to_null(F.col("strike")) - s)
    cols["distance_to_spot"] = distance
    cols["rel_dist"] = F.try_divide(distance, s + F.lit(SPOT_EPSILON))
    cols["oi_imbalance"] = filled("call", "oi") - filled("put", "oi")
    return {name: cols[name] for name in EXPOSURE_MEASURES}


def add_exposures(df: DataFrame, spot: Column | str = "spot") -> DataFrame:
    """Append the twenty measures computed with ``spot``."""
    spot_col = nan_to_null(F.col(spot) if isinstance(spot, str) else spot)
    measures = exposure_columns(spot_col)
    return df.select("*", *[c.alias(n) for n, c in measures.items()])


def rank_by_magnitude(measure: str, scope: list[str]) -> Column:
    """1 + the number of rows in ``scope`` with a strictly larger absolute
    value (ties give 1, 2, 2, 4); a missing measure gets a missing rank."""
    w = Window.partitionBy(*scope).orderBy(F.abs(F.col(measure)).desc_nulls_last())
    return F.when(F.col(measure).isNotNull(), F.rank().over(w)).cast("long")


def add_exposure_ranks(df: DataFrame, scope: list[str]) -> DataFrame:
    """Append the six ranks. All windows share one partitioning, so the plan
    has one exchange on ``scope`` and one sort per rank."""
    return df.select("*", *[rank_by_magnitude(m, scope).alias(r) for m, r in RANKED_MEASURES.items()])


def vanna_from_volatility(priced: DataFrame) -> DataFrame:
    """Chain rows with the vanna that their implied volatility gives in place of
    the stored one, its exposure per side and net, and the net exposure's rank
    within its chain."""
    time = years(F.col("snapshot_date"), F.col("expiry"))
    filled_in = priced.select(
        *CHAIN_KEY, "strike", "spot", "call_oi", "put_oi",
        *[vanna(F.col(f"{s}_iv"), F.col("spot"), F.col("strike"), time).alias(f"{s}_vanna") for s in ("call", "put")],
    )
    exposed = filled_in.select("*", *[(filled(s, "vanna") * filled(s, "oi") * CONTRACT_MULTIPLIER).alias(f"{s}_vex") for s in ("call", "put")])
    net = exposed.withColumn("net_vex", F.col("call_vex") - F.col("put_vex"))
    return net.withColumn("net_vex_rank", rank_by_magnitude("net_vex", CHAIN_KEY)).drop("call_oi", "put_oi")
