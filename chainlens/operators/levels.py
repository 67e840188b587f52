"""What priced and landed chains say across strikes, expiries and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.schema import CHAIN_KEY, CONTRACT_MULTIPLIER

# Exposures are rounded to three places, so a running sum this close to zero counts as zero.
ZERO_SUM = 0.0005
# Payouts that differ by no more than this are equal.
EQUAL_PAYOUT = 0.005


def gamma_levels(priced: DataFrame) -> DataFrame:
    """Per chain with a spot: the strikes of the largest call and put gamma
    exposure (``call_wall``, ``put_wall``) and the strike from which on net
    gamma, added up from the lowest strike, stays positive (``flip_strike``).

    Rows of one strike are added up first. The lowest strike wins ties. A wall
    is null where no exposure is above 0, and the flip where the running sum is
    never below 0 or ends below it. The window holds the strikes of one chain.
    """
    measures = ["call_gex", "put_gex", "net_gex"]
    strikes = priced.where(F.col("spot").isNotNull()).groupBy(*CHAIN_KEY, "strike").agg(
        F.max("spot").alias("spot"), *[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in measures]
    )
    upwards = Window.partitionBy(*CHAIN_KEY).orderBy("strike")
    running = strikes.select(
        "*",
        F.sum("net_gex").over(upwards.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
        F.lead("strike").over(upwards).alias("next_strike"),
    )

    def wall(measure: str) -> Column:
        return F.min(F.when(F.col(measure) > 0, F.struct((-F.col(measure)).alias("size"), "strike")))["strike"]

    last_below = F.max(F.when(F.col("running") <= -ZERO_SUM, F.struct("strike", "next_strike")))
    return running.groupBy(*CHAIN_KEY).agg(
        F.max("spot").alias("spot"),
        wall("call_gex").alias("call_wall"),
        wall("put_gex").alias("put_wall"),
        last_below["next_strike"].alias("flip_strike"),
    )


def exposure_by_expiry(priced: DataFrame) -> DataFrame:
    """Per chain, the days left to its expiry and its summed net exposures. A
    sum skips nulls and is null where it has nothing else."""
    return priced.groupBy(*CHAIN_KEY).agg(*[F.sum(m).alias(m) for m in ("net_gex", "net_dex", "net_theta_exp")]).select(
        *CHAIN_KEY, F.datediff("expiry", "snapshot_date").alias("days_to_expiry"), "net_gex", "net_dex", "net_theta_exp"
    )


def open_interest_changes(chains: DataFrame) -> DataFrame:
    """Per chain and strike, open interest against the previous snapshot of the
    same symbol and expiry.

    A strike missing from one of the two has 0 there, and the largest value
    counts where a strike repeats. Each strike row is dealt to its own snapshot
    and to the next one, so one aggregation brings both together.
    """
    contract, sides = ["symbol", "expiry"], ["call_oi", "put_oi"]
    strikes = chains.groupBy(*contract, "snapshot_date", "strike").agg(
        *[F.coalesce(F.max(s), F.lit(0.0)).alias(s) for s in sides]
    )
    by_date = Window.partitionBy(*contract).orderBy("snapshot_date")
    dates = strikes.select(*contract, "snapshot_date").distinct().select(
        "*",
        F.lag("snapshot_date").over(by_date).alias("previous_date"),
        F.lead("snapshot_date").over(by_date).alias("next_date"),
    )
    own = F.struct(F.col("snapshot_date").alias("date"), "previous_date", F.lit(True).alias("is_current"))
    following = F.struct(
        F.col("next_date").alias("date"), F.col("snapshot_date").alias("previous_date"), F.lit(False).alias("is_current")
    )
    dealt = (
        strikes.join(dates, [*contract, "snapshot_date"])
        .select(*contract, "strike", *sides, F.inline(F.array(own, following)))
        .where(F.col("date").isNotNull() & F.col("previous_date").isNotNull())
    )

    def side(name: str, current: bool) -> Column:
        return F.coalesce(F.max(F.when(F.col("is_current") == current, F.col(name))), F.lit(0.0))

    both = dealt.groupBy(*contract, F.col("date").alias("snapshot_date"), "strike", "previous_date").agg(
        *[side(s, True).alias(s) for s in sides], *[side(s, False).alias(f"previous_{s}") for s in sides]
    )
    return both.select("*", *[(F.col(s) - F.col(f"previous_{s}")).alias(f"{s}_change") for s in sides])


def max_pain(chains: DataFrame) -> DataFrame:
    """Per chain, the strike at which its open options pay their holders least
    if the spot ends there, and that payout. The lowest strike wins ties.

    The largest open interest counts where a strike repeats. Payouts follow from
    running sums over the chain's strikes: from one strike to the next, calls
    gain the gap times the open interest passed so far, and puts likewise from
    above. Both columns are null for a chain without open interest."""
    held = lambda side: F.greatest(F.coalesce(F.max(f"{side}_oi"), F.lit(0.0)), F.lit(0.0)).alias(side)
    strikes = chains.groupBy(*CHAIN_KEY, "strike").agg(held("call"), held("put"))
    chain = Window.partitionBy(*CHAIN_KEY)
    up, down = chain.orderBy("strike"), chain.orderBy(F.desc("strike"))

    def paid(side: str, order) -> Column:
        passed = order.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.abs(F.col("strike") - F.lag("strike").over(order)) * F.sum(side).over(passed), F.lit(0.0))

    steps = strikes.select("*", paid("call", up).alias("call_step")).select("*", paid("put", down).alias("put_step"))
    calls = steps.select("*", F.sum("put_step").over(down.rowsBetween(Window.unboundedPreceding, 0)).alias("put_sum"))
    both = calls.select("*", F.sum("call_step").over(up.rowsBetween(Window.unboundedPreceding, 0)).alias("call_sum"))
    payouts = both.withColumn("payout", (F.col("call_sum") + F.col("put_sum")) * CONTRACT_MULTIPLIER)
    least = F.col("payout") <= F.min("payout").over(chain) + EQUAL_PAYOUT
    best = payouts.withColumn("is_least", least).groupBy(*CHAIN_KEY).agg(
        F.min(F.when(F.col("is_least"), F.struct("strike", "payout"))).alias("best"), F.sum(F.col("call") + F.col("put")).alias("held")
    )
    return best.select(
        *CHAIN_KEY,
        *[F.when(F.col("held") > 0, F.col(f"best.{c}")).alias(name) for c, name in (("strike", "max_pain_strike"), ("payout", "payout"))],
    )


def exposure_rollup(priced: DataFrame) -> DataFrame:
    """Net exposures per snapshot date for each expiry, expiry month and symbol
    and for the whole market; ``level`` names which.

    ``n_priced`` counts the chains with a spot among ``n_chains``: the others
    lack gamma and delta. Chains are added up first, so that the four levels are
    built from one row per chain."""
    measures = ["net_gex", "net_dex", "net_theta_exp"]
    chains = priced.groupBy(*CHAIN_KEY).agg(*[F.sum(m).alias(m) for m in measures], (F.count("spot") > 0).alias("has_spot"))
    chains = chains.withColumn("expiry_month", F.trunc("expiry", "month"))
    levels = {"market": [], "symbol": ["symbol"], "month": ["symbol", "expiry_month"], "expiry": ["symbol", "expiry_month", "expiry"]}
    keys = ["snapshot_date", *levels["expiry"]]
    level = F.element_at(F.array(*[F.lit(name) for name in levels]), 4 - sum((F.grouping(k) for k in keys[1:]), F.lit(0)).cast("int"))
    return (
        chains.groupingSets([["snapshot_date", *used] for used in levels.values()], *keys)
        .agg(level.alias("level"), *[F.sum(m).alias(m) for m in measures], F.count("*").alias("n_chains"), F.count_if("has_spot").alias("n_priced"))
        .select("snapshot_date", "level", *keys[1:], *measures, "n_chains", "n_priced")
    )
