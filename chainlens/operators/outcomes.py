"""What flagged strikes offer, and how they turned out at expiry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.numeric import round_half_even
from chainlens.functions.pricing import DAYS_PER_YEAR
from chainlens.operators.spot import with_spot
from chainlens.schema import CHAIN_KEY, SCORE_METRICS

FLAGS = {"put": "csp_flag", "call": "cc_flag"}


def _by_side(columns: dict[str, dict[str, Column]]) -> Column:
    """One row per option side; ``columns`` gives each side's columns by name."""
    return F.inline(F.array(*[F.struct(F.lit(side).alias("side"), *[c.alias(n) for n, c in named.items()]) for side, named in columns.items()]))


def _exercise(strike: Column, spot: Column) -> Column:
    """What exercising the row's ``side`` at ``spot`` pays."""
    return F.greatest(F.when(F.col("side") == "put", strike - spot).otherwise(spot - strike), F.lit(0.0))


def premium_candidates(scores: DataFrame, quotes: DataFrame) -> DataFrame:
    """Strikes whose flag approves selling a put or a covered call, with the bid,
    its part beyond the exercise value and that part's yearly yield on the
    capital held: the strike for puts, the spot for calls.

    Of several quotes of a strike the lowest bid counts; without a bid above 0
    there is no row. Chains that expire within a day have no yield."""
    approved = scores.select(*CHAIN_KEY, "strike", "spot", _by_side({
        side: {"approved": F.col(flag) == flag.split("_")[0].upper() + "_OK"} for side, flag in FLAGS.items()
    })).where("approved")
    chosen = approved.groupBy(*CHAIN_KEY, "strike", "side").agg(F.max("spot").alias("spot"))
    offered = quotes.select(*CHAIN_KEY, "strike", _by_side({s: {"bid": F.col(f"{s}_bid")} for s in FLAGS}))
    bids = offered.groupBy(*CHAIN_KEY, "strike", "side").agg(F.min("bid").alias("bid")).where("bid > 0")
    spot, strike, days = F.col("spot"), F.col("strike"), F.datediff("expiry", "snapshot_date")
    capital = F.when(F.col("side") == "put", strike).otherwise(spot)
    found = chosen.join(bids, [*CHAIN_KEY, "strike", "side"])
    found = found.withColumn("time_value", round_half_even(F.col("bid") - _exercise(strike, spot))).withColumn("days_to_expiry", days)
    yearly = F.try_divide(F.col("time_value"), capital) * F.lit(DAYS_PER_YEAR) / F.col("days_to_expiry")
    return found.select(
        *CHAIN_KEY, "strike", "side", "spot", "bid", "time_value", "days_to_expiry", F.when(days >= 1, yearly).alias("yearly_yield")
    )


def flag_outcomes(scores: DataFrame, prices: DataFrame) -> DataFrame:
    """Per symbol, side and flag: scored strikes, those with a price on the day
    of expiry, and how many of these ended in the money.

    Only rows with all four z-scores that expire after their snapshot count."""
    scored = scores.where(" and ".join(f"{m}_z is not null" for m in SCORE_METRICS)).where("expiry > snapshot_date")
    sides = scored.select("symbol", F.col("expiry").alias("snapshot_date"), "expiry", "strike", _by_side({s: {"flag": F.col(f)} for s, f in FLAGS.items()}))
    settled = F.col("spot").isNotNull()
    counted = with_spot(sides, prices).groupBy("symbol", "side", "flag").agg(
        F.count("*").alias("n_scored"),
        F.count_if(settled).alias("n_settled"),
        F.count_if(settled & (_exercise(F.col("strike"), F.col("spot")) > 0)).alias("n_in_money"),
    )
    return counted.withColumn("in_money_rate", F.try_divide("n_in_money", "n_settled"))
