"""Spot validation and lookup.

A price is usable when finite and above zero. Prices are keyed by cleaned
symbol, snapshot date and expiry, where a null expiry applies to every
expiry of that symbol and date. A key whose usable rows hold more than one
distinct spot is rejected as conflicting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.text import clean_symbol

PRICE_KEY = ["symbol", "snapshot_date", "expiry"]
# Price sources by trust, least first; unknown ones come before these.
SOURCE_TRUST = ["manual", "vendor", "close"]


def usable(spot: Column) -> Column:
    return spot.isNotNull() & ~F.isnan(spot) & (F.abs(spot) != F.lit(float("inf"))) & (spot > 0)


def _cleaned(prices: DataFrame) -> DataFrame:
    return prices.select("price_id", clean_symbol("symbol").alias("symbol"), "snapshot_date", "expiry", "spot")


def key_verdicts(prices: DataFrame) -> DataFrame:
    """Per price key: number of distinct usable spots and the spot itself."""
    ok = _cleaned(prices).where(usable(F.col("spot")))
    return ok.groupBy(*PRICE_KEY).agg(
        F.count_distinct("spot").alias("n_spots"), F.max("spot").alias("spot")
    )


def accepted_prices(prices: DataFrame) -> DataFrame:
    """One accepted spot per key; conflicting keys are dropped."""
    return key_verdicts(prices).where(F.col("n_spots") == 1).select(*PRICE_KEY, "spot")


def spot_audit(prices: DataFrame) -> DataFrame:
    """One status per price row: missing, non_finite, non_positive, conflict or ok."""
    cleaned = _cleaned(prices)
    verdicts = key_verdicts(prices).select(*PRICE_KEY, "n_spots")
    spot = F.col("spot")
    status = (
        F.when(spot.isNull(), F.lit("missing"))
        .when(F.isnan(spot) | (F.abs(spot) == F.lit(float("inf"))), F.lit("non_finite"))
        .when(spot <= 0, F.lit("non_positive"))
        .when(F.col("n_spots") > 1, F.lit("conflict"))
        .otherwise(F.lit("ok"))
    )
    return cleaned.join(
        verdicts,
        [cleaned[k].eqNullSafe(verdicts[k]) for k in PRICE_KEY],
        "left",
    ).select(cleaned["price_id"], cleaned["symbol"], status.alias("status"))


def spot_lookup(prices: DataFrame) -> DataFrame:
    """Accepted spots per (symbol, snapshot_date): the date-wide spot and a
    map of per-expiry spots. One row per symbol and date, whose map is bounded
    by the expiries listed that day."""
    acc = accepted_prices(prices)
    return acc.groupBy("symbol", "snapshot_date").agg(
        F.max(F.when(F.col("expiry").isNull(), F.col("spot"))).alias("date_spot"),
        F.map_from_entries(
            F.filter(
                F.collect_list(F.struct("expiry", "spot")), lambda e: e.getField("expiry").isNotNull()
            )
        ).alias("expiry_spots"),
    )


def with_spot(chains: DataFrame, prices: DataFrame) -> DataFrame:
    """Chain rows with ``spot`` replaced by the validated price: the exact
    expiry's spot, else the date-wide spot, else null; ``spot_level`` says
    which. The join is on (symbol, snapshot_date), the same partitioning the
    per-date rank windows use, so the two share one exchange."""
    lookup = spot_lookup(prices)
    by_expiry = F.try_element_at(F.col("expiry_spots"), F.col("expiry"))
    joined = chains.drop("spot").join(lookup, ["symbol", "snapshot_date"], "left")
    spot = F.coalesce(by_expiry, F.col("date_spot"))
    level = F.when(by_expiry.isNotNull(), F.lit("expiry")).when(F.col("date_spot").isNotNull(), F.lit("date"))
    return joined.withColumn("spot", spot).withColumn("spot_level", level).drop("expiry_spots", "date_spot")


def latest_spots(files: DataFrame, prices: DataFrame) -> DataFrame:
    """The latest usable price that was quoted by each file's modification time.

    ``files`` are keyed files. A price counts for its own expiry or, without
    one, for every expiry of its symbol, also on later dates. Of prices quoted at
    the same time, one for the exact expiry goes first, then the more trusted
    source, then the greatest id. Files without such a price have nulls.

    Times are compared within one day; the last price of each day is carried
    over to the next ones. A task thus holds one day of one symbol and expiry."""
    expiry = F.coalesce(F.col("expiry").cast("string"), F.lit("")).alias("for_expiry")
    trust = sum((F.when(F.col("source") == s, i + 1).otherwise(0) for i, s in enumerate(SOURCE_TRUST)), F.lit(0))
    quote = F.struct("quoted_at", trust.alias("trust"), "price_id", "spot")
    file = F.struct("file_id", "expiry", "modified_at")
    quoted = prices.where(usable(F.col("spot"))).select(
        clean_symbol("symbol").alias("symbol"), expiry, F.col("quoted_at").alias("time"), quote.alias("quote"), F.lit(None).alias("file")
    )
    asked = files.select(
        "symbol", F.explode(F.array_distinct(F.array(expiry, F.lit("")))).alias("for_expiry"),
        F.col("modified_at").alias("time"), F.lit(None).alias("quote"), file.alias("file"),
    )
    key = ["symbol", "for_expiry"]
    events = quoted.unionByName(asked).withColumn("day", F.to_date("time"))
    # A price quoted in the same instant as a file was written still counts for it.
    in_day = Window.partitionBy(*key, "day").orderBy("time", F.col("file").isNotNull(), "quote")
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*key, "day").agg(F.max("quote").alias("last_quote")).select(
        *key, "day", F.last("last_quote", ignorenulls=True).over(earlier).alias("carried")
    )
    so_far = F.last("quote", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    found = events.withColumn("so_far", so_far).where("file is not null").join(days, [*key, "day"])
    found = found.withColumn("found", F.coalesce("so_far", "carried"))
    ranked = F.struct("found.quoted_at", (F.col("for_expiry") != "").alias("exact"), "found.trust", "found.price_id", "found.spot")
    return found.groupBy("file", "symbol").agg(F.max(F.when(F.col("found").isNotNull(), ranked)).alias("best")).select(
        "file.file_id", "symbol", "file.expiry", "file.modified_at", "best.price_id", "best.spot", "best.quoted_at"
    )
