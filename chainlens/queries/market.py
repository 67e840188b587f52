"""What landed quotes and spot prices say about the market, over a folder of
tables (``export_files``, ``export_lines`` and ``spot_prices``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.jobs import summarize_volatility
from chainlens.operators import levels as lv
from chainlens.operators import outcomes as oc
from chainlens.operators import quotes as qu
from chainlens.operators import volatility as vo
from chainlens.operators.exposures import vanna_from_volatility
from chainlens.operators.spot import latest_spots, with_spot
from chainlens.plans.landing import LandingRun
from chainlens.queries.landing import landing_run
from chainlens.queries.stored import landed_scores, priced_chains, score_run
from chainlens.session import scratch_path
from chainlens.sources import tables
from chainlens.streaming.spots import SpotAudit, price_stream


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    run = landing_run(spark, root)
    return qu.quoted_prices(run.lines, run.accepted)


def _chains(spark: SparkSession, root: str) -> DataFrame:
    run = landing_run(spark, root)
    run.freeze()
    return run.projected


def implied_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Volatilities that the bid and ask of each landed quote imply."""
    return qu.quote_volatility(_quotes(spark, root), tables.spot_prices(spark, root))


def spot_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The latest usable spot that each vendor export could have been priced with."""
    return latest_spots(LandingRun(tables.export_files(spark, root)).keys, tables.spot_prices(spark, root))


def max_pain(spark: SparkSession, root: str) -> DataFrame:
    """Per landed chain, the strike at which expiring options pay their holders least."""
    run = landing_run(spark, root)
    run.freeze()
    return lv.max_pain(run.chains)


def constant_maturity_iv(spark: SparkSession, root: str) -> DataFrame:
    """At-the-money volatility of each symbol and date for terms of 7 and 30 days."""
    return vo.constant_maturity(vo.at_the_money(_chains(spark, root), tables.spot_prices(spark, root)))


def iv_baseline(spark: SparkSession, root: str) -> DataFrame:
    """At-the-money volatility against its own mean of the 30 days before."""
    return vo.against_baseline(vo.at_the_money(_chains(spark, root), tables.spot_prices(spark, root)))


def price_convexity(spark: SparkSession, root: str) -> DataFrame:
    """Bids that break the convexity of option prices across strikes."""
    return qu.convexity_breaks(_quotes(spark, root))


def spot_stream(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all spot prices, read as a stream into new folders under the
    shared checkpoint folder."""
    base = scratch_path(spark, "spot-audit")
    audit = SpotAudit(base)
    prices = price_stream(spark, tables.table_path(root, tables.SPOT_PRICES), batch_bytes=64 << 20)
    audit.start(prices, f"{base}/checkpoint").awaitTermination()
    return audit.verdicts(spark)


def iv_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """The usual range of each symbol's implied volatility, from summaries per
    date that are stored under the shared checkpoint folder."""
    return summarize_volatility(_chains(spark, root), scratch_path(spark, "volatility-summaries"))


def exposure_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Net exposures of each date by expiry, month and symbol and over the market."""
    return lv.exposure_rollup(priced_chains(spark, root, freeze=True))


def landed_vanna(spark: SparkSession, root: str) -> DataFrame:
    """Vanna of landed chains from their implied volatility, and its exposure."""
    return vanna_from_volatility(with_spot(_chains(spark, root), tables.spot_prices(spark, root)))


def premium_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Landed strikes whose flags approve selling an option, with its yearly yield."""
    run = landing_run(spark, root)
    scores = score_run(run, root)
    return oc.premium_candidates(scores, qu.quoted_prices(run.lines, run.accepted))


def flag_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How often flagged strikes ended in the money at expiry."""
    return oc.flag_outcomes(landed_scores(spark, root), tables.spot_prices(spark, root))
