"""Market queries against plain calculations, over the tables and over small rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainlens.functions.pricing import implied_volatility, normal_below
from chainlens.operators.levels import exposure_rollup, max_pain
from chainlens.operators.quotes import convexity_breaks, lower_hull
from chainlens.operators.spot import latest_spots, spot_audit
from chainlens.queries import landing, market, stored
from chainlens.sources import tables
from chainlens.streaming.spots import SpotAudit, price_stream
from tests.compare import diff, normalize, spark_rows

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])
DAY, EXPIRY = date(2025, 7, 1), date(2025, 7, 18)
KEY = "symbol string, snapshot_date date, expiry date"


def option_price(side, spot, strike, volatility, time):
    below = lambda x: math.erfc(-x / math.sqrt(2)) / 2
    deviation = volatility * math.sqrt(time)
    ahead = math.log(spot / strike) / deviation + deviation / 2
    call = spot * below(ahead) - strike * below(ahead - deviation)
    return call if side == "call" else call - spot + strike


def test_normal_distribution(spark):
    points = [x / 8 for x in range(-80, 81)]
    found = spark.createDataFrame([(x,) for x in points], "x double").select("x", normal_below(F.col("x")).alias("p")).collect()
    assert all(abs(r.p - math.erfc(-r.x / math.sqrt(2)) / 2) < 2e-12 for r in found)


def test_volatility_gives_the_price_back(spark):
    cases = [
        (side, option_price(side, spot, strike, volatility, days / 365), spot, strike, days / 365)
        for side in ("call", "put") for spot in (0.5, 100.0, 7000.0) for moneyness in (0.3, 0.8, 0.99, 1.0, 1.003, 1.5, 4.0)
        for strike in [spot * moneyness] for volatility in (0.03, 0.2, 1.0, 6.0) for days in (1, 30, 900)
    ]
    rows = spark.createDataFrame(cases, "side string, price double, spot double, strike double, time double")
    inputs = [F.col(c) for c in ("price", "spot", "strike", "time")]
    solved = rows.withColumn("iv", F.when(F.col("side") == "call", implied_volatility("call", *inputs)).otherwise(implied_volatility("put", *inputs)))
    n_solved = 0
    for r in solved.collect():
        floor, top = (max(r.spot - r.strike, 0), r.spot) if r.side == "call" else (max(r.strike - r.spot, 0), r.strike)
        if r.iv is None:
            assert r.price - floor < 1e-9 or top - r.price < 1e-9
        else:
            n_solved += 1
            assert abs(option_price(r.side, r.spot, r.strike, r.iv, r.time) - r.price) < 1e-5 * r.spot / 100 + 1e-7
    assert n_solved > 300


def test_impossible_prices_have_no_volatility(spark):
    cases = [(None, 10, 10, 1), (1, None, 10, 1), (1, 10, 0, 1), (1, 10, 10, 0), (1, 10, 10, -1), (10, 10, 10, 1), (0, 10, 10, 1), (1.9, 12, 10, 1)]
    rows = spark.createDataFrame([tuple(None if v is None else float(v) for v in c) for c in cases], "p double, s double, k double, t double")
    assert rows.where(implied_volatility("call", F.col("p"), F.col("s"), F.col("k"), F.col("t")).isNotNull()).isEmpty()


@FOLDERS
def test_implied_volatility_of_landed_quotes(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    found = {(r.file_id, r.line_no): r for r in market.implied_volatility(spark, root).collect()}
    accepted = {r.quotes_file_id for r in landing.landing_run(spark, root).accepted.collect()}
    scanned = {(r.file_id, r.line_no): r.strike for r in landing.scan_quotes(spark, root).collect() if r.file_id in accepted}
    assert {k: r.strike for k, r in found.items()} == scanned
    n_solved = 0
    for r in found.values():
        time = (r.expiry - r.snapshot_date).days / 365
        for side, mid, iv in (("call", r.call_mid, r.call_iv), ("put", r.put_mid, r.put_iv)):
            possible = None not in (mid, r.spot) and r.strike > 0 and time > 0
            if possible:
                floor, top = (max(r.spot - r.strike, 0), r.spot) if side == "call" else (max(r.strike - r.spot, 0), r.strike)
                possible = floor < mid < top
            if not possible:
                assert iv is None
            elif iv is not None:
                n_solved += 1
                assert abs(option_price(side, r.spot, r.strike, iv, time) - mid) < 0.001
            else:
                assert min(mid - floor, top - mid) < 0.01
    assert n_solved > 500


def plain_latest(file, prices):
    """The winning (price_id, spot, quoted_at) of ``file`` by the stated order."""
    trust = {"close": 3, "vendor": 2, "manual": 1}
    fits = [
        (p.quoted_at, p.expiry is not None, trust.get(p.source, 0), p.price_id, p.spot) for p in prices
        if p.clean == file.symbol and p.expiry in (None, file.expiry) and p.quoted_at <= file.modified_at
        and p.spot is not None and math.isfinite(p.spot) and p.spot > 0
    ]
    best = max(fits, default=None)
    return (best[3], best[4], best[0]) if best else (None, None, None)


@FOLDERS
def test_spot_as_of_equals_a_search_through_all_prices(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    prices = tables.spot_prices(spark, root).join(stored.clean_symbols(spark, root).selectExpr("price_id", "symbol as clean"), "price_id").collect()
    files = landing.landing_run(spark, root).keys.collect()
    found = {r.file_id: (r.symbol, r.expiry, r.modified_at, r.price_id, r.spot, r.quoted_at) for r in market.spot_as_of(spark, root).collect()}
    assert found == {f.file_id: (f.symbol, f.expiry, f.modified_at, *plain_latest(f, prices)) for f in files}


def test_spot_as_of_ties_and_gaps(spark):
    at = lambda day, hour=12: datetime(2025, 7, day, hour)
    prices = [
        (1, "a", None, 10.0, at(1), "close"), (2, "A ", EXPIRY, 11.0, at(1), "manual"), (3, "A", EXPIRY, 12.0, at(5), "other"),
        (4, "A", EXPIRY, 13.0, at(5), "vendor"), (5, "A", EXPIRY, 14.0, at(5), "vendor"), (6, "A", None, 15.0, at(5, 13), "close"),
        (7, "A", EXPIRY, float("nan"), at(6), "close"), (8, "A", DAY, 99.0, at(6), "close"), (9, "A", EXPIRY, 0.0, at(7), "close"),
    ]
    moments = {1: at(1, 11), 2: at(1), 3: at(4), 4: at(5), 5: at(5, 14), 6: at(20)}
    files = [(i, "A", EXPIRY, t) for i, t in moments.items()] + [(7, "A", None, at(5)), (8, "B", EXPIRY, at(20))]
    found = latest_spots(
        spark.createDataFrame(files, "file_id long, symbol string, expiry date, modified_at timestamp"),
        spark.createDataFrame(prices, "price_id long, symbol string, expiry date, spot double, quoted_at timestamp, source string"),
    )
    assert {r.file_id: r.price_id for r in found.collect()} == {1: None, 2: 2, 3: 2, 4: 5, 5: 6, 6: 6, 7: 1, 8: None}


def plain_max_pain(strikes):
    """``strikes``: strike -> [call open interest, put open interest]."""
    if not any(v > 0 for pair in strikes.values() for v in pair):
        return None, None
    payout = {p: 100 * sum(c * max(p - k, 0) + q * max(k - p, 0) for k, (c, q) in strikes.items()) for p in strikes}
    least = min(payout.values())
    best = min(p for p in payout if payout[p] <= least + 0.005)
    return best, payout[best]


@FOLDERS
def test_max_pain_equals_all_strike_pairs(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    chains = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for r in landing.landing_run(spark, root).chains.collect():
        held = chains[r.symbol, r.snapshot_date, r.expiry][r.strike]
        held[:] = max(held[0], r.call_oi or 0.0), max(held[1], r.put_oi or 0.0)
    found = market.max_pain(spark, root)
    assert not diff(spark_rows(found), normalize((*k, *plain_max_pain(s)) for k, s in chains.items()))


def test_max_pain_of_small_chains(spark):
    chains = {
        "GIVEN": [(10, 5, 0), (11, 0, 0), (12, 0, 2)], "TIE": [(10, 1, 0), (11, 0, 0), (12, 0, 1)], "NONE": [(10, None, -3), (11, 0, None)],
        "COPIES": [(10, 5, 0), (10, 5, 0), (11, 0, 0), (12, 0, 6)], "ONE": [(7, 3, 3)],
    }
    rows = [(s, DAY, EXPIRY, *[None if v is None else float(v) for v in r]) for s, chain in chains.items() for r in chain]
    found = max_pain(spark.createDataFrame(rows, f"{KEY}, strike double, call_oi double, put_oi double"))
    assert {r.symbol: (r.max_pain_strike, r.payout) for r in found.collect()} == {
        "GIVEN": (10, 400), "TIE": (10, 200), "NONE": (None, None), "COPIES": (12, 1000), "ONE": (7, 0),
    }


def money(spark, rows):
    rows = [(s, day, day + timedelta(days), days, iv) for s, day, days, iv in rows]
    return spark.createDataFrame(rows, f"{KEY}, days int, atm_iv double")


@FOLDERS
def test_volatility_terms_of_landed_chains(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    spots = {}
    for r in landing.landing_run(spark, root).projected.transform(lambda c: stored.st.attach_spot(c, tables.spot_prices(spark, root))).collect():
        spots[r.symbol, r.snapshot_date, r.expiry] = r.spot
    values, dates = defaultdict(lambda: defaultdict(list)), set()
    for r in landing.chain_projection(spark, root).collect():
        key = (r.symbol, r.snapshot_date, r.expiry)
        dates.add(key[:2])
        if (r.call_iv or 0) > 0 and (r.put_iv or 0) > 0 and spots[key] is not None and r.expiry > r.snapshot_date:
            values[key][r.strike] += [r.call_iv, r.put_iv]
    expiries = defaultdict(dict)
    for (symbol, day, expiry), strikes in values.items():
        nearest = min(strikes, key=lambda k: (abs(k - spots[symbol, day, expiry]), k))
        expiries[symbol, day][(expiry - day).days] = fmean(strikes[nearest])
    fixed, level = [], {}
    for symbol, day in dates:
        listed = expiries[symbol, day]
        for term in (7, 30):
            low, high = max((d for d in listed if d <= term), default=None), min((d for d in listed if d >= term), default=None)
            if low is None or high is None:
                fixed.append((symbol, day, term, None, None, None))
                continue
            part = (term - low) / (high - low) if high > low else 0
            variance = listed[low] ** 2 * low * (1 - part) + listed[high] ** 2 * high * part
            fixed.append((symbol, day, term, math.sqrt(variance / term), day + timedelta(low), day + timedelta(high)))
        if listed:
            best = min(listed, key=lambda d: (abs(d - 30), d))
            level[symbol, day] = (day + timedelta(best), listed[best])
    assert not diff(spark_rows(market.constant_maturity_iv(spark, root)), normalize(fixed))
    expected = []
    for (symbol, day), (expiry, iv) in level.items():
        before = [v for (s, d), (_, v) in level.items() if s == symbol and 1 <= (day - d).days <= 30]
        expected.append((symbol, day, expiry, iv, fmean(before) if before else None, len(before), iv / fmean(before) if before else None))
    assert not diff(spark_rows(market.iv_baseline(spark, root)), normalize(expected))


def plain_hull(asks, strike):
    heights = [asks[strike]] if strike in asks else []
    heights += [
        asks[a] + (asks[b] - asks[a]) * (strike - a) / (b - a) for a in asks for b in asks if a < strike < b
    ]
    return min(heights, default=None)


def test_convexity_breaks_equal_all_lines_between_asks(spark):
    rng, rows, expected = random.Random(4), [], []
    for chain in range(40):
        bids, asks = {}, {}
        for strike in range(10, 10 + rng.randint(1, 14)):
            for _ in range(rng.randint(1, 2)):
                bid, ask = (rng.choice([None, 0.0, -1.0, *[round(rng.uniform(0.1, 9), 2)] * 5]) for _ in range(2))
                rows.append((f"S{chain}", DAY, EXPIRY, float(strike), None, None, bid, ask))
                bids[strike] = max(bids.get(strike, 0), bid or 0)
                if (ask or 0) > 0:
                    asks[strike] = min(asks.get(strike, 99), ask)
        for strike, bid in bids.items():
            hull = plain_hull(asks, strike)
            if bid > 0 and hull is not None and bid > hull + 1e-6:
                expected.append((f"S{chain}", DAY, EXPIRY, "put", float(strike), bid, hull))
    rows += [("GIVEN", DAY, EXPIRY, k, b, a, None, None) for k, b, a in [(10.0, None, 5.0), (11.0, 3.8, 4.0), (12.0, None, 1.0)]]
    expected.append(("GIVEN", DAY, EXPIRY, "call", 11.0, 3.8, 3.0))
    quotes = spark.createDataFrame(rows, f"{KEY}, strike double, call_bid double, call_ask double, put_bid double, put_ask double")
    assert len(expected) > 40 and not diff(spark_rows(convexity_breaks(quotes)), normalize(expected))
    assert lower_hull([(0, 0), (1, 1), (2, 2), (3, 0)]) == [(0, 0), (3, 0)]
    assert convexity_breaks(quotes.limit(0)).collect() == []


@FOLDERS
def test_streamed_verdicts_equal_the_audit(spark, data_dir, folder, tmp_path):
    prices = tables.spot_prices(spark, f"{data_dir}/{folder}")
    expected = spark_rows(spot_audit(prices))
    assert not diff(spark_rows(market.spot_stream(spark, f"{data_dir}/{folder}")), expected)
    rows, events = prices.orderBy(F.xxhash64("price_id")).toArrow(), tmp_path / "events"
    events.mkdir()
    for start in range(0, len(rows), len(rows) // 5 + 1):
        pq.write_table(rows.slice(start, len(rows) // 5 + 1), events / f"{start:06}.parquet")
        # Each run is a new one that goes on where the last one stopped.
        SpotAudit(f"{tmp_path}/audit").start(price_stream(spark, str(events)), f"{tmp_path}/checkpoint").awaitTermination()
    audit = SpotAudit(f"{tmp_path}/audit")
    assert not diff(spark_rows(audit.verdicts(spark)), expected)
    audit.process_batch(spark.read.parquet(str(events / "000000.parquet")), 0)
    assert not diff(spark_rows(audit.verdicts(spark)), expected)


def test_a_backlog_of_small_price_files_is_one_batch(spark, tmp_path):
    prices = spark.range(40, numPartitions=4).selectExpr(
        "id as price_id", "'AB' as symbol", "date'2025-07-01' as snapshot_date", "cast(null as date) as expiry", "1.0D + id % 2 as spot"
    )
    prices.write.parquet(f"{tmp_path}/prices")
    audit = SpotAudit(f"{tmp_path}/audit")
    audit.start(price_stream(spark, f"{tmp_path}/prices", batch_bytes=1 << 20), f"{tmp_path}/checkpoint").awaitTermination()
    assert len(list((tmp_path / "audit/prices").glob("*/batch_id=*"))) == 1
    assert {(r.status, r["count"]) for r in audit.verdicts(spark).groupBy("status").count().collect()} == {("conflict", 40)}


@FOLDERS
def test_quantiles_stay_within_a_percent(spark, data_dir, folder):
    root, values = f"{data_dir}/{folder}", defaultdict(list)
    for r in landing.chain_projection(spark, root).select("symbol", "call_iv", "put_iv").collect():
        values[r.symbol] += [v for v in r[1:] if v is not None]
    found = {r.symbol: r for r in market.iv_quantiles(spark, root).collect()}
    assert {s: r.n_values for s, r in found.items()} == {s: len(v) for s, v in values.items() if v}
    for symbol, r in found.items():
        for p, v in ((0.1, r.iv_p10), (0.5, r.iv_p50), (0.9, r.iv_p90)):
            n = len(values[symbol])
            assert sum(x < v for x in values[symbol]) / n <= p + 0.01 and sum(x <= v for x in values[symbol]) / n >= p - 0.01
            assert v in values[symbol]


def test_rollup_levels(spark):
    rows = [
        ("A", DAY, EXPIRY, 10.0, 1.0, 2.0, None), ("A", DAY, EXPIRY, 10.0, 1.0, None, None), ("A", DAY, date(2025, 7, 25), None, None, None, 4.0),
        ("B", DAY, date(2025, 8, 1), 5.0, 7.0, 7.0, 7.0), ("B", EXPIRY, date(2025, 8, 1), 5.0, 8.0, 8.0, 8.0),
    ]
    found = exposure_rollup(spark.createDataFrame(rows, f"{KEY}, spot double, net_gex double, net_dex double, net_theta_exp double"))
    july, august = date(2025, 7, 1), date(2025, 8, 1)
    assert sorted(map(tuple, found.where(F.col("snapshot_date") == DAY).collect()), key=str) == sorted([
        (DAY, "market", None, None, None, 9.0, 9.0, 11.0, 3, 2),
        (DAY, "symbol", "A", None, None, 2.0, 2.0, 4.0, 2, 1), (DAY, "symbol", "B", None, None, 7.0, 7.0, 7.0, 1, 1),
        (DAY, "month", "A", july, None, 2.0, 2.0, 4.0, 2, 1), (DAY, "month", "B", august, None, 7.0, 7.0, 7.0, 1, 1),
        (DAY, "expiry", "A", july, EXPIRY, 2.0, 2.0, None, 1, 1), (DAY, "expiry", "A", july, date(2025, 7, 25), None, None, 4.0, 1, 0),
        (DAY, "expiry", "B", august, august, 7.0, 7.0, 7.0, 1, 1),
    ], key=str)
    assert found.where(F.col("snapshot_date") == EXPIRY).count() == 4


@FOLDERS
def test_rollup_of_priced_chains_adds_up(spark, data_dir, folder):
    rows = market.exposure_rollup(spark, f"{data_dir}/{folder}").collect()
    market_rows = {r.snapshot_date: r for r in rows if r.level == "market"}
    assert len({r.snapshot_date for r in rows}) == len(market_rows) > 5
    for level in ("symbol", "month", "expiry"):
        for day, total in market_rows.items():
            part = [r for r in rows if r.level == level and r.snapshot_date == day]
            assert (sum(r.n_chains for r in part), sum(r.n_priced for r in part)) == (total.n_chains, total.n_priced)
            for m in ("net_gex", "net_dex", "net_theta_exp"):
                assert sum(r[m] or 0 for r in part) == pytest.approx(total[m] or 0, rel=1e-9, abs=1e-3)
