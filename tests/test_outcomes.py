"""Vanna, premiums and outcomes on small rows made up for the tests and against plain sums over the tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import pytest

from chainlens.operators import files
from chainlens.operators.exposures import vanna_from_volatility
from chainlens.operators.outcomes import flag_outcomes, premium_candidates
from chainlens.queries import market

DAY, EXPIRY = date(2025, 7, 1), date(2025, 7, 18)
KEY = "symbol string, snapshot_date date, expiry date"


def delta(spot, strike, volatility, time):
    return math.erfc(-(math.log(spot / strike) / volatility / math.sqrt(time) + volatility * math.sqrt(time) / 2) / math.sqrt(2)) / 2


def test_vanna_is_the_slope_of_delta(spark):
    rows = [("A", DAY, EXPIRY, 100.0, k, 10.0, 4.0, iv, put_iv) for k, iv, put_iv in [(95.0, 0.3, 0.4), (104.0, 0.2, None), (0.0, 0.2, 0.0), (100.0, None, None)]]
    rows.append(("A", DAY, DAY, 100.0, 95.0, 10.0, 4.0, 0.3, 0.4))
    columns = "spot double, strike double, call_oi double, put_oi double, call_iv double, put_iv double"
    found = {(r.expiry, r.strike): r for r in vanna_from_volatility(spark.createDataFrame(rows, f"{KEY}, {columns}")).collect()}
    slope = lambda k, iv: (delta(100, k, iv + 1e-5, 17 / 365) - delta(100, k, iv - 1e-5, 17 / 365)) / 2e-5
    first, second = found[EXPIRY, 95.0], found[EXPIRY, 104.0]
    assert (first.call_vanna, first.put_vanna) == (pytest.approx(slope(95, 0.3), rel=1e-6), pytest.approx(slope(95, 0.4), rel=1e-6))
    assert first.net_vex == pytest.approx(first.call_vanna * 1000 - first.put_vanna * 400) and second.put_vanna is None
    assert second.net_vex == second.call_vex == pytest.approx(slope(104, 0.2) * 1000, rel=1e-6) and second.put_vex == 0
    assert [found[k].call_vanna for k in [(DAY, 95.0), (EXPIRY, 100.0), (EXPIRY, 0.0)]] == [None] * 3
    assert sorted(r.net_vex_rank for (e, _), r in found.items() if e == EXPIRY) == [1, 2, 3, 3]


def test_premiums_of_approved_strikes(spark):
    scores = spark.createDataFrame([
        ("A", DAY, EXPIRY, 95.0, 100.0, "CSP_OK", "CC_NO"), ("A", DAY, EXPIRY, 95.0, 100.0, "CSP_OK", "CC_OK"),
        ("A", DAY, EXPIRY, 105.0, 100.0, "CSP_OK", "CC_CONDITIONAL"), ("A", DAY, EXPIRY, 110.0, 100.0, "CSP_OK", "CC_OK"), ("A", DAY, DAY, 95.0, 100.0, "CSP_OK", "CC_NO"),
    ], f"{KEY}, strike double, spot double, csp_flag string, cc_flag string")
    quotes = spark.createDataFrame([
        ("A", DAY, EXPIRY, 95.0, 6.5, 1.25), ("A", DAY, EXPIRY, 95.0, None, 1.0), ("A", DAY, EXPIRY, 105.0, 9.0, 4.0),
        ("A", DAY, EXPIRY, 110.0, 0.0, None), ("A", DAY, DAY, 95.0, 1.0, 1.0),
    ], f"{KEY}, strike double, call_bid double, put_bid double")
    found = {(r.expiry, r.strike, r.side): (r.bid, r.time_value, r.days_to_expiry, r.yearly_yield) for r in premium_candidates(scores, quotes).collect()}
    assert found == {
        (EXPIRY, 95.0, "put"): (1.0, 1.0, 17, pytest.approx(1 / 95 * 365 / 17)), (EXPIRY, 95.0, "call"): (6.5, 1.5, 17, pytest.approx(1.5 / 100 * 365 / 17)),
        (EXPIRY, 105.0, "put"): (4.0, -1.0, 17, pytest.approx(-1 / 105 * 365 / 17)), (DAY, 95.0, "put"): (1.0, 1.0, 0, None),
    }


def test_outcomes_of_flags(spark):
    z = (0.1, 0.1, 0.1, 0.1)
    rows = [
        ("A", DAY, EXPIRY, 95.0, "P", "C", *z), ("A", DAY, EXPIRY, 105.0, "P", "C", *z), ("A", DAY, EXPIRY, 100.0, "P", "D", *z),
        ("A", DAY, EXPIRY, 95.0, "P", "C", None, *z[1:]), ("A", DAY, DAY, 95.0, "P", "C", *z), ("A", DAY, EXPIRY + timedelta(1), 95.0, "P", "C", *z),
    ]
    scores = spark.createDataFrame(rows, f"{KEY}, strike double, csp_flag string, cc_flag string, dex_z double, gex_z double, gex_skew_z double, vol_shock_z double")
    prices = spark.createDataFrame([(1, "a", EXPIRY, None, 100.0), (2, "a", DAY, None, 1.0)], "price_id long, symbol string, snapshot_date date, expiry date, spot double")
    found = {(r.side, r.flag): (r.n_scored, r.n_settled, r.n_in_money, r.in_money_rate) for r in flag_outcomes(scores, prices).collect()}
    assert found == {("put", "P"): (4, 3, 1, pytest.approx(1 / 3)), ("call", "C"): (3, 2, 1, 0.5), ("call", "D"): (1, 1, 0, 0.0)}


def test_outcomes_of_landed_scores_add_up(spark, data_dir):
    rows = market.flag_outcomes(spark, f"{data_dir}/odd").collect()
    sums = Counter()
    for r in rows:
        sums[r.symbol, r.side, "scored"] += r.n_scored
        sums[r.symbol, r.side, "settled"] += r.n_settled
    assert rows and all(sums[s, "put", what] == sums[s, "call", what] for s, _, what in sums)
    assert all(r.bid > 0 and r.side in ("put", "call") for r in market.premium_candidates(spark, f"{data_dir}/odd").collect())
    assert market.landed_vanna(spark, f"{data_dir}/odd").where("call_vanna is not null").count() > 100


def test_premiums_check_the_landed_files_once(spark, data_dir, monkeypatch):
    profile, calls = files.file_profile, []
    monkeypatch.setattr(files, "file_profile", lambda lines: calls.append(1) or profile(lines))
    market.premium_candidates(spark, f"{data_dir}/sf0.001")
    assert len(calls) == 1
