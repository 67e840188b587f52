"""Exposure and dealer measures on small rows whose results were worked out by hand."""

from __future__ import annotations

import math

import pytest

from chainlens.operators.exposures import add_exposures, rank_by_magnitude
from chainlens.operators.scoring import dealer_metrics


def doubles(*names):
    return ", ".join(f"{name} double" for name in names)


def test_exposures_of_one_strike(spark):
    greeks = [f"{side}_{name}" for side in ("call", "put") for name in ("oi", "gamma", "delta", "vanna", "theta", "iv")]
    values = (5.0, 0.02, 0.4, 0.1, -0.5, 0.3, 3.0, 0.01, -0.6, None, math.nan, 0.5)
    rows = spark.createDataFrame([(10.0, 12.0, *values), (None, 12.0, *values)], doubles("spot", "strike", *greeks))
    priced, unpriced = sorted(add_exposures(rows).collect(), key=lambda r: r.spot is None)
    expected = {
        "call_gex": 1000, "put_gex": 300, "net_gex": 700, "total_gex": 1300,
        "call_dex": 2000, "put_dex": -1800, "net_dex": 3800,
        "call_vex": 50, "put_vex": 0, "net_vex": 50,
        "call_theta_exp": -250, "put_theta_exp": 0, "net_tex": -250, "net_theta_exp": -250,
        "call_ivxoi": 1.5, "put_ivxoi": 1.5, "ivxoi": 3,
        "distance_to_spot": 2, "rel_dist": 0.2, "oi_imbalance": 2,
    }
    assert {name: priced[name] for name in expected} == pytest.approx(expected)
    assert (unpriced.net_gex, unpriced.net_dex, unpriced.distance_to_spot) == (None, None, None)
    assert (unpriced.net_vex, unpriced.ivxoi) == pytest.approx((50, 3))


def test_ranks_share_ties_and_skip_missing_values(spark):
    rows = spark.createDataFrame([("A", v) for v in (5.0, -5.0, 3.0, None, -7.0)] + [("B", 1.0)], "symbol string, measure double")
    found = rows.select("*", rank_by_magnitude("measure", ["symbol"]).alias("place")).collect()
    assert {(r.symbol, r.measure): r.place for r in found} == {
        ("A", -7.0): 1, ("A", 5.0): 2, ("A", -5.0): 2, ("A", 3.0): 4, ("A", None): None, ("B", 1.0): 1,
    }


def test_dealer_measures_by_moneyness(spark):
    greeks = [f"{side}_{name}" for side in ("call", "put") for name in ("oi", "delta", "gamma", "vega")]
    call, put = (10.0, 0.6, 0.02, 0.1), (20.0, -0.4, 0.03, 0.2)
    rows = [(100.0, 90.0, *call, *put), (100.0, 110.0, *call, *put), (100.0, 100.005, *call, *put[:3], None), (None, 120.0, *call, *put)]
    found = {r.strike: r for r in dealer_metrics(spark.createDataFrame(rows, doubles("spot", "strike", *greeks))).collect()}
    below, above, at, unpriced = (found[k] for k in (90.0, 110.0, 100.005, 120.0))
    measures = lambda r: (r.sign_call, r.sign_put, r.dex, r.gex, r.gex_skew)
    assert measures(below) == pytest.approx((1, -1, 200, -40, -80))
    assert measures(above) == pytest.approx((-1, 1, 200, 40, 80))
    assert measures(at) == pytest.approx((0, 0, 200, 0, 0))
    assert (below.vol_shock, at.vol_shock) == (pytest.approx(-500), None)
    assert (unpriced.sign_call, unpriced.gex, unpriced.dex) == (None, None, pytest.approx(200))
