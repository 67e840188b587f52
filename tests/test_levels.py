"""Levels, term sums and open-interest changes on small chains made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from chainlens.operators.levels import exposure_by_expiry, gamma_levels, open_interest_changes
from chainlens.operators.scoring import sheet_rejections
from chainlens.plans.scores import compute_scores, score_snapshots
from chainlens.queries import landing
from chainlens.sources import tables

DAY, EXPIRY = date(2025, 7, 1), date(2025, 7, 18)
KEY = "symbol string, snapshot_date date, expiry date"


def test_gamma_levels(spark):
    chains = {
        "FLIP": [(10, 3, 0, 1), (11, 5, 2, -5), (12, 5, 2, 6), (13, 1, 0, -4), (14, None, 1, 3)],
        "NEVER": [(10, 0, 0, 0), (11, None, None, None)],
        "BELOW": [(10, 1, 2, -1), (11, 1, 3, -1)],
        "REPEATED": [(10, 2, 0, -3), (10, 2, 0, 1), (11, 3, 0, 2.0001)],
    }
    rows = [(s, DAY, EXPIRY, 12.0, *[None if v is None else float(v) for v in r]) for s, c in chains.items() for r in c]
    rows.append(("UNPRICED", DAY, EXPIRY, None, 10.0, 1.0, 1.0, 1.0))
    schema = f"{KEY}, spot double, strike double, call_gex double, put_gex double, net_gex double"
    found = {r.symbol: (r.call_wall, r.put_wall, r.flip_strike) for r in gamma_levels(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        "FLIP": (11, 11, 14), "NEVER": (None, None, None), "BELOW": (10, 11, None), "REPEATED": (10, None, 11),
    }


def test_exposure_by_expiry_skips_nulls(spark):
    rows = [("A", DAY, EXPIRY, 1.0, None, 2.0), ("A", DAY, EXPIRY, None, None, 3.0), ("A", EXPIRY, DAY, 1.0, 1.0, 1.0)]
    priced = spark.createDataFrame(rows, f"{KEY}, net_gex double, net_dex double, net_theta_exp double")
    assert sorted(map(tuple, exposure_by_expiry(priced).collect())) == [
        ("A", DAY, EXPIRY, 17, 1.0, None, 5.0), ("A", EXPIRY, DAY, -17, 1.0, 1.0, 1.0),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_interest_changes_equal_a_plain_comparison(spark, data_dir, folder):
    chains = landing.landing_run(spark, f"{data_dir}/{folder}").chains.select(
        "symbol", "expiry", "snapshot_date", "strike", "call_oi", "put_oi"
    ).checkpoint()
    dates = defaultdict(lambda: defaultdict(dict))
    for symbol, expiry, day, strike, *sides in chains.collect():
        held = dates[symbol, expiry][day].setdefault(strike, [None, None])
        held[:] = [max((v for v in pair if v is not None), default=None) for pair in zip(held, sides)]
    expected = []
    for contract, by_day in dates.items():
        for before, day in zip(sorted(by_day), sorted(by_day)[1:]):
            for strike in by_day[before].keys() | by_day[day].keys():
                now, then = ([v or 0.0 for v in by_day[d].get(strike, (0.0, 0.0))] for d in (day, before))
                expected.append((*contract, day, strike, before, *now, *then, now[0] - then[0], now[1] - then[1]))
    found = open_interest_changes(chains).select(
        "symbol", "expiry", "snapshot_date", "strike", "previous_date",
        "call_oi", "put_oi", "previous_call_oi", "previous_put_oi", "call_oi_change", "put_oi_change",
    )
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_sheet_rejections_count_cells(spark):
    rows = [
        (1, -1.0, -2.0, 0.1, 0.1), (1, -1.0, -2.0, 0.1, None), (1, 5.0, None, -0.1, 0.1),
        (2, -0.0, 0.0, None, float("nan")), (3, 1.0, 1.0, 0.1, -0.5),
    ]
    coerced = spark.createDataFrame(rows, "sheet_id long, call_oi double, put_oi double, call_gamma double, put_gamma double")
    assert sorted(map(tuple, sheet_rejections(coerced).collect())) == [(1, 4, 1), (3, 0, 1)]


INPUTS = "spot double, strike double, call_delta double, put_delta double, call_gamma double, put_gamma double, " \
    "call_oi double, put_oi double, call_vega double, put_vega double"


def strike_row(strike, call_oi=10.0, spot=100.0):
    return (spot, strike, 0.5, -0.5, 0.1, 0.1, call_oi, 10.0, 1.0, 1.0)


def test_landed_chains_are_scored_near_the_money(spark, data_dir):
    labels = tables.band_labels(spark, f"{data_dir}/sf0.001")
    rows = [("A", DAY, EXPIRY, *strike_row(s, oi)) for s, oi in [(98.0, 10.0), (100.0, 20.0), (102.0, 30.0), (103.0, 900.0)]]
    rows += [("A", EXPIRY, EXPIRY, *strike_row(100.0, spot=None)), ("BAD", DAY, EXPIRY, *strike_row(100.0, -1.0))]
    rows += [("BAD", DAY, DAY, *strike_row(100.0))]
    found = score_snapshots(spark.createDataFrame(rows, f"{KEY}, {INPUTS}"), labels, 0.02).orderBy("snapshot_date", "strike").collect()
    z = 1.5**0.5
    assert [r.dex_z for r in found] == [pytest.approx(z), 0.0, pytest.approx(-z), None, None]
    assert found[0].dex_total == -50 * (10 + 20 + 30 + 900) + 4 * 500
    assert (found[4].csp_flag, found[4].cc_flag, found[4].dex_meaning) == ("CSP_CONDITIONAL", "CC_CONDITIONAL", "")


def test_any_table_with_the_inputs_can_be_scored(spark, data_dir):
    labels = tables.band_labels(spark, f"{data_dir}/sf0.001")
    table = spark.createDataFrame([strike_row(99.0, 10.0), strike_row(101.0, 30.0)], INPUTS)
    found = compute_scores(table, labels, identity=[], group=["expiry"], reject_by=[]).orderBy("strike").collect()
    assert [r.dex_z for r in found] == [1.0, -1.0]
    assert compute_scores(table.unionByName(spark.createDataFrame([strike_row(1.0, -5.0)], INPUTS)), labels,
                          identity=[], group=["expiry"], reject_by=[]).isEmpty()
