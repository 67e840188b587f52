"""Column functions on small hand-built rows, odd values included.

Rounding is checked against NumPy's ``round`` as a brute-force oracle; the
parsers against the values a reader of the vendor text expects.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.functions.numeric import round_half_even
from chainlens.functions.text import (
    clean_symbol,
    csv_cells,
    parse_mdy_date,
    parse_number,
    parse_percent,
    parse_plain_number,
    parse_ymd_date,
)
from chainlens.operators.signals import z_band


def _apply(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


NUMBER_CASES = [
    ('"5,000.00"', 5000.0), ("1,200", 1200.0), (" 12 ", 12.0), ("\t3.5\t", 3.5), ("-0.5", -0.5), ("1e3", 1000.0),
    ("N/A", None), ("--", None), ("", None), ("nan", None), ("inf", None), ("1d", None), ("1.2.3", None),
    ("#VALUE!", None), ("unch", None), (None, None),
]


def test_parse_number(spark):
    got = _apply(spark, [v for v, _ in NUMBER_CASES], parse_number)
    assert got == [want for _, want in NUMBER_CASES]


PERCENT_CASES = [
    ("30.00%", 0.3), ("0.00%", 0.0), ('"12.5%"', 0.125), ("45", 0.45), (" 7% ", 0.07),
    ("1,234.5%", None), ("N/A", None), ("%", None), (None, None),
]


def test_parse_percent(spark):
    got = _apply(spark, [v for v, _ in PERCENT_CASES], parse_percent)
    for (_, want), value in zip(PERCENT_CASES, got):
        assert (value is None and want is None) or math.isclose(value, want, rel_tol=1e-12)


def test_parse_plain_number_keeps_commas_and_percents_invalid(spark):
    got = _apply(spark, ["1,200", "50%", " 7 ", "nan", "inf", "-0.25", ""], parse_plain_number)
    assert got == [None, None, 7.0, None, None, -0.25, None]


def test_clean_symbol(spark):
    raw = [" $$spx ", "spx", "$SPX", "SPX", " tsll", "SPXL", "$spxl", "aapl\t"]
    assert _apply(spark, raw, clean_symbol) == ["$SPX", "$SPX", "$SPX", "$SPX", "TSLL", "SPXL", "$SPXL", "AAPL"]


def test_dates(spark):
    mdy = ["12-19-2025", "02-30-2025", "13-05-2025", "2025-12-19", "1-2-2025"]
    assert _apply(spark, mdy, parse_mdy_date) == [dt.date(2025, 12, 19), None, None, None, None]
    ymd = ["2025-12-19", "2025-02-30", "12-19-2025", "2025-1-2"]
    assert _apply(spark, ymd, parse_ymd_date) == [dt.date(2025, 12, 19), None, None, None]


def test_csv_cells_respect_quotes(spark):
    lines = ['a,"5,000.00",,x', "1,2,3", '"Exported by vendor, with comma"', ""]
    got = _apply(spark, lines, csv_cells)
    assert got[0] == ["a", '"5,000.00"', "", "x"]
    assert got[1] == ["1", "2", "3"]
    assert len(got[2]) == 1
    assert got[3] == [""]


def test_round_half_even_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = [0.0005, 0.0015, 0.0025, -0.0004, -0.0, 0.5015, 1.0005, 2.675, 123456.7895, -27.0205]
    values += [float(x) for x in rng.normal(0, 1000, 200)] + [float(x) for x in np.round(rng.normal(0, 10, 100), 4)]
    got = _apply(spark, values + [float("nan"), None], round_half_even, "double")
    for v, g in zip(values, got):
        want = float(np.round(v, 3)) + 0.0
        assert g == want and math.copysign(1, g) == math.copysign(1, want if want != 0 else 1.0)
    assert got[-2:] == [None, None]


@pytest.mark.parametrize(
    "z,band",
    [(-5.0, 0), (-2.0, 0), (-1.9999, 1), (-1.5, 1), (-1.0, 2), (-0.75, 2), (-0.7499, 3), (0.0, 3), (0.75, 4),
     (1.4999, 4), (1.5, 5), (2.0, 5), (7.0, 5), (None, None)],
)
def test_z_band_edges(spark, z, band):
    assert _apply(spark, [z], z_band, "double") == [band]
