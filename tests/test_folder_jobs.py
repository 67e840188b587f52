"""Jobs over folders of files made up for the tests: any path, any name, several runs."""

from __future__ import annotations

import os

import pytest

from chainlens.jobs import score_folder
from chainlens.sources import tables

NAMES = ["a b.csv", "a+b.csv", "a%20b.csv", "a%b.csv", "$x.csv", "#x.csv", "é.csv", "_u.csv", ".h.csv", "[x].csv", "a;b.csv"]


def test_sheets_are_scored_by_header_names(spark, data_dir, tmp_path):
    names = ["spot", "strike", "call_delta", "put_delta", "call_gamma", "put_gamma", "call_oi", "put_oi", "call_vega", "put_vega"]
    others = {"put_delta": "puts_delta", "call_oi": "Call_Open_Interest", "spot": "Spot"}
    rows = [[100, 99, 0.5, -0.5, 0.1, 0.1, 10, 10, 1, 1], [100, 101, 0.5, -0.5, 0.1, 0.1, 30, 10, 1, 1]]
    folder = tmp_path / "in"
    folder.mkdir()
    write = lambda number, head, body: (folder / f"{number}.csv").write_text("\n".join(",".join(map(str, r)) for r in [head, *body]) + "\n")
    write(1, names, rows)
    write(2, ["note", *[others.get(n, n) for n in reversed(names)]], [['"a, b"', *reversed(r)] for r in rows])
    write(3, names[1:], [r[1:] for r in rows])
    write(4, names, [rows[0], [*rows[1][:6], -5, *rows[1][7:]]])
    write(5, ["expiry", *names], [["2025-07-18", *r] for r in rows] * 2)
    labels = tables.band_labels(spark, f"{data_dir}/sf0.001")
    found = score_folder(spark, str(folder), labels, f"{tmp_path}/out").collect()
    scores = {n: sorted((r.strike, r.dex_z, r.dex_meaning) for r in found if r.sheet_id == n) for n in range(1, 6)}
    assert [s[:2] for s in scores[1]] == [(99.0, 1.0), (101.0, -1.0)] and scores[2] == scores[1] and not scores[3] and not scores[4]
    assert len(scores[5]) == 4 and {str(r.expiry) for r in found if r.sheet_id == 5} == {"2025-07-18"}
    report = {r.sheet_id: (r.missing_columns, r.n_negative_oi) for r in spark.read.parquet(f"{tmp_path}/out/reports/rejected_sheets").collect()}
    assert report == {3: ("spot", None), 4: (None, 1)}
    (part,) = (tmp_path / "out" / "csv" / "sheet_id=5").glob("*.csv")
    assert [line.split(",")[2] for line in part.read_text().splitlines()] == ["strike", "99.0", "99.0", "101.0", "101.0"]
