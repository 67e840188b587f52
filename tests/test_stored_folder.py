"""The exposure report of a folder of stored chain files."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainlens.jobs import report_stored_folder
from chainlens.schema import CHAIN_COLUMNS
from chainlens.sources.stored_folder import read_stored_chains

COLUMNS = [c for c in CHAIN_COLUMNS if "vega" not in c]


def line(columns, **values):
    return ",".join(str(values.get(c, "")) for c in columns)


def test_columns_are_taken_by_name_and_the_master_file_is_left_out(spark, tmp_path):
    # Made-up chains; the second file has its columns in another order and one measure more.
    folder = tmp_path / "in" / "processing"
    folder.mkdir(parents=True)
    key = {"snapshot_date": "2025-07-01", "expiry": "2025-07-18"}
    first = line(COLUMNS, symbol="NA", spot=10.0, strike=9, call_gamma="1.0E-2", call_oi=5, **key)
    (folder / "NA_2025-07-01.csv").write_text("\n".join([",".join(COLUMNS), first, first]) + "\n")
    mixed = ["net_gex", *reversed(COLUMNS)]
    second = line(mixed, symbol="$SPX", strike=9, put_oi=3, net_gex=77, **key)
    (folder / "$SPX_2025-07-01.csv").write_text("\r\n".join([",".join(mixed), second]))
    (folder / "options_unified_raw.csv").write_text("\n".join([",".join(COLUMNS), first]))
    (folder / "empty.csv").write_text("")

    report = report_stored_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    rows = sorted((r.symbol, r.spot, r.strike, r.net_gex, r.oi_imbalance, r.net_gex_rank) for r in report.collect())
    assert rows == [("$SPX", None, 9.0, None, -3.0, None), *[("NA", 10.0, 9.0, 500.0, 5.0, 1)] * 2]


def test_a_file_of_many_lines_is_read_line_by_line(spark, tmp_path):
    lines = [f"A,2025-07-01,2025-07-18,{i}" for i in range(20_000)]
    (tmp_path / "A_2025-07-01.csv").write_text("\n".join(["symbol,snapshot_date,expiry,strike", *lines]))
    chains = read_stored_chains(spark, str(tmp_path))
    assert chains.agg(F.count("symbol"), F.sum("strike")).first() == (20_000, 199_990_000.0)
