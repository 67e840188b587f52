"""Odd landing text: very long cells, and exports read from a real folder."""

from __future__ import annotations

from chainlens.functions.text import csv_cells


def test_unclosed_quote_and_very_long_cell(spark):
    # A made-up footer with an unclosed quote and 100,000 characters.
    lines = [('"5,000.00",' + "x" * 100_000 + ',"open',), ('a,"b,c",,',)]
    rows = spark.createDataFrame(lines, "text string").select(csv_cells("text").alias("cells")).collect()
    assert [len(c) for c in rows[0].cells] == [10, 100_000, 5]
    assert list(rows[1].cells) == ["a", '"b,c"', "", ""]
