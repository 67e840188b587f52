"""Line-level parsing of vendor exports.

A scan joins the line table to a file table on ``file_id`` (the only join
that moves line rows before the strike join), splits each body line into
cells and parses the positions its layout uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.text import csv_cells, parse_cell
from chainlens.schema import FIELDS


def body_cells(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Body lines (after line 1) of ``files`` with their cells. Every column
    of ``files`` (file_id and kind at least) is carried along."""
    body = lines.where(F.col("line_no") > 1).select("file_id", "line_no", "text")
    return body.join(files, "file_id").select(
        *[F.col(c) for c in files.columns], "line_no", csv_cells("text").alias("cells")
    )


def parse_fields(cells: DataFrame, kind: str, keep: list[str] | None = None) -> DataFrame:
    """Parse the positions of ``kind``'s layout; keep lines whose strike parses."""
    keep = keep or []
    parsed = cells.where(F.col("kind") == kind).select(
        *keep,
        "file_id",
        "line_no",
        *[parse_cell(F.col("cells"), pos, form).alias(name) for name, pos, form in FIELDS[kind]],
    )
    return parsed.where(F.col("strike").isNotNull())


def parse_both_layouts(cells: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse lines of both kinds at once: each line's fields by its own
    kind's layout, and null for fields its layout lacks. Lines whose strike
    does not parse are dropped. One pass over the cells serves both kinds, so
    the line table is scanned and joined to its files once."""
    keep = keep or []
    names = list(dict.fromkeys(n for fields in FIELDS.values() for n, _, _ in fields))

    def field(name: str):
        expr = None
        for kind, fields in FIELDS.items():
            for n, pos, form in fields:
                if n == name:
                    parsed = parse_cell(F.col("cells"), pos, form)
                    expr = F.when(F.col("kind") == kind, parsed) if expr is None else expr.when(F.col("kind") == kind, parsed)
        return expr

    parsed = cells.select(*keep, "kind", "file_id", "line_no", *[field(n).alias(n) for n in names])
    return parsed.where(F.col("strike").isNotNull())


def kind_fields(parsed: DataFrame, kind: str, keep: list[str] | None = None) -> DataFrame:
    """Rows of one kind from ``parse_both_layouts`` with that layout's fields."""
    keep = keep or []
    return parsed.where(F.col("kind") == kind).select(
        *keep, "file_id", "line_no", *[name for name, _, _ in FIELDS[kind]]
    )


def scan_kind(lines: DataFrame, keys: DataFrame, kind: str) -> DataFrame:
    """Strike lines of every keyed file of ``kind``."""
    files = keys.where(F.col("kind") == kind).select("file_id", "kind")
    return parse_fields(body_cells(lines, files), kind)


def clean_numbers(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Volume, open interest and strike of every body line of quotes files,
    footers included; junk is null."""
    files = keys.where(F.col("kind") == "quotes").select("file_id", "kind")
    wanted = {"strike", "call_volume", "call_oi", "put_volume", "put_oi"}
    cols = [(n, p, f) for n, p, f in FIELDS["quotes"] if n in wanted]
    return body_cells(lines, files).select(
        "file_id", "line_no", *[parse_cell(F.col("cells"), p, f).alias(n) for n, p, f in cols]
    )


def clean_percents(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Call and put IV fractions of every body line of every keyed file."""
    files = keys.select("file_id", "kind")
    cells = body_cells(lines, files)

    def iv(side: str):
        expr = None
        for kind, fields in FIELDS.items():
            (pos,) = [p for n, p, _ in fields if n == f"{side}_iv"]
            c = parse_cell(F.col("cells"), pos, "percent")
            expr = F.when(F.col("kind") == kind, c) if expr is None else expr.when(F.col("kind") == kind, c)
        return expr

    return cells.select("file_id", "line_no", "kind", iv("call").alias("call_iv"), iv("put").alias("put_iv"))
