"""File-level checks of landing exports, computed in one pass over the lines.

``file_profile`` reads every line once and reduces it to one row per file:
the header width and its verdict against each layout, body line counts, the
widest body line and, per parsed position, how many body cells fail to parse.
All aggregates are fixed-width, so the plan is a hash aggregation that
combines map-side; only one small partial row per file and task is shuffled.

``file_facts`` joins that profile to the keyed files once; the header,
width, strike and invalid-cell reports are projections of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.text import cell_text, csv_cells, parse_cell, strip_space
from chainlens.schema import EXPECTED_HEADERS, EXPECTED_WIDTH, FIELDS, STRIKE_POSITION


def _parsed_positions() -> dict[int, str]:
    """Every (position, form) parsed by either layout; forms never conflict."""
    positions: dict[int, str] = {}
    for fields in FIELDS.values():
        for _, pos, form in fields:
            if positions.setdefault(pos, form) != form:
                raise ValueError(f"position {pos} is parsed two ways")
    return dict(sorted(positions.items()))


PARSED_POSITIONS = _parsed_positions()


def bad_count_column(pos: int) -> str:
    return f"n_bad_{pos}"


def normalized(cells: Column) -> Column:
    """Header cells trimmed of white space and lower-cased."""
    return F.transform(cells, lambda c: F.lower(strip_space(cell_text(c))))


def by_kind(values: dict[str, Column]) -> Column:
    """A column choosing, per row's ``kind``, one of several columns."""
    expr = None
    for kind, value in values.items():
        cond = F.col("kind") == kind
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def file_profile(lines: DataFrame) -> DataFrame:
    """One row per file that has lines, from a single hash aggregation."""
    cells = lines.select("file_id", "line_no", csv_cells("text").alias("cells"))
    header = F.col("line_no") == 1
    body = F.col("line_no") > 1
    width = F.size("cells")
    aggs = [
        F.count_if(header).alias("n_header_lines"),
        F.max(F.when(header, width)).alias("n_columns"),
        F.count_if(body).alias("n_body"),
        F.max(F.when(body, width)).alias("max_cells"),
    ]
    for kind, names in EXPECTED_HEADERS.items():
        expected = F.array(*[F.lit(n) for n in names])
        aggs.append(F.max(F.when(header, normalized(F.col("cells")) == expected)).alias(f"header_is_{kind}"))
    for kind, expected_width in EXPECTED_WIDTH.items():
        aggs.append(F.count_if(body & (width > expected_width)).alias(f"n_long_{kind}"))
    for pos, form in PARSED_POSITIONS.items():
        aggs.append(F.count_if(body & parse_cell(F.col("cells"), pos, form).isNull()).alias(bad_count_column(pos)))
    return cells.groupBy("file_id").agg(*aggs)


def file_facts(keys: DataFrame, profile: DataFrame) -> DataFrame:
    """Per keyed file: key columns and every file-level verdict."""
    joined = keys.join(profile, "file_id", "left")
    n_columns = F.coalesce(F.col("n_columns"), F.lit(0)).cast("int")
    passes = F.coalesce(by_kind({k: F.col(f"header_is_{k}") for k in EXPECTED_HEADERS}), F.lit(False))
    n_long = F.coalesce(by_kind({k: F.col(f"n_long_{k}") for k in EXPECTED_WIDTH}), F.lit(0))
    n_body = F.coalesce(F.col("n_body"), F.lit(0))
    dropped = F.coalesce(by_kind({k: F.col(bad_count_column(p)) for k, p in STRIKE_POSITION.items()}), F.lit(0))
    return joined.select(
        *keys.columns,
        n_columns.alias("n_columns"),
        passes.alias("passes"),
        n_long.alias("n_long"),
        (n_long > 0).alias("is_ragged"),
        F.col("max_cells").cast("int").alias("max_cells"),
        n_body.alias("n_body"),
        (n_body - dropped).alias("n_kept"),
        dropped.alias("n_dropped"),
        *[F.col(bad_count_column(p)) for p in PARSED_POSITIONS],
    )


def header_contract(facts: DataFrame) -> DataFrame:
    """Header verdict per keyed file: column count and every cell (trimmed,
    lower-cased) equal to the expected name at its position."""
    return facts.select("file_id", "kind", "n_columns", "passes")


def ragged_files(facts: DataFrame) -> DataFrame:
    """Keyed files with a body line wider than their layout."""
    return facts.where(F.col("n_long") > 0).select("file_id", "kind", "n_long", "max_cells")


def valid_strikes(facts: DataFrame) -> DataFrame:
    """Body lines per keyed file kept or dropped by the strike parse."""
    return facts.where(F.col("n_body") > 0).select("file_id", "kind", "n_body", "n_kept", "n_dropped")


def invalid_cells(files: DataFrame, facts: DataFrame) -> DataFrame:
    """Missing or unparseable cells per file and parsed field, footer included.

    ``files`` holds the file ids to report on.
    """
    def field_counts(kind: str) -> Column:
        return F.array(
            *[
                F.struct(F.lit(name).alias("field"), F.col(bad_count_column(pos)).alias("n_invalid"))
                for name, pos, _ in FIELDS[kind]
            ]
        )

    per_kind = by_kind({k: field_counts(k) for k in FIELDS})
    return (
        facts.join(files.select("file_id"), "file_id", "left_semi")
        .where(F.col("n_body") > 0)
        .select("file_id", F.inline(per_kind))
        .where(F.col("n_invalid") > 0)
    )


def accepted_header_names(spark, synonyms: DataFrame | None = None) -> DataFrame:
    """Accepted names per kind and position: the expected header, plus any
    listed synonym. One row per known kind, so two rows at most."""
    rows = [(kind, pos, name) for kind, names in EXPECTED_HEADERS.items() for pos, name in enumerate(names)]
    names = spark.createDataFrame(rows, "kind string, position int, name string")
    if synonyms is not None:
        extra = synonyms.select(
            F.col("file_kind").alias("kind"),
            F.col("position").cast("int").alias("position"),
            F.lower(strip_space("synonym")).alias("name"),
        ).where(F.col("kind").isin(list(EXPECTED_HEADERS)))
        names = names.unionByName(extra)
    per_position = names.groupBy("kind", "position").agg(F.collect_set("name").alias("names"))
    return per_position.groupBy("kind").agg(
        F.sort_array(F.collect_list(F.struct("position", "names"))).alias("accepted")
    )


def header_with_synonyms(keys: DataFrame, lines: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Header verdicts that also accept listed synonyms at their positions.

    Reads only header lines (line 1) and checks each cell against the
    accepted names of its kind and position.
    """
    accepted = accepted_header_names(keys.sparkSession, synonyms)
    header = lines.where(F.col("line_no") == 1).select("file_id", csv_cells("text").alias("cells"))
    joined = (
        keys.select("file_id", "kind")
        .join(header, "file_id", "left")
        .join(F.broadcast(accepted), "kind", "left")
    )
    norm = normalized(F.col("cells"))
    n = F.coalesce(F.size("cells"), F.lit(0))
    expected_width = by_kind({k: F.lit(w) for k, w in EXPECTED_WIDTH.items()})
    matches = F.forall(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.array_contains(F.get(F.col("accepted"), i).getField("names"), F.get(norm, i)),
    )
    passes = F.coalesce((n == expected_width) & (n > 0) & matches, F.lit(False))
    return joined.select("file_id", "kind", n.cast("int").alias("n_columns"), passes.alias("passes"))
