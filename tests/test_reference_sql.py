"""Every query that has reference SQL returns the same rows as that SQL run
by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from chainlens.queries import landing, reference_sql, scores, stored
from tests.compare import diff, duckdb_rows, spark_rows

TABLES = [
    "export_files", "export_lines", "spot_prices", "chain_snapshots", "score_sheets",
    "diagnosis_requests", "band_labels", "header_synonyms",
]
MODULES = (landing, stored, scores)
ALIASES = {"round_floats": "round_floats_query"}


def query_fn(name):
    attr = ALIASES.get(name, name)
    for module in MODULES:
        fn = getattr(module, attr, None)
        if fn is not None and fn.__module__ == module.__name__:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    df = query_fn(name)(spark, root)
    cols, expected = duckdb_rows(reference_sql()[name], root, TABLES)
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    problems = diff(spark_rows(df), expected)
    assert not problems, "\n".join(problems)
