"""The stages from raw documents to packed sequences, on made-up documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.conftest import sentence

ITEM = sentence(200, 40)
COPIED = sentence(201, 300)
TEXTS = {
    1: sentence(202, 60),
    2: COPIED,
    3: COPIED,
    4: COPIED.rsplit(" ", 4)[0] + " with another end",
    5: sentence(203, 30) + " " + ITEM,
    6: sentence(204, 30) + " write to ann@mail.example.com " + sentence(205, 30),
    7: "too short",
    8: None,
    9: sentence(206, 9000),
}


@pytest.fixture()
def folder(spark, tmp_path):
    rows = [(i, text, "en", "s", len(text or "")) for i, text in TEXTS.items()] + [(1, TEXTS[1], "en", "s", len(TEXTS[1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        rows = docs.collect()
        kept[name] = sorted(r.doc_id for r in rows)
    assert kept["quality_rules"] == [1, 1, 2, 3, 4, 5, 6, 9]
    assert kept["near_duplicates"] == [1, 2, 5, 6, 9]
    assert kept["decontamination"] == kept["personal_data"] == [1, 2, 6, 9]
    texts = {r.doc_id: r.text for r in rows}
    assert texts == {i: TEXTS[i] for i in (1, 2, 9)} | {6: TEXTS[6].replace("ann@mail.example.com", "[email]")}
    assert all(r.n_chars == len(r.text) for r in rows)


def test_the_whole_run_places_every_kept_document(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {1, 2, 6, 9}
    fill = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 2048


def test_an_empty_table_passes_through(spark, tmp_path, folder):
    empty = tmp_path / "empty"
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(empty)).collect() == []
