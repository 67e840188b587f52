"""Operators on tables whose own columns have the names that results use."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainlens.llm.decontamination import drop_contaminated, find_passages
from chainlens.llm.quality import judge_quality, keep_quality
from tests.llm.conftest import sentence

CLASHING = ["rejected_by", "measures", "verdict", "contaminated_key", "row_key", "n_words", "n_hit", "items", "block", "pair", "label"]


def with_clashes(docs):
    return docs.select("*", *[F.lit("own").alias(c) for c in CLASHING])


def test_stages_keep_clashing_columns(make_docs):
    passage = sentence(5, 20)
    docs = with_clashes(make_docs([sentence(6, 40), f"x {passage} y", None]))
    benchmark = make_docs([passage]).select(F.col("doc_id").alias("item_id"), "text")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert {r.contaminated_key for r in kept.collect()} == {"own"}
    assert keep_quality(docs).columns == docs.columns
    judged = judge_quality(docs, report=["n_words"])
    assert {r.doc_id: (r.measures.n_words, r.rejected_by) for r in judged.collect()} == {0: (40, None), 1: (22, None), 2: (0, "few_words")}


def test_texts_without_spaces_are_kept(make_docs):
    # Twelve clauses in Chinese, made up for the test, and a line of overlong Latin words.
    clauses = [chr(0x4E00 + 37 * i) + "".join(chr(0x5000 + 91 * i + 13 * k) for k in range(24)) for i in range(12)]
    docs = make_docs(["， ".join(clauses), " ".join("abcdefghij" * 3 + str(i) for i in range(12))])
    assert {r.doc_id: r.rejected_by for r in judge_quality(docs).collect()} == {0: None, 1: "word_length"}


def test_short_items_count_where_they_stand(make_docs):
    texts = ["the end of the story", "nothing here", "see the end", "of the and the end of"]
    items = make_docs(["the", "the end", "end of the", None]).select(F.col("doc_id").alias("item_id"), "text")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in find_passages(make_docs(texts), items).collect()}
    assert found == {0: (4, ["0", "1", "2"]), 1: (0, []), 2: (2, ["0", "1"]), 3: (3, ["0", "1"])}
