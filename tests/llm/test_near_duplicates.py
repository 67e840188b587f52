"""Near-duplicate groups equal those of comparing all pairs of texts."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from chainlens.llm.components import connected_components
from chainlens.llm.near_duplicates import drop_near_duplicates, joining_links, near_duplicates
from tests.llm.conftest import ODD_TEXTS, sentence


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_all_pairs(make_docs):
    base = sentence(5, 200).split()
    edited = []
    for i in range(60):  # copies of one text with more and more words changed
        copy = list(base)
        for k in range(i % 8):
            copy[(7 * i + 23 * k) % 200] = f"new{i}x{k}"
        edited.append(" ".join(copy))
    texts = ODD_TEXTS + edited + [" ".join(base).upper()]
    found = {r.doc_id: r for r in near_duplicates(make_docs(texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == expected_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(texts[i])) for i, r in found.items())
    kept = drop_near_duplicates(make_docs(texts))
    assert {r.doc_id for r in kept.collect()} == set(expected_groups(texts))
    assert kept.columns == make_docs([]).columns


def test_rows_with_missing_or_shared_ids_are_compared_one_by_one(spark):
    a, b, c, d = (sentence(60 + i, 50) for i in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a), (4, None), (None, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(1, a), (2, b), (3, c), (None, d), (4, None), (None, "")]))


def test_pipeline_drops_copies_from_80_percent_on(make_docs, spark):
    base = sentence(70, 200).split()
    copies = [" ".join("new" if k in range(10, 10 + 30 * n, 30) else w for k, w in enumerate(base)) for n in (0, 4, 6)]
    same = [len(shingles(copies[0]) & shingles(c)) / len(shingles(copies[0]) | shingles(c)) for c in copies]
    assert 0.80 <= same[1] < 0.85 and same[2] < 0.80
    kept = corpus_pipeline.near_duplicates(spark, make_docs([copies[0], copies[1]]), "")
    assert [r.doc_id for r in kept.collect()] == [0]
    assert corpus_pipeline.near_duplicates(spark, make_docs([copies[0], copies[2]]), "").count() == 2


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([])).collect() == []


def test_joining_links_leave_out_known_components():
    sets = [np.arange(100), np.arange(2, 102), np.arange(500, 600), np.arange(4, 104)]
    assert joining_links([1, 2, 3, 4], [1, 1, 3, 1], sets, 85) == []
    assert len(joining_links([1, 2, 3, 4], [1, 2, 3, 4], sets, 85)) == 2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40) if i != 20] + [(7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 if i <= 20 else 21 for i in range(41)}
