"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from chainlens.llm.spelling import count_words, group_variants, letter_runs, near_words

A_TO_Z = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def neighbours(words):
    """Words one edit apart: equal texts after leaving one letter out of either or both at one place."""
    holes, near = defaultdict(set), defaultdict(set)
    for w in words:
        for i in range(len(w)):
            holes[w[:i] + "\0" + w[i + 1 :]].add(w)
            if (shorter := w[:i] + w[i + 1 :]) in words:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in holes.values():
        for w in group:
            near[w] |= group - {w}
    return near


def expected(counts):
    near, form, rows = neighbours(counts.keys()), {}, {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


def found(df):
    rows = df.select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


def made_up_words(letters, number):
    rng = random.Random(5)
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(7, 9))) for _ in range(number)}
    return {w: rng.choice([2, 3, 25, 300, 4000]) for w in sorted(words)}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    counts = made_up_words("abé", 900)
    assert found(group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))) == expected(counts)


def test_large_blocks_are_compared_piece_by_piece(spark):
    counts = made_up_words("ab", 400)
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    near = neighbours(counts.keys())
    assert {r.word: r.n_near for r in near_words(table, piece=7).collect()} == {w: len(v) for w, v in near.items() if v}


def test_words_of_odd_texts(spark):
    texts = [None, "", "Ünïcode ÜBERMUT übermut", "x" * 50_000, "x" * 50_000, "a-b, Letters? LETTERS", "Ābcdefgh bcdefgh"]
    runs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text", "1 as word").drop("word")
    words = runs.select(letter_runs(runs.text).alias("words")).selectExpr("explode(words) as word")
    counts = {r.word: r.n for r in count_words(words).collect()}
    assert counts == {"x" * 50_000: 2, "letters": 2, "bcdefgh": 2}
    empty = spark.createDataFrame([], "word string, n long")
    assert group_variants(empty).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_words_equal_a_plain_count(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    counts = Counter(run.translate(A_TO_Z) for (text,) in docs.select("text").collect() for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    words = docs.select(letter_runs(docs.text).alias("words")).selectExpr("explode(words) as word")
    assert found(group_variants(count_words(words))) == expected(counts)
