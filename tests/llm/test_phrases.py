"""Phrases against a plain count of all word runs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from chainlens.llm.phrases import PhraseTrie, count_phrases, score_phrases, top_phrases
from tests.llm.conftest import ODD_TEXTS, sentence

A_TO_Z = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain_counts(docs):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(A_TO_Z)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    return counts, total


def plain_top(docs, least, top):
    counts, total = plain_counts(docs)
    rows = []
    for lang, n in total.items():
        f, scored = counts[lang], []
        held = Counter()
        for phrase, a in f.items():
            words = phrase.split(" ")
            if a >= least and len(words) > 2:
                for k in range(2, len(words)):
                    for i in range(len(words) - k + 1):
                        part = " ".join(words[i : i + k])
                        held[part] = max(held[part], a)
        for phrase, a in f.items():
            words = phrase.split(" ")
            if a < least or len(words) < 2 or held[phrase] >= a:
                continue
            cuts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * n // (f[x] * f[y]), k, f[x], f[y]) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(rows)


def found(df):
    return sorted(map(tuple, df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()))


@pytest.mark.parametrize("folder, least, top", [("sf0.001", 5, 2000), ("odd", 100, 2000), ("odd", 12, 30)])
def test_top_phrases_equal_a_plain_count(spark, data_dir, folder, least, top):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    expected = plain_top([(r.lang, r.text) for r in docs.collect()], least, top)
    assert expected and found(top_phrases(docs, least, top)) == expected


def test_odd_texts(spark, make_docs):
    texts = ODD_TEXTS + ["One two\tthree. ONE  two three,\none two; Éa b Éa b \x00x b", ". .", "one"] + [sentence(8, 20)] * 2
    docs = make_docs(texts)
    expected = plain_top([(r.lang, r.text) for r in docs.collect()], 2, 50)
    assert expected and found(top_phrases(docs, 2, 50)) == expected
    assert found(top_phrases(make_docs([None, "", "a b"]))) == [] == found(top_phrases(make_docs([])))
    assert {r.phrase for r in count_phrases(make_docs(["a b"])).collect()} == {""}


def test_scores_are_exact_beyond_64_bits(spark):
    n, a, l, r = 9_000_000_000_000_000_001, 7_000_000_000_001, 8_000_000_000_003, 7_500_000_000_009
    counts = spark.createDataFrame([("en", "", n), ("en", "x y", a), ("en", "x", l), ("en", "y", r)], "lang string, phrase string, n long")
    assert [row.score for row in score_phrases(counts).collect()] == [1000 * a * n // (l * r)]


def test_trie_bursts_and_spills_without_loss():
    runs = np.random.default_rng(3).integers(1, 5, (3000, 5)).astype(np.int32)
    trie, seen = PhraseTrie(container_runs=50), Counter()
    for start in range(0, len(runs), 500):
        trie.add(runs[start : start + 500])
        for container in trie.spill(keep=200):
            seen.update(container)
    assert trie.size <= 200 and trie.burst <= set(trie.containers)
    for container in trie.spill(keep=0):
        seen.update(container)
    assert trie.size == 0 and seen == Counter(row.tobytes() for row in runs)
