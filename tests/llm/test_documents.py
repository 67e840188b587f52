"""Per-document operators against plain Python on small tables."""

from __future__ import annotations

import math
import re
import textwrap
from collections import Counter

from pyspark.sql import functions as F

from chainlens.llm.decontamination import drop_contaminated, find_passages
from chainlens.llm.languages import fit_languages, identify_languages
from chainlens.llm.licenses import TEMPLATES, scan_licenses
from chainlens.llm.likelihood import PieceLattice, fit_lattice, score_texts
from chainlens.llm.quality import RULES, judge_quality, keep_quality, order_rules
from tests.llm.conftest import ODD_TEXTS, sentence


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())


def test_passages_equal_a_scan_of_all_windows(make_docs, spark):
    items = [sentence(10, 30), sentence(11, 13), sentence(12, 2), None, "", sentence(10, 30)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    long = items[0].split()
    texts = ODD_TEXTS + [
        "Before. " + items[0].upper() + " after", " ".join(long[3:20]), " ".join(long[:12]), items[1] + " " + items[1],
        sentence(13, 400) + " " + items[2], items[2], " ".join(long[9:] + long),
    ]
    windows = [(str(i), w[k : k + min(13, len(w))]) for i, w in enumerate(map(words_of, items)) if w for k in range(len(w) - min(13, len(w)) + 1)]
    found = {r.doc_id: r for r in find_passages(make_docs(texts), benchmark).collect()}
    for i, words in enumerate(map(words_of, texts)):
        hit, names = set(), set()
        for name, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    names.add(name)
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(words), len(hit), sorted(names)), texts[i]
    left = {r.doc_id for r in drop_contaminated(make_docs(texts), benchmark).collect()}
    assert left == {i for i, r in found.items() if not r.n_hit or 20 * r.n_hit < r.n_words}
    assert find_passages(make_docs(["a b"]), benchmark.limit(0)).first().n_hit == 0


def test_contaminated_rows_with_missing_or_shared_ids(spark):
    item, clean = sentence(10, 30), sentence(14, 30)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(None, item), (None, clean), (1, item), (1, clean)], "doc_id long, text string")
    assert {tuple(r) for r in drop_contaminated(docs, benchmark).collect()} == {(None, clean), (1, clean)}


def test_quality_measures_and_cascade(make_docs):
    texts = ODD_TEXTS + ["same line here\n" * 12, sentence(20, 60) + " " + sentence(20, 8), "sign### " * 9 + sentence(21, 12)]
    report = ["n_words", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = {r.doc_id: r for r in judge_quality(make_docs(texts), report=report).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        m = rows[i].measures
        assert (m.n_words, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (
            len(words), (text or "").count("#"), len(lines) - len(set(lines)), len(covered),
        )
        if len(words) < 10 or 100 * len(covered) > 20 * len(words):
            assert rows[i].rejected_by
    kept = keep_quality(make_docs(texts))
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.rejected_by is None} >= {6, 7, 9}
    assert len(order_rules(make_docs([]))) == len(RULES) and judge_quality(make_docs([])).collect() == []


def test_rules_beyond_the_reported_counts(make_docs):
    clean = sentence(60, 40)
    mostly_one = " ".join(word if k % 5 else f"top {word} top" for k, word in enumerate(sentence(61, 30).split()))
    texts = [
        clean,
        " ".join(f"{k}.{k + 7}" for k in range(30)) + " and so on",
        "\n".join(f"{sentence(70 + k, 8)} ..." for k in range(4)) + "\n" + clean,
        f"{clean} ...",
        mostly_one,
        "\n".join([sentence(80, 9) + "…", sentence(81, 9), sentence(82, 9), sentence(83, 9)]),
        " ".join(f"{word} top" for word in sentence(62, 20).split()),
        " | ".join(sentence(63, 20).split()),
    ]
    rows = {r.doc_id: r.rejected_by for r in judge_quality(make_docs(texts)).collect()}
    assert rows == {0: None, 1: "numbers", 2: "cut_lines", 3: None, 4: None, 5: None, 6: "one_word", 7: None}


def test_languages_on_held_out_texts(spark):
    # Two made-up languages that share some of their words.
    rows = [(i, " ".join(w + ("um" if i % 2 else "os") if k % 4 else "lo" for k, w in enumerate(sentence(i, 30).split())), "ab"[i % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = fit_languages(docs.where("doc_id < 200"))
    found = identify_languages(docs.where("doc_id >= 200"), known).join(docs, "doc_id")
    assert found.where("lang_pred = lang and score between 0 and 1").count() >= 98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!"), (4, "é")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in identify_languages(odd, known).orderBy("doc_id").collect()] == [True, True, True, False]
    nothing = fit_languages(docs.limit(0))
    assert identify_languages(odd, nothing).where("lang_pred <> 'und'").isEmpty()


def test_license_phrases_and_notices(make_docs):
    texts = ODD_TEXTS + [
        "MIT License, mit license and CC-BY", "x\nThis work is licensed under the GNU General Public License, version 3.\ny",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files", "the license of this work",
    ]
    rows = {r.doc_id: r for r in scan_licenses(make_docs(texts)).collect()}
    n = len(ODD_TEXTS)
    assert [(p.place, p.label) for p in rows[n].places] == [(0, "mit"), (2, "mit"), (5, "cc-by")]
    assert rows[n + 1].notices == ["gpl"] and rows[n + 1].containment == 1.0 and rows[n + 1].places[0].place == 7
    assert rows[n + 2].notices == ["mit"] and not rows[n + 2].places
    assert all(not rows[i].notices and not rows[i].places for i in [*range(n), n + 3])
    assert [rows[i].n_words for i in range(n)] == [len(words_of(t)) for t in ODD_TEXTS]


def test_wrapped_license_notices(make_docs):
    notices = [TEMPLATES["mit"], TEMPLATES["bsd"], TEMPLATES["agpl"]]
    texts = [sentence(30 + i, 85) + "\n" + textwrap.fill(notice, width) + "\n" + sentence(40, 50) for i, notice in enumerate(notices) for width in (72, 20)]
    apart = notices[0].split()
    texts.append(" ".join(apart[:10]) + "\n" + sentence(50, 300) + "\n" + " ".join(apart[10:]))
    rows = {r.doc_id: r for r in scan_licenses(make_docs(texts)).collect()}
    assert [rows[i].notices for i in range(len(texts))] == [["mit"]] * 2 + [["bsd"]] * 2 + [["agpl"]] * 2 + [[]]
    assert all(rows[i].containment == 1.0 for i in range(6))


def test_lattice_sums_over_all_segmentations():
    lattice = PieceLattice({b" a": 5, b"ab": 3, b"b": 2, b" ab": 1})

    def cuts(text):
        if not text:
            return [[]]
        return [[p, *rest] for p in lattice.scores if text.startswith(p) for rest in cuts(text[len(p) :])]

    words = [b"a", b"ab", b"abab", b"c", b"ba"]
    expected = Counter()
    for word, score in zip(words, lattice(words), strict=True):
        weights = [(cut, math.exp(sum(lattice.scores[p] for p in cut))) for cut in cuts(b" " + word)]
        total = sum(weight for _, weight in weights)
        assert math.isclose(score, math.log10(total))
        for cut, weight in weights:
            for piece in cut:
                expected[piece] += weight / total
    found = lattice.expected_counts(words)
    assert found.keys() == expected.keys() and all(math.isclose(found[p], n) for p, n in expected.items())
    assert -math.inf < lattice([b"ab" * 5000])[0] < -1000
    assert len(lattice([])) == 0 and lattice.expected_counts([]) == {}


def test_each_fitting_round_makes_the_words_more_probable(spark):
    words = sorted({word.encode() for word in sentence(90, 300).split()})
    vocabulary = spark.createDataFrame([(word, 1) for word in words], "word binary, n long")
    totals = [fit_lattice(vocabulary, rounds=rounds)(words).sum() for rounds in (0, 1, 3)]
    assert totals[0] < totals[1] < totals[2]


def test_word_scores_equal_counts(make_docs):
    docs = make_docs(ODD_TEXTS)
    training = docs.where(F.col("doc_id") < 8)
    counts = Counter(w for t in ODD_TEXTS[:8] for w in (t or "").lower().split())
    tokens, size = sum(counts.values()) + 8, sum(counts.values()) + 8 + len(counts) + 2
    for r in score_texts(docs, training).collect():
        words = (ODD_TEXTS[r.doc_id] or "").lower().split()
        base = sum(math.log10((counts[w] + 1) / size) for w in words) + math.log10(9 / size)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words) + 1, sum(w in counts for w in words) + 1, tokens)
    assert score_texts(docs, docs.limit(0)).where("n_known > 0").isEmpty()


def test_known_words_score_by_count_and_unseen_ones_by_spelling(make_docs):
    texts = [sentence(1, 40), sentence(1, 40) + " unheard", "x" * 3000]
    docs = make_docs(texts)
    known, unseen, long = sorted(score_texts(docs, docs.where("doc_id = 0")).collect(), key=lambda r: r.doc_id)
    counts = Counter(texts[0].split())
    once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
    discount, end = (once + 1) / (once + 2 * twice + 2), 2 / 43
    least = sum(math.log10((1 - end) * (counts[w] - discount) / 41) for w in texts[0].split()) + math.log10(end)
    assert least < known.score < 0
    assert unseen.score < known.score - 2
    assert -math.inf < long.score < -1000
