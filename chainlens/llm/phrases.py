"""Phrases whose words stand together more often than chance, per language.

Counting goes over the texts twice. The first pass counts hashed word pairs. The
second counts, at each word, the longest run of up to five words whose pairs are
all frequent. It uses a burst trie: the first word leads to a hash container of
runs, a full container bursts into one for each second word, and when memory is
short whole subtrees leave the task as sorted runs, which Spark merges by prefix.
A phrase occurs as often as all runs that begin with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chainlens.llm.shingles import mix64
from chainlens.llm.storage import stored

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
# Frequent pairs are looked up in this many bits; too few make the second pass longer, not wrong.
PAIR_BITS = 1 << 25
# Words of text that one step works on, distinct words that a task numbers, and runs that its trie holds.
STEP_WORDS = 1 << 20
VOCABULARY = 1 << 18
TRIE_RUNS = 1 << 18
CONTAINER_RUNS = 1 << 12

# All characters that end a piece become a full stop, and a tab becomes a blank.
_SPLIT = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")
_END = 0


class _Numbers(dict):
    """Numbers of one language's words, given out at first sight."""

    def __init__(self, lang: str, words: list[tuple[str, bytes]], hashes: list[int]):
        super().__init__({b".": _END})
        self.lang, self.words, self.hashes = lang, words, hashes
        self.seed = xxh3_64_intdigest(lang)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append((self.lang, word))
        self.hashes.append(xxh3_64_intdigest(word, self.seed))
        return number


class WordStream:
    """Texts as arrays of word numbers, with ``_END`` between pieces."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.words: list[tuple[str, bytes]] = [("", b"")]
        self.hashes = [0]
        self.langs: dict[str, _Numbers] = {}

    def number(self, lang: str, text: bytes) -> np.ndarray:
        numbers = self.langs.get(lang) or self.langs.setdefault(lang, _Numbers(lang, self.words, self.hashes))
        tokens = text.lower().translate(_SPLIT).replace(b".", b" . ").split(b" ")
        numbers.setdefault(b"", -1)
        found = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
        return np.append(found[found >= 0], np.int32(_END))

    def steps(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Word numbers of many texts at a time. Between two steps the caller
        may ``clear`` the numbering."""
        waiting, size = [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                waiting.append(self.number(lang, text.as_py()))
                size += len(waiting[-1])
                if size >= STEP_WORDS:
                    yield np.concatenate(waiting)
                    waiting, size = [], 0
        if waiting:
            yield np.concatenate(waiting)

    def pairs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that have a next one in their piece, and the
        40-bit hash of each such pair."""
        places = np.flatnonzero((numbers[:-1] != _END) & (numbers[1:] != _END))
        hashes = np.array(self.hashes, np.uint64)
        first, second = hashes[numbers[places]], hashes[numbers[places + 1]]
        return places, (mix64(first * np.uint64(3) + second) >> np.uint64(24)).astype(np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stream = WordStream()
    for numbers in stream.steps(batches):
        pairs, counts = np.unique(stream.pairs(numbers)[1], return_counts=True)
        for start in range(0, len(pairs), 100_000):
            part = slice(start, start + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[part]), pa.array(counts[part])], ["pair", "n"])
        if len(stream.words) > VOCABULARY:
            stream.clear()


class PhraseTrie:
    """Counts of word runs, by first word; runs are bytes of word numbers."""

    def __init__(self, container_runs: int = CONTAINER_RUNS):
        self.container_runs = container_runs
        self.containers: dict[int, dict] = {}
        self.burst: set[int] = set()
        self.size = 0

    def add(self, runs: np.ndarray) -> None:
        """Count each row of ``runs``, (n, MAX_WORDS) word numbers."""
        keys = np.ascontiguousarray(runs).view(f"V{runs.shape[1] * runs.itemsize}").ravel().tolist()
        containers, burst = self.containers, self.burst
        for first, second, key in zip(runs[:, 0].tolist(), runs[:, 1].tolist(), keys):
            container = containers.get(first)
            if container is None:
                container = containers[first] = {}
            if first in burst:
                container = container.setdefault(second, {})
            seen = container.get(key)
            if seen is None:
                container[key] = 1
                self.size += 1
                if len(container) > self.container_runs and first not in burst:
                    self._burst(first)
            else:
                container[key] = seen + 1

    def _burst(self, first: int) -> None:
        parts: dict[int, dict[bytes, int]] = {}
        for key, n in self.containers[first].items():
            parts.setdefault(int.from_bytes(key[4:8], "little"), {})[key] = n
        self.containers[first] = parts
        self.burst.add(first)

    def _subtree(self, first: int) -> list[dict[bytes, int]]:
        return list(self.containers[first].values()) if first in self.burst else [self.containers[first]]

    def spill(self, keep: int) -> Iterator[dict[bytes, int]]:
        """Take out whole subtrees, the largest first, until ``keep`` runs are left."""
        sizes = {first: sum(map(len, self._subtree(first))) for first in self.containers}
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                return
            yield from self._subtree(first)
            del self.containers[first]
            self.burst.discard(first)
            self.size -= sizes[first]


def _linked_runs(numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
    """At each of ``places`` where a frequent pair begins, the run of words that
    frequent pairs link, filled up with ``_END``."""
    linked = np.zeros(len(numbers) + MAX_WORDS, bool)
    linked[places] = True
    padded = np.append(numbers, np.zeros(MAX_WORDS, np.int32))
    runs = np.zeros((len(places), MAX_WORDS), np.int32)
    runs[:, 0] = numbers[places]
    going = np.ones(len(places), bool)
    for i in range(1, MAX_WORDS):
        going &= linked[places + i - 1]
        runs[:, i] = np.where(going, padded[places + i], _END)
    return runs


def _run_counter(frequent: np.ndarray):
    """A map function from texts to (lang, head, phrase, n) rows, where ``head``
    is the phrase's first two words. The phrase '' has the number of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, trie, singles = WordStream(), PhraseTrie(), np.zeros(0, np.int64)

        def sorted_run(container: dict[bytes, int]) -> Iterator[tuple]:
            rows = []
            for key, n in container.items():
                run = [stream.words[i] for i in np.frombuffer(key, np.int32) if i != _END]
                rows.append((run[0][0], b" ".join(w for _, w in run[:2]), b" ".join(w for _, w in run), n))
            return sorted(rows)

        def leave(keep: int) -> Iterator[pa.RecordBatch]:
            rows = []
            for container in trie.spill(keep):
                rows += sorted_run(container)
                if len(rows) > 50_000:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)

        def leave_words() -> Iterator[pa.RecordBatch]:
            rows, totals = [], {}
            for i in np.flatnonzero(singles).tolist():
                lang, word = stream.words[i]
                rows.append((lang, word, word, int(singles[i])))
                totals[lang] = totals.get(lang, 0) + rows[-1][3]
            rows += [(lang, b"", b"", n) for lang, n in totals.items()]
            for start in range(0, len(rows), 50_000):
                yield _batch(rows[start : start + 50_000])

        for numbers in stream.steps(batches):
            counts = np.bincount(numbers, minlength=len(stream.words))
            counts[_END] = 0
            counts[: len(singles)] += singles
            singles = counts
            places, pairs = stream.pairs(numbers)
            bit = pairs & (PAIR_BITS - 1)
            known = frequent[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)
            runs = _linked_runs(numbers, places[known == 1])
            for start in range(0, len(runs), 1 << 16):
                trie.add(runs[start : start + (1 << 16)])
                if trie.size > TRIE_RUNS:
                    yield from leave(TRIE_RUNS // 2)
            if len(stream.words) > VOCABULARY:
                yield from leave(0)
                yield from leave_words()
                singles = np.zeros(0, np.int64)
                stream.clear()
        yield from leave(0)
        yield from leave_words()

    return count


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    lang, head, phrase, n = list(zip(*rows)) or [()] * 4
    text = lambda column: pa.array(column, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), text(head), text(phrase), pa.array(n, pa.int64())], ["lang", "head", "phrase", "n"])


def _pair_table(texts: DataFrame, min_count: int) -> np.ndarray:
    """Bits of the pairs that occur ``min_count`` times or more. Pairs that share
    a bit with one of them count as frequent too."""
    pairs = texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    bit = F.col("pair").bitwiseAND(F.lit(PAIR_BITS - 1))
    words = (
        pairs.where(F.col("n") >= min_count)
        .select(F.shiftright(bit, 6).alias("place"), F.expr("shiftleft(1L, cast(pair & 63 as int))").alias("bit"))
        .groupBy("place")
        .agg(F.bit_or("bit").alias("bits"))
    )
    table = np.zeros(PAIR_BITS // 64, np.uint64)
    found = words.toArrow()
    table[found["place"].to_numpy()] = found["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return table


def count_phrases(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n) for every phrase of one to five words that occurs
    ``min_count`` times in the texts of its language; the phrase '' has the
    number of all words. A phrase stays within a piece of text between
    punctuation marks or line breaks. A-Z count as lower case, a null text is
    empty and a null lang is 'und'."""
    texts = documents.where("text <> ''").select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")
    )
    frequent = _pair_table(texts, min_count)
    runs = texts.mapInArrow(_run_counter(frequent), "lang string, head string, phrase string, n long")
    merged = runs.repartition("lang", "head").groupBy("lang", "head", "phrase").agg(F.sum("n").alias("n"))
    words = F.split("phrase", " ")
    begins = F.when(F.size(words) < 3, F.array("phrase")).otherwise(
        F.transform(F.sequence(F.lit(2), F.size(words)), lambda k: F.array_join(F.slice(words, F.lit(1), k), " "))
    )
    return (
        merged.select("lang", "head", F.explode(begins).alias("phrase"), "n")
        .groupBy("lang", "head", "phrase")
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= min_count) | (F.col("phrase") == ""))
        .drop("head")
    )


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score the phrases of two or more words in ``counts`` (lang, phrase, n).

    The score of a cut in two is 1000 times the number of words in the language
    times the phrase's count, over the product of its parts' counts, rounded
    down. The weakest cut counts, the first one in ties. Adds a, l, r (counts of
    phrase and parts), n and score."""
    words = F.col("words")
    cut = (
        counts.withColumn("words", F.split("phrase", " "))
        .where(F.size("words") > 1)
        .select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
        .select("lang", "phrase", "a", "cut", _part(words, F.lit(1), F.col("cut")).alias("first"),
                _part(words, F.col("cut") + 1, F.size("words") - F.col("cut")).alias("rest"))
    )
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    total = counts.where("phrase = ''").select("lang", "n")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    above = (exact("a") * exact("n")).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)")
    scored = (
        cut.join(part("first", "l"), ["lang", "first"])
        .join(part("rest", "r"), ["lang", "rest"])
        .join(total, "lang")
        .withColumn("above", above.cast("decimal(38,0)"))
        .withColumn("below", (exact("l") * exact("r")).cast("decimal(38,0)"))
        .withColumn("score", F.expr("above div below"))
    )
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return scored.groupBy("lang", "phrase", "a", "n").agg(weakest).select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def _covered(counts: DataFrame, percent: int) -> DataFrame:
    """(lang, phrase) that a longer phrase holds in ``percent`` of its occurrences."""
    words, size = F.col("words"), F.size("words")
    longer = counts.withColumn("words", F.split("phrase", " ")).where(size > 2)
    inside = longer.select("lang", "n", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "lang", "n", F.explode(F.transform(F.sequence(F.lit(1), size - F.col("length") + 1), lambda i: _part(words, i, F.col("length")))).alias("phrase")
    )
    best = inside.groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    return best.join(counts, ["lang", "phrase"]).where(F.col("held") * 100 >= F.col("n") * percent).select("lang", "phrase")


def top_phrases(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, covered_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then phrase,
    without those that a longer one covers. Languages without a phrase of
    ``min_count`` occurrences give no rows, and so does an empty table."""
    counts = stored(count_phrases(documents, min_count), "phrase-counts")
    kept = score_phrases(counts).join(_covered(counts, covered_percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
