"""Spelling variants: words that differ from a far more frequent one by one letter.

Words within one edit of each other are found with a bit-sliced position index:
for each position and letter, one bit per word of the block tells which words
hold that letter there. A word is compared with the whole block at once, letter
by letter, by word-parallel recurrences over four sets: no error so far, one
letter replaced, one added and one missing, the last two reading the index one
position to the side.

Two words of one edit share their first half or their second half. Words are
therefore dealt by both halves, and each pair is counted in one place: under the
first half if that is equal, else under the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.columns import ascii_lower
from chainlens.llm.storage import stored

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 7
MIN_COUNT = 2
# A form occurs at least this many times as often as its variant.
FORM_RATIO = 10
# Words of one task group; blocks beyond that are compared piece by piece.
PIECE = 16384
# Small blocks are compared together up to this many words.
BATCH = 2048


def letter_runs(text: Column) -> Column:
    """Runs of Latin letters with A-Z in lower case; none for a null text."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(f"({LETTER_RUN})"), 1)


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the column ``word``: those long and frequent enough to be
    grouped. Nulls count for nothing."""
    return (
        words.where(F.length("word") >= min_letters)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _index(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each position, a bitset over the words per letter, and the row of
    each letter; letters that no word has there share an empty last row."""
    places = []
    for column in codes.T:
        letters = np.unique(column)
        row = np.full(256, len(letters))
        row[letters] = np.arange(len(letters))
        places.append((_bits(np.vstack([letters[:, None] == column, np.zeros(len(column), bool)])), row))
    return places


def _bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of flags into 64-bit words."""
    packed = np.packbits(flags, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class WordBlock:
    """Words with their counts, most frequent first, as a position index.

    ``shares`` holds for each word the length of the shorter word of the pairs
    it takes part in (its own length, or one less)."""

    def __init__(self, words: list[bytes], counts: list[int], shares: list[int]):
        order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
        self.words = [words[i] for i in order]
        self.counts = [counts[i] for i in order]
        self.shares = np.array([shares[i] for i in order])
        self.lengths = np.array([len(w) for w in self.words])
        self.codes = np.array(self.words, dtype=f"S{self.lengths.max() + 2}").view(np.uint8).reshape(len(words), -1)
        self.places = _index(self.codes)
        share, length = self.shares, self.lengths
        # Partners by length: a word of the shorter length pairs with its own and the next one.
        self.members = {(s, n): _bits(((share == s) & (length == n))[None])[0] for s, n in set(zip(share, length))}

    def _letter(self, place: int, codes: np.ndarray) -> np.ndarray:
        bits, row = self.places[place] if 0 <= place < len(self.places) else (np.zeros((1, self._width), np.uint64), np.zeros(256, int))
        return bits[row[codes]]

    @property
    def _width(self) -> int:
        return self.places[0][0].shape[1]

    def near(self, asked: WordBlock, start: int, stop: int, first_half: bool) -> tuple[np.ndarray, np.ndarray]:
        """For the asked words from ``start`` to ``stop``: how many words here
        are one edit away, and the place of the most frequent one."""
        rows = np.arange(start, stop)[np.argsort(-asked.lengths[start:stop], kind="stable")]
        lengths, shares, codes = asked.lengths[rows], asked.shares[rows], asked.codes[rows]
        exact = np.full((len(rows), self._width), ~np.uint64(0))
        replaced, added, missing = (np.zeros_like(exact) for _ in range(3))
        same_half, found = np.zeros_like(exact), np.zeros_like(exact)
        nobody = np.zeros(self._width, np.uint64)
        for place in range(lengths[0] + 1):
            for i in np.flatnonzero((shares + 1) // 2 == place):
                same_half[i] = exact[i]
            for i in np.flatnonzero(lengths == place):
                member = lambda length: self.members.get((shares[i], length), nobody)
                if place == shares[i]:
                    found[i] = replaced[i] & member(place) | (missing[i] | exact[i]) & member(place + 1)
                else:
                    found[i] = added[i] & member(place - 1)
            going = np.searchsorted(-lengths, -place, side="left")
            if not going:
                break
            letter = codes[:going, place]
            here = self._letter(place, letter)
            missing[:going] = (missing[:going] | exact[:going]) & self._letter(place + 1, letter)
            added[:going] = added[:going] & self._letter(place - 1, letter) | exact[:going]
            replaced[:going] = replaced[:going] & here | exact[:going] & ~here
            exact[:going] &= here
        found &= same_half if first_half else ~same_half
        flags = np.unpackbits(found.view(np.uint8), axis=1, bitorder="little")
        count, best = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        count[rows - start], best[rows - start] = flags.sum(axis=1, dtype=np.int64), flags.argmax(axis=1)
        return count, best


def _compare(asked: WordBlock, block: WordBlock, first_half: bool) -> Iterator[tuple]:
    step = max(64, BATCH * BATCH // len(block.words))
    for start in range(0, len(asked.words), step):
        stop = min(start + step, len(asked.words))
        count, best = block.near(asked, start, stop, first_half)
        for i in np.flatnonzero(count):
            yield asked.words[start + i].decode("latin-1"), int(count[i]), -block.counts[best[i]], block.words[best[i]].decode("latin-1")


def _match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (half, block, low, high, pieces, piece, share, word, n) rows to
    the partners that each word has in its block."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)
    )
    make = lambda part: WordBlock([r[7].encode("latin-1") for r in part], [r[8] for r in part], [r[6] for r in part])

    def results() -> Iterator[tuple]:
        waiting: list[tuple] = []
        for (half, _, low, high, pieces), group in groupby(rows, key=lambda r: r[:5]):
            group = list(group)
            if waiting and (waiting[0][0] != half or len(waiting) + len(group) > BATCH):
                block = make(waiting)
                yield from _compare(block, block, waiting[0][0] == 0)
                waiting = []
            if pieces == 1:
                waiting += group
            else:
                sides = [make(part) for p in sorted({low, high}) if (part := [r for r in group if r[5] == p])]
                if low == high:
                    yield from _compare(sides[0], sides[0], half == 0)
                elif len(sides) == 2:
                    yield from _compare(sides[0], sides[1], half == 0)
                    yield from _compare(sides[1], sides[0], half == 0)
        if waiting:
            block = make(waiting)
            yield from _compare(block, block, waiting[0][0] == 0)

    found: list[tuple] = []
    for row in results():
        found.append(row)
        if len(found) == 10_000:
            yield _as_batch(found)
            found = []
    yield _as_batch(found)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], ["word", "n_near", "order", "near"]
    )


def near_words(vocabulary: DataFrame, min_letters: int = MIN_LETTERS, piece: int = PIECE) -> DataFrame:
    """(word, n_near, form, form_n): how many words of ``vocabulary`` (word, n)
    are one edit away from each word, and the most frequent of them (the
    smallest in ties). Words without any give no row.

    Words must be distinct, of at least ``min_letters`` Latin letters. A block
    of more than ``piece`` words is cut, and its pieces are compared two by two."""
    length = F.length("word")
    dealt = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("share")).where(
        F.col("share") >= min_letters
    )
    front = F.struct(F.lit(0).alias("half"), F.expr("substring(word, 1, (share + 1) div 2)").alias("part"))
    back = F.struct(F.lit(1).alias("half"), F.expr("right(word, share div 2)").alias("part"))
    dealt = dealt.select("word", "n", "share", F.inline(F.array(front, back))).withColumn(
        "block", F.xxhash64("share", "part")
    )
    large = dealt.groupBy("half", "block").count().where(F.col("count") > piece)
    large = large.select("half", "block", F.ceil(F.col("count") / piece).cast("int").alias("cut"))
    pieces = F.coalesce("cut", F.lit(1))
    rows = (
        dealt.join(large, ["half", "block"], "left")
        .withColumn("pieces", pieces)
        .withColumn("piece", F.pmod(F.hash("word"), F.col("pieces")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select(
            "half", "block", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"),
            "pieces", "piece", "share", "word", "n",
        )
    )
    place = ["half", "block", "low", "high"]
    found = rows.repartition(*place).sortWithinPartitions(*place).mapInArrow(
        _match_blocks, "word string, n_near long, order long, near string"
    )
    best = F.min(F.struct("order", "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("form"), (-F.col("best.order")).alias("form_n")
    )


def _follow(links: DataFrame) -> DataFrame:
    """(word, root) of (word, form) links without rings. Each round doubles the
    length of the way that a link spans."""
    roots = stored(links.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        longer = roots.join(ahead, "root")
        if longer.isEmpty():
            return roots
        step = roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"))
        roots = stored(step, "spelling-roots")


def group_variants(vocabulary: DataFrame, min_letters: int = MIN_LETTERS, ratio: int = FORM_RATIO) -> DataFrame:
    """Each word of ``vocabulary`` (word, n) with the form it is a variant of.

    ``form`` is its most frequent neighbour within one edit, if that occurs
    ``ratio`` times as often, else null; ``form_n`` is that word's count.
    ``root`` is the last word reached by following forms, the word itself if it
    has none. ``n_near`` counts all neighbours. An empty table gives no rows."""
    words = stored(vocabulary.select("word", "n"), "vocabulary")
    near = stored(near_words(words, min_letters), "near-words")
    variants = words.join(near, "word").where(F.col("form_n") >= F.col("n") * ratio).select("word", "form")
    is_variant = F.col("form_n") >= F.col("n") * ratio
    return (
        words.join(near, "word", "left")
        .join(_follow(variants), "word", "left")
        .select(
            "word",
            F.when(is_variant, F.col("form")).alias("form"),
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("form_n")).alias("form_n"),
        )
    )
