"""Text likelihood under a unigram model of subwords, over all segmentations.

The pieces come from an existing vocabulary. Their scores start from how its
tokenizer cuts the distinct training words, and expectation maximization then
weighs every cut of every word. A text's probability sums over every way to
cut it into pieces. Pieces never cross a word start, so this sum is a product
over words, and a forward recursion finds it for many words at once.

Every training word is one more piece that spans the whole word. Absolute
discounting takes a part d of one occurrence from each of the V distinct words
and gives it to the spellings: with n of N occurrences, a word has probability
(n - d + (d * V + 1) * spelled) / (N + 1), where ``spelled`` sums over its cuts
into pieces of the vocabulary. Unseen words have the spelling alone.

The result also holds an add-one word model as a base line. The counts cover
all training words: the scores of frequent words go to every task, and the
others are looked up with a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from chainlens.llm.packing import load_encoding
from chainlens.llm.storage import stored

# A word is frequent if it makes up this share of the training words, so there are at most a million.
FREQUENT_SHARE = 1e-6
# Rounds of expectation maximization. A fourth one changes unseen words by less than a tenth of what three do.
ROUNDS = 3
_COUNTED_WORDS = 300_000


class PieceLattice:
    """Log10 probabilities of words, each summed over all its segmentations.

    Words of equal length are computed together, one letter after the other.
    """

    def __init__(self, counts: Mapping[bytes, float]):
        """counts: occurrences of each piece. Every single byte is a piece, with one occurrence more."""
        counts = Counter(counts) + Counter(bytes([i]) for i in range(256))
        total = sum(counts.values())
        self.scores = {piece: math.log(n / total) for piece, n in counts.items()}
        # A node for each beginning of a piece. No step leads to node 0, the empty beginning, so 0 says that no piece goes on.
        nodes = {b"": 0}
        for piece in counts:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self._names = list(nodes)
        self._steps = np.zeros((len(nodes), 256), np.int32)
        for name in self._names[1:]:
            self._steps[nodes[name[:-1]], name[-1]] = nodes[name]
        self._node_scores = np.array([self.scores.get(name, -math.inf) for name in self._names])

    def __call__(self, words: list[bytes]) -> np.ndarray:
        found = np.empty(len(words))
        for places, letters in _by_length(words):
            found[places] = self._forward(letters)[-1]
        return found / math.log(10)

    def expected_counts(self, words: list[bytes]) -> dict[bytes, float]:
        """How often each piece occurs in the words, all cuts weighted by their probability."""
        counts = np.zeros(len(self._names))
        for _, letters in _by_length(words):
            sums = self._forward(letters)
            reached = np.zeros_like(sums)  # the probability that a cut lies here
            reached[-1] = 1.0
            for start in reversed(range(len(letters))):
                for end, rows, nodes in self._pieces_from(letters, start):
                    share = reached[end, rows] * np.exp(sums[start, rows] + self._node_scores[nodes] - sums[end, rows])
                    reached[start, rows] += share
                    np.add.at(counts, nodes, share)
        return {self._names[node]: counts[node] for node in np.flatnonzero(counts)}

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        """Log probability of each word up to each of its letters."""
        sums = np.full((len(letters) + 1, letters.shape[1]), -math.inf)
        sums[0] = 0.0
        for start in range(len(letters)):
            for end, rows, nodes in self._pieces_from(letters, start):
                sums[end, rows] = np.logaddexp(sums[end, rows], sums[start, rows] + self._node_scores[nodes])
        return sums

    def _pieces_from(self, letters: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        rows, nodes = np.arange(letters.shape[1]), np.zeros(letters.shape[1], np.int32)
        for end in range(start, len(letters)):
            nodes = self._steps[nodes, letters[end, rows]]
            going = np.flatnonzero(nodes)
            if not len(going):
                return
            rows, nodes = rows[going], nodes[going]
            yield end + 1, rows, nodes


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their letters after a blank, one column a word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        text = b"".join(b" " + words[place] for place in places)
        yield places, np.ascontiguousarray(np.frombuffer(text, np.uint8).reshape(len(places), length + 1).T)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of the one column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(_words(text.as_py()))
                if len(held) >= _COUNTED_WORDS:
                    yield table()
                    held.clear()
        yield table()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_lattice(vocabulary: DataFrame, tokenizer_dir: str | None = None, rounds: int = ROUNDS) -> PieceLattice:
    """Score the pieces of the vocabulary by expectation maximization over the
    distinct words, starting from the cuts of the vocabulary's tokenizer. Unseen
    words resemble rare ones, so a frequent word counts no more than others."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_dir)
        counts: Counter[int] = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                counts.update(encoding.encode_ordinary(" " + word.decode()))
        yield _piece_table({encoding.decode_single_token_bytes(piece): n for piece, n in counts.items()})

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            counts.update(shared.value.expected_counts(batch.column(0).to_pylist()))
        yield _piece_table(counts)

    def fitted(count) -> PieceLattice:
        pieces = vocabulary.select("word").mapInArrow(count, "piece binary, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        return PieceLattice({bytes(row["piece"]): row["n"] for row in pieces.collect()})

    lattice = fitted(cut)
    for _ in range(rounds):
        shared = vocabulary.sparkSession.sparkContext.broadcast(lattice)
        lattice = fitted(weigh)
    return lattice


def _piece_table(counts: Mapping[bytes, float]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(map(float, counts.values()), pa.float64())], ["piece", "n"])


def score_texts(
    docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every row of ``docs`` by models of the ``training`` texts.

    Returns (id_column, n_tokens, n_known, train_tokens, base_score, score).
    Tokens are the words between white space, A-Z lower-cased, and one end for
    each text. Scores are log10 probabilities: ``score`` of the
    lattice, ``base_score`` of add-one word counts. A null text is empty and
    has only its end. Without training texts all words are unknown.
    """
    spark = docs.sparkSession
    vocabulary = stored(count_words(training.select(F.col(text_column).cast("string"))), "vocabulary")
    ends = training.count()
    words, distinct, once, twice = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    train_tokens = words + ends
    size = train_tokens + distinct + (ends > 0) + 1
    end_share = (ends + 1) / (train_tokens + 2)
    discount = (once + 1) / (once + 2 * twice + 2)
    spellings = discount * distinct + 1
    word_share = math.log10((1 - end_share) / (words + 1))
    lattice = spark.sparkContext.broadcast(fit_lattice(vocabulary, tokenizer_dir))

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            spelled = lattice.value(words.dictionary.to_pylist())[words.indices.to_numpy()]
            n = batch.column("n").to_numpy()
            with np.errstate(divide="ignore"):  # an unseen word has the spelling alone
                counted = np.log(np.where(n > 0, n - discount, 0.0))
            # A long word's spelling may be too improbable for a double, so the sum stays in logarithms.
            whole = np.logaddexp(counted, math.log(spellings) + spelled * math.log(10)) / math.log(10)
            added = [pa.array(np.log10((n + 1) / size)), pa.array(word_share + whole)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "base_score", "score"])

    def scored_words(counted: DataFrame) -> DataFrame:
        added = [StructField("base_score", DoubleType()), StructField("score", DoubleType())]
        return counted.mapInArrow(score_words, StructType([*counted.schema.fields, *added]))

    frequent = scored_words(vocabulary.where(F.col("n") >= max(2, FREQUENT_SHARE * words))).toArrow()
    word_scores = zip(frequent["base_score"].to_pylist(), frequent["score"].to_pylist(), strict=True)
    shared = spark.sparkContext.broadcast(dict(zip(frequent["word"].to_pylist(), word_scores, strict=True)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_scores = shared.value
        for batch in batches:
            for offset in range(0, len(batch), 1000):
                part = batch.slice(offset, 1000)
                rows, rare_words, rare_times = [], [], []
                for text in part.column(2):
                    tokens = _words(text.as_py())
                    known, total, marginal = int(ends > 0), math.log10((ends + 1) / size), math.log10(end_share)
                    rare: dict[bytes, int] = {}
                    for word, n in Counter(tokens).items():
                        values = frequent_scores.get(word)
                        if values is None:
                            rare[word] = n
                            continue
                        total += n * values[0]
                        marginal += n * values[1]
                        known += n
                    rows.append((len(tokens) + 1, known, total, marginal))
                    rare_words.append(list(rare))
                    rare_times.append(list(rare.values()))
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                columns += [pa.array(rare_words, pa.list_(pa.binary())), pa.array(rare_times, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], names)

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).cast("string"))
    names = ["row", "id", "n_tokens", "n_known", "base_score", "score", "words", "times"]
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"row long, id {kind}, n_tokens long, n_known long, base_score double, score double, words array<binary>, times array<long>"
    scored = stored(texts.mapInArrow(score, schema), "scored-texts")

    rare = scored.select("row", F.inline(F.arrays_zip("words", "times"))).toDF("row", "word", "times")
    counted = rare.join(vocabulary, "word", "left").select("row", "word", "times", F.coalesce("n", F.lit(0)).alias("n"))
    looked_up = (
        scored_words(counted)
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.col("base_score")).alias("rare_base"),
            F.sum(F.col("times") * F.col("score")).alias("rare_score"),
        )
    )
    return scored.join(looked_up, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
