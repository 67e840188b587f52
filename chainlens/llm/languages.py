"""Language identification with a bit-sliced Bloom filter of n-grams.

One filter serves all languages: every slot holds a bit for each language, and
the slots of an n-gram, combined bit by bit, give all languages that contain
it. The bits are counted over a text, the counts are corrected for the false
positives that the fill of each language's slice predicts, and the language
with the most n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NGRAM = 5
SLOTS_LOG2 = 21
DOCUMENTS_PER_LANGUAGE = 2000
UNDETERMINED = "und"
_HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
# Letters A-Z become lower case; other ASCII characters become blanks.
_FOLD = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())
_PART = 1 << 20


def ngrams(text: bytes) -> np.ndarray:
    """All n-grams of the folded UTF-8 bytes as integers, blanks around the text included."""
    blanks = b" " * (NGRAM - 1)
    folded = np.frombuffer(blanks + text.translate(_FOLD) + blanks, np.uint8)
    grams = np.zeros(len(folded) - NGRAM + 1, np.uint64)
    for i in range(NGRAM):
        grams = grams << np.uint64(8) | folded[i : i + len(grams)]
    return grams


def slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * factor) >> np.uint64(64 - SLOTS_LOG2) for factor in _HASHES]


class LanguageFilter(NamedTuple):
    """languages: by falling number of documents. table: a row of language bits for each slot."""

    languages: list[str]
    table: np.ndarray
    false_rates: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilter:
        """Put each n-gram into the slice of the language number beside it."""
        table = np.zeros((1 << SLOTS_LOG2, -(-len(languages) // 8) or 1), np.uint8)
        rates = []
        for i in range(len(languages)):
            for slot in slots(grams[owners == i]):
                table[slot, i // 8] |= np.uint8(1 << i % 8)
            rates.append(np.count_nonzero(table[:, i // 8] & (1 << i % 8)) / len(table))
        return cls(languages, table, np.array(rates) ** len(_HASHES))

    def counts(self, text: bytes) -> np.ndarray:
        """Expected number of the text's n-grams that each language truly contains."""
        total, found = 0, np.zeros(8 * self.table.shape[1])
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        for start in range(0, len(text) or 1, _PART):
            grams = ngrams(text[start : start + _PART])
            total += len(grams)
            first, second = slots(grams)
            for k in range(self.table.shape[1]):
                column = self.table[:, k]
                found[8 * k : 8 * k + 8] += np.bincount(column[first] & column[second], minlength=256) @ bits
        found = found[: len(self.languages)]
        return np.maximum(0, found - total * self.false_rates) / (1 - self.false_rates)

    def predict(self, text: str) -> tuple[str, float]:
        """(language, its share of all languages' n-grams)."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        counts = self.counts(text.encode())
        best = int(counts.argmax())
        return self.languages[best], float(counts[best] / max(counts.sum(), 1))


def fit_languages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> LanguageFilter:
    """Learn from about ``documents_per_language`` labelled documents of each language.

    An n-gram belongs to the languages where it is at least half as frequent as
    in the language that uses it most, if it occurs more than once there. Rows
    with a null text or language are left out.
    """
    columns = [F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")]
    labelled = docs.select(*columns).where("text is not null and language is not null")
    sizes = labelled.groupBy("language").count().collect()
    sizes = sorted(((row["count"], row["language"]) for row in sizes), key=lambda x: (-x[0], x[1]))
    languages = [language for _, language in sizes]
    if not languages:
        return LanguageFilter.build([], np.empty(0, np.uint64), np.empty(0, np.int64))
    shares = docs.sparkSession.createDataFrame(
        [(language, i, documents_per_language / count) for i, (count, language) in enumerate(sizes)], "language string, owner int, share double"
    )
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * F.col("share")
    # One row for each language, so the texts are sampled where they are read.
    sample = labelled.join(F.broadcast(shares), "language").where(chosen).select("owner", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = np.asarray(batch.column(0))
            for owner in np.unique(owners):
                texts = batch.column(1).filter(pa.array(owners == owner)).to_pylist()
                grams, numbers = np.unique(np.concatenate([ngrams(text.encode()) for text in texts]), return_counts=True)
                columns = [pa.array(np.full(len(grams), owner, np.int32)), pa.array(grams.view(np.int64)), pa.array(numbers)]
                yield pa.RecordBatch.from_arrays(columns, ["owner", "gram", "n"])

    counted = sample.mapInArrow(count, "owner int, gram long, n long").groupBy("owner", "gram").agg(F.sum("n").alias("n")).where("n > 1")
    totals = counted.groupBy("owner").agg(F.sum("n").alias("total"))
    rated = counted.join(totals, "owner").withColumn("rate", F.col("n") / F.col("total"))
    uses = F.collect_list(F.struct("owner", "rate"))  # one entry for each language
    typical = (
        rated.groupBy("gram")
        .agg(F.max("rate").alias("most"), uses.alias("uses"))
        .select("gram", "most", F.inline("uses"))
        .where("2 * rate >= most")
        .select("gram", "owner")
        .toArrow()  # bounded by the sample
    )
    return LanguageFilter.build(languages, np.asarray(typical["gram"]).view(np.uint64), np.asarray(typical["owner"]))


def identify_languages(docs: DataFrame, known: LanguageFilter, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, lang_pred, score) for every row; ``und`` for a null text or
    one without letters. Without evidence the most frequent language is taken
    at score 0."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.predict(text.as_py() or "") for text in batch.column(1)]
            columns = [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "lang_pred", "score"])

    texts = docs.select(id_column, F.col(text_column).cast("string"))
    kind = texts.schema[id_column].dataType.simpleString()
    return texts.mapInArrow(predict, f"`{id_column}` {kind}, lang_pred string, score double")
