"""Best-fit decreasing packing of tokenized documents into sequences.

Pieces of equal length are interchangeable, so the plan needs only how many
pieces of each length exist: at most one number for each length up to the
sequence capacity. Best-fit decreasing runs over those counts, with whole
groups of equal open bins, and gives ranges of piece ranks and bins. Spark
then ranks the pieces of each length and looks up their places.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.indexing import dense_index
from chainlens.llm.storage import stored

CAPACITY = 2048
END = (0).to_bytes(4, "little")
RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(folder: str | None = None) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary in ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Encodes texts as little-endian 32-bit ids and remembers frequent words.

    The vocabulary's split pattern always cuts before white space, so a text
    can be encoded word by word, except around runs of several spaces.
    """

    def __init__(self, encoding: tiktoken.Encoding, remembered: int = 400_000):
        self.encoding = encoding
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self.encoding.encode_ordinary(text))

    def _word(self, word: str) -> bytes:
        ids = self._ids(" " + word)
        if len(word) <= 40:
            if len(self.known) >= self.remembered:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "  " in text or text.endswith(" "):
            return self._ids(text)
        first, *words = text.split(" ")
        known = self.known
        return self._ids(first) + b"".join([known.get(word) or self._word(word) for word in words])


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: only the first may be shorter."""
    first = length if length <= capacity else length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def tokenized_pieces(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    tokenizer_dir: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """(id, piece, start, length, ids_crc32[, ids]) for every piece of every document.

    Each document ends with the id 0; a null text has only that one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(load_encoding(tokenizer_dir))
        for batch in batches:
            for offset in range(0, len(batch), 500):
                part = batch.slice(offset, 500)
                rows, out = [], []
                for row, text in enumerate(part.column(1)):
                    ids = encoder.encode(text.as_py() or "") + END
                    for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + length)]
                        rows.append(row)
                        out.append((piece, start, length, zlib.crc32(own), own))
                piece, start, length, crc, own = zip(*out, strict=True)
                columns = [part.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64())]
                columns += [pa.array(length, pa.int32()), pa.array(crc, pa.int64())]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(own, pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length int, ids_crc32 long"
    return texts.mapInArrow(encode, schema + ", ids binary" * with_ids)


class OpenBins:
    """Groups of equal bins under a segment tree over remaining capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def _count(self, remaining: int, change: int) -> None:
        node = remaining + self.leaves
        while node:
            self.open[node] += change
            node //= 2

    def add(self, remaining: int, first: int, count: int) -> None:
        if remaining and count:
            self.groups[remaining].append((first, count))
            self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """(remaining, first, count) of the fullest bins that still hold ``length``."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        remaining = node - self.leaves
        self._count(remaining, -1)
        return remaining, *self.groups[remaining].pop()


def plan_bins(counts: Iterable[tuple[int, int]], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over (length, count) pairs.

    Rows (length, first_rank, end_rank, per_bin, first_bin, fill): pieces of
    that length with ranks in the range go ``per_bin`` to a bin, from
    ``first_bin`` on, after the ``fill`` tokens that each of these bins holds.
    """
    bins, plan, used = OpenBins(capacity), [], 0
    for length, left in sorted(counts, reverse=True):
        rank = 0
        while left:
            found = bins.take_tightest(length)
            if found is None:
                found = capacity, used, -(-left // (capacity // length))
                used += found[2]
            remaining, first, count = found
            per_bin = remaining // length
            for each, number in ((per_bin, min(count, left // per_bin)), (left % per_bin, 1)):
                if number and each and count and left >= each and (each == per_bin or left < per_bin):
                    plan.append((length, rank, rank + each * number, each, first, capacity - remaining))
                    bins.add(remaining - each * length, first, number)
                    rank, left, first, count = rank + each * number, left - each * number, first + number, count - number
            bins.add(remaining, first, count)
    return plan


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences are gapless.

    ``pieces`` is read several times and needs id, piece, length and ids_crc32.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length").count().collect()  # one row for each length up to the capacity
    plan = spark.createDataFrame(
        plan_bins([(row["length"], row["count"]) for row in counts], capacity),
        "length int, first_rank long, end_rank long, per_bin long, first_bin long, fill long",
    )
    ranked = dense_index(pieces, "length", ["id", "piece", "ids_crc32"], "rank")
    inside = F.col("rank") - F.col("first_rank")
    # The plan has a few rows for each length, whatever the number of pieces.
    return (
        ranked.join(F.broadcast(plan), "length")
        .where("rank >= first_rank and rank < end_rank")
        .withColumn("sequence_id", F.col("first_bin") + F.floor(inside / F.col("per_bin")).cast("long"))
        .withColumn("offset", F.col("fill") + inside % F.col("per_bin") * F.col("length"))
        .drop("rank", "first_rank", "end_rank", "per_bin", "first_bin", "fill")
    )


def pack_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY, tokenizer_dir: str | None = None
) -> DataFrame:
    """Where every piece of every document lies in sequences of ``capacity`` tokens.

    Documents longer than a sequence are cut, others stay whole. Repeated rows
    are packed once each; an empty table gives no sequence.
    """
    pieces = stored(tokenized_pieces(docs, id_column, text_column, capacity, tokenizer_dir), "pieces")
    return place_pieces(pieces, capacity).withColumnRenamed("id", id_column)


def token_sequences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """(sequence_id, ids): the packed sequences as little-endian 32-bit ids."""
    pieces = stored(tokenized_pieces(docs, id_column, text_column, capacity, tokenizer_dir, with_ids=True), "pieces")
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(F.col("parts"), F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return place_pieces(pieces, capacity).groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"))
