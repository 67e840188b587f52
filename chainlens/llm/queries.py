"""The operators of this package applied to the standard tables.

Every function takes (spark, folder), reads ``folder/<name>.parquet`` and
returns one digest row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import archives, decontamination, languages, licenses, likelihood, mixing, near_duplicates, packing, phrases, quality, sharding
from chainlens.llm.columns import space_words
from chainlens.llm.indexing import dense_index
from chainlens.session import scratch_path

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and whose."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document by its key, its place there, and its shard
    once one more is added."""
    text = F.coalesce("text", F.lit(""))
    placed = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    indexed = dense_index(placed, "shard", ["doc_id", "text_crc32"], "slot")
    return indexed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document and whether it is kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and its verdict."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.judge_quality(_table(spark, folder, "documents"), report=report)
    measures = judged.select("doc_id", "rejected_by", *[F.col("measures")[m].cast("long").alias(m) for m in report])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measures.select("doc_id", *report, failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the others' labels."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    known = languages.fit_languages(docs.where(~held_out))
    return languages.identify_languages(docs, known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or whose notices it contains."""
    scanned = licenses.scan_licenses(_table(spark, folder, "documents"))
    named = F.array_distinct("places.label")
    return scanned.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.get("places", F.lit(0))["place"].cast("long").alias("first_word"),
        F.get("places", F.size("places") - 1)["place"].cast("long").alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, "notices")), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.col("containment")).alias("score"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them."""
    target = scratch_path(spark, "archives")
    index = archives.write_archives(_table(spark, folder, "pages"), target)
    read = archives.read_archives(index, target)
    number = lambda name: F.when(F.col(name) != "", F.col(name)).cast("long")
    return read.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under models that six sevenths of them train."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = likelihood.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    size = F.size(space_words(F.col("text")))
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), size)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    found = phrases.top_phrases(_table(spark, folder, "documents"))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
