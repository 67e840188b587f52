"""Benchmark passages inside documents, by a prefix-filtered set join.

An item is cut into windows of 13 words, and each window is the set of its
three-word shingles; items of one or two words are one shingle. A document holds a window only if it holds all of them,
so it is enough to look for the rarest one, the window's prefix. A shared
prefix tells where the item would lie in the document. There the item's
shingles are compared one by one, and runs that fill a window are hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.columns import alphanumeric_words, bind, row_key, word_runs
from chainlens.llm.storage import stored

WINDOW = 13
SHINGLE = 3


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Per row of ``docs``: (id_column, n_words, n_hit, items).

    ``n_hit`` counts words inside any occurrence of an item window, and
    ``items`` lists the sorted distinct ids, as strings, of items with such
    windows. An item of fewer than 13 words is one window. Null or empty texts
    and items have no words and no hits. An item without an id adds hit words
    but no id. Repeated rows get equal results.
    """
    return _passages_by_row(docs, benchmark, id_column, text_column, item_column, item_text_column).drop("row_key")


def _passages_by_row(
    docs: DataFrame, benchmark: DataFrame, id_column: str, text_column: str, item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """The result of ``find_passages`` with the ``row_key`` of each row."""
    key = row_key(id_column, text_column)
    words = alphanumeric_words(F.col(item_text_column)).alias("words")
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), words).where("size(words) > 0").distinct()
    size, length = F.least(F.size("words"), F.lit(SHINGLE)), F.least(F.size("words"), F.lit(WINDOW))
    sizes = [r[0] for r in items.select(size).distinct().collect()]
    shingles = F.coalesce(*[F.when(size == s, word_runs(F.col("words"), s)) for s in sizes], F.array().cast("array<bigint>"))
    items = stored(
        items.select("item", F.xxhash64("item", "words").alias("item_key"), length.alias("length"), size.alias("size"), shingles.alias("shingles")),
        "items",
    )
    places = items.select("item_key", "length", "size", F.size("shingles").alias("n"), F.posexplode("shingles").alias("place", "shingle"))
    known = stored(places.select("shingle").distinct(), "item-shingles")

    texts = docs.select(key, alphanumeric_words(F.col(text_column)).alias("words"))
    # One pass over the texts for each size that an item has; nearly always that is one.
    runs = F.explode(F.array(*[word_runs(F.col("words"), s) for s in sizes or [SHINGLE]]))
    tokens = texts.select("row_key", F.size("words").alias("n_words"), runs.alias("runs")).select("row_key", "n_words", F.posexplode("runs").alias("at", "shingle"))
    found = stored(tokens.join(known, "shingle"), "found-shingles")

    # The rarest shingle of each window, and how far windows reach around it.
    counts = found.groupBy("shingle").count()
    inside = F.col("length") - F.col("size") + 1
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - inside + 1), F.least(F.col("place"), F.col("n") - inside))
    windows = (
        places.join(counts, "shingle", "left")
        .withColumn("start", F.explode(starts))
        .groupBy("item_key", "start", "length")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "place")).alias("rarest"))
    )
    prefixes = windows.groupBy("item_key", "rarest.shingle", "rarest.place").agg(
        F.min(F.col("rarest.place") - F.col("start")).alias("before"),
        F.min(F.col("start") + F.col("length") - F.col("rarest.place")).alias("after"),
    )
    candidates = (
        found.join(prefixes, "shingle")
        .where("at >= before and at + after <= n_words")
        .select("row_key", "item_key", (F.col("at") - F.col("place")).alias("shift"))
        .distinct()
    )

    # Compare the shingles of item and document at each candidate place.
    held = (
        found.join(candidates.select("row_key").distinct(), "row_key", "left_semi")
        .groupBy("row_key")
        .agg(F.collect_set(F.xxhash64("at", "shingle")).alias("held"))
    )
    wanted = F.transform("shingles", lambda shingle, i: F.xxhash64(F.col("shift") + i, shingle))
    full = lambda shared: F.filter(
        F.sequence(F.lit(0), F.size("shingles") - inside),
        lambda start: F.size(F.array_intersect(F.slice(F.col("wanted"), start + 1, inside), shared)) == inside,
    )
    covered = F.flatten(F.transform("starts", lambda start: F.sequence(F.col("shift") + start, F.col("shift") + start + F.col("length") - 1)))
    hits = (
        candidates.join(items, "item_key")
        .withColumn("wanted", wanted)
        .join(held, "row_key")
        .withColumn("starts", bind(F.array_intersect("wanted", "held"), full))
        .where("size(starts) > 0")
        .groupBy("row_key")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(F.array_distinct(covered))))).alias("n_hit"),
            F.array_sort(F.collect_set("item")).alias("items"),
        )
    )
    return (
        docs.select(F.col(id_column), key, F.size(alphanumeric_words(F.col(text_column))).alias("n_words"))
        .join(hits, "row_key", "left")
        .select(
            "row_key",
            id_column,
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def is_contaminated(percent: int = 5) -> Column:
    """Whether hit words make up ``percent`` or more of a result row's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that benchmark passages contaminate.

    Each row is judged by its own text, also where ids are missing or shared."""
    found = _passages_by_row(docs, benchmark, id_column, text_column).where(is_contaminated())
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key(id_column, text_column))
    return rows.join(found.select("row_key").distinct(), "row_key", "left_anti").select("row.*")
