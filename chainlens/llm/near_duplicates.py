"""Near-duplicate documents by min-max hashing.

Every permutation of the shingle hashes gives two signature values, the
smallest and the largest, so a signature costs half the hash evaluations that
minima alone would. Documents that agree in a whole band of the signature
become candidates, and candidates are confirmed on their full shingle sets.

Texts with equal shingle sets collapse into one class before anything is
joined. Within a shared band, members are first compared with one pivot, the
member that shares the most bands with others. Only where a band still holds
several components are its other members compared, in blocks of bounded size,
which return the links that join components instead of all similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.llm.components import connected_components
from chainlens.llm.shingles import mix64, shingle_set
from chainlens.llm.storage import stored

BANDS = 24
# Two permutations a band: four values. Sets at 0.80 miss all bands once in 300,000 pairs.
_PERMUTATIONS = np.random.default_rng(7).integers(1, 1 << 63, 2 * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLOCK_SHINGLES = 2_000_000
FILTER_BITS = 1 << 24


def signature_bands(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the min-max signature of a shingle set."""
    low = np.empty(2 * BANDS, np.uint64)
    high = np.empty(2 * BANDS, np.uint64)
    for i, factor in enumerate(_PERMUTATIONS):
        values = shingles * factor
        low[i], high[i] = values.min(), values.max()
    values = mix64(mix64(low) + high)
    return mix64(values[::2] * np.uint64(3) + values[1::2]).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, keys, bands = [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py() or b"")
            counts.append(len(shingles))
            keys.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            bands.append(signature_bands(shingles) if len(shingles) else None)
        columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_key", "bands"])


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, shingles) of the ``texts`` whose id is in ``wanted``.

    A bit table of fixed size goes to every task and drops nearly all other
    texts where they are read; the join then decides exactly.
    """
    bits = wanted.select(_slot("id").alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
    bits = bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[np.asarray(bits["word"])] = np.asarray(bits["bits"])
    shared = texts.sparkSession.sparkContext.broadcast(np.unpackbits(table.view(np.uint8), bitorder="little"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.filter(pa.array(shared.value[np.asarray(batch.column(2))].astype(bool)))
            for start in range(0, len(found), 500):
                part = found.slice(start, 500)
                values = [shingle_set(text.as_py() or b"").view(np.int64) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values, pa.list_(pa.int64()))], ["id", "shingles"])

    schema = T.StructType([texts.schema["id"]]).add("shingles", T.ArrayType(T.LongType()))
    return texts.select("id", "text", _slot("id").alias("slot")).mapInArrow(sets, schema).join(wanted, "id", "left_semi")


def joining_links(ids: list, components: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links (a, b) of similarity ``percent`` or more that join the given
    components of one block; links inside a component are left out."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    dense = np.unique(np.concatenate(sets), return_inverse=True)[1]
    labels = np.unique(np.array(components), return_inverse=True)[1]
    common = np.bincount(labels).argmax()
    present = np.zeros(dense.max() + 1, np.int64)
    links = []
    for i in np.flatnonzero(labels != common):
        own = dense[starts[i] : starts[i] + sizes[i]]
        present[own] = 1
        shared = np.add.reduceat(present[dense], starts)
        present[own] = 0
        similar = 100 * shared >= percent * (sizes + sizes[i] - shared)
        while len(found := np.flatnonzero(similar & (labels != labels[i]))):
            links.append((ids[i], ids[found[0]]))
            labels[labels == labels[found[0]]] = labels[i]
    return links


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` or more.

    Returns (id_column, n_shingles, component_id, kept) for every row.
    ``component_id`` is the smallest id that confirmed links reach, and
    ``kept`` is true for that document. Texts that are null or have no word
    have no shingles and no links. Rows that share an id count as one
    document. A row without an id is left alone: no component, kept.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    id_field = T.StructField("id", texts.schema["id"].dataType)
    array = T.ArrayType(T.LongType())
    signatures = stored(
        texts.mapInArrow(
            _signatures,
            T.StructType([id_field]).add("n_shingles", T.LongType()).add("set_key", T.BinaryType()).add("bands", array),
        ),
        "signatures",
    )
    classes = stored(
        signatures.where("set_key is not null and id is not null")
        .groupBy("set_key")
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")),
        "classes",
    )

    # Members of every band value that several classes share.
    banded = classes.select("id", "n_shingles", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(banded.join(shared, ["band", "value"]), "members")
    weight = members.groupBy("id").agg(F.sum("members").alias("weight"))
    pivots = (
        members.join(weight, "id")
        .groupBy("band", "value")
        .agg(F.max_by("id", F.struct("weight", "id")).alias("pivot"))
    )
    pairs = members.join(pivots, ["band", "value"]).where("id <> pivot").select("id", "pivot").distinct()

    sets = stored(_shingle_sets(texts, members.select("id").distinct()), "sets")
    other = sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("others"))
    overlap = F.size(F.array_intersect("shingles", "others"))
    links = stored(
        pairs.join(sets, "id")
        .join(other, "pivot")
        .where(100 * overlap >= percent * (F.size("shingles") + F.size("others") - overlap))
        .select(F.col("id").alias("a"), F.col("pivot").alias("b")),
        "pivot-links",
    )
    components = connected_components(links)

    # Bands that the pivot left in several components: compare the rest in blocks.
    labelled = members.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    open_bands = (
        labelled.groupBy("band", "value")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"),
        )
        .where("low <> high")
        .drop("low", "high")
    )
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    partner = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = (
        labelled.where("members > 2")
        .join(open_bands, ["band", "value"])
        .withColumn("own", own)
        .withColumn("partner", partner)
        .where("blocks = 1 or own <> partner")
        .select(
            "band", "value", F.least("own", "partner").alias("i"), F.greatest("own", "partner").alias("j"), "id", "component"
        )
        .join(sets, "id")
    )

    def compare(table: pa.Table) -> pa.Table:
        shingles = [np.asarray(x.values) for x in table["shingles"]]
        found = joining_links(table["id"].to_pylist(), table["component"].to_pylist(), shingles, percent)
        kind = table.schema.field("id").type
        return pa.table([pa.array([x[k] for x in found], kind) for k in (0, 1)], ["a", "b"])

    link_schema = T.StructType([T.StructField("a", id_field.dataType), T.StructField("b", id_field.dataType)])
    more = stored(blocks.groupBy("band", "value", "i", "j").applyInArrow(compare, link_schema), "block-links")
    if not more.isEmpty():
        components = connected_components(components.toDF("a", "b").unionAll(more))

    component = F.coalesce("component", "first_id")
    named = classes.select("set_key", F.col("id").alias("first_id")).join(
        components.withColumnRenamed("node", "first_id"), "first_id", "left"
    )
    result = signatures.join(named.select("set_key", component.alias("component_id")), "set_key", "left").withColumn(
        "component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    )
    return result.select(
        F.col("id").alias(id_column),
        "n_shingles",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates.

    Rows are compared one by one, also where ids are missing or shared. The row
    with the smallest id stays, and one without an id only if no other has one.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "rows")
    texts = rows.select("row", F.col("doc")[text_column].alias("text"))
    groups = near_duplicates(texts, "row", "text", percent).select("row", "component_id")
    names = rows.select("row", F.col("doc")[id_column].alias("name"))
    first = F.min(F.struct(F.col("name").isNull().alias("unnamed"), "name", "row"))["row"]
    kept = groups.join(names, "row").groupBy("component_id").agg(first.alias("row"))
    dropped = groups.join(kept, "row", "left_anti").select("row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
