"""From raw documents to packed training sequences, stage by stage.

Every stage gets the documents that the one before it kept, and its result is
written as Parquet before the next one starts, so a lost executor costs no
finished stage's work. A job that was stopped starts again from the first stage.

Null texts count as empty, and quality rules reject them. Repeated rows are near
duplicates of each other. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.decontamination import drop_contaminated
from chainlens.llm.near_duplicates import drop_near_duplicates
from chainlens.llm.packing import pack_documents
from chainlens.llm.personal_data import mask_personal_data
from chainlens.llm.quality import keep_quality
from chainlens.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose word shingles overlap by 80% or more."""
    return drop_near_duplicates(docs, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents free of the passages in the folder's ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` brought up to date."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document piece in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
