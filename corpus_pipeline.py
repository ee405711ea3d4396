"""Prepares a document corpus for training, in stages that each work on what the last one kept.

Every stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes each result as
Parquet to the shared folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsearch.llm.curriculum import in_training_order, training_positions
from litsearch.llm.near_duplicates import near_duplicates
from litsearch.llm.packing import pack, token_pieces
from litsearch.llm.repeated_runs import without_repeated_runs
from litsearch.llm.storage import stored
from litsearch.llm.weak_labels import with_quality
from litsearch.operators.joins import join_keys

TOKENIZER = "byte_bpe_50k.json"


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the label-free quality classifier accepts."""
    return with_quality(docs).where("kept").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand in earlier ones. One that held nothing else goes."""
    cleaned = without_repeated_runs(docs)
    left = cleaned.where("removed_words = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        left = left.withColumn("n_chars", F.when(F.col("removed_words") > 0, length).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Rows are told apart by a stored row number, so those that repeat an id or have none are
    compared and removed like others. In a group, rows without an id come last.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("not kept")
    later = stored(found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group")), "near-duplicate-rows")
    members = stored(later.union(later.select("_group", "_group").distinct()), "near-duplicate-groups")
    named = join_keys(rows.select("_row", "doc_id"), members, "_row", "inner")
    first = named.groupBy("_group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_kept"))
    gone = stored(members.join(first, "_group").where("_row <> _kept").select("_row"), "removed-rows")
    return join_keys(rows, gone, "_row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the order of training, each as often as its source's weight asks for."""
    return in_training_order(training_positions(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, and the place of each piece in a training sequence."""
    return pack(stored(token_pieces(docs, TOKENIZER), "token-pieces"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
