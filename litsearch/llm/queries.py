"""Named jobs over a corpus folder: (spark, folder) -> DataFrame.

The folder holds Parquet tables: documents (doc_id, text, lang, source), embeddings (vec_id,
embedding), labels (doc_id, toxic), benchmark (text), pages (page_id, url) and conversations
(conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsearch.llm.chat_tree import prefix_tree, read_back
from litsearch.llm.compression import toxicity, train
from litsearch.llm.curriculum import training_positions
from litsearch.llm.divergence import with_divergence
from litsearch.llm.importance import resample
from litsearch.llm.lookup_clusters import cluster_vectors
from litsearch.llm.near_duplicates import near_duplicates
from litsearch.llm.packing import pack, token_pieces
from litsearch.llm.repeated_runs import without_repeated_runs
from litsearch.llm.storage import stored
from litsearch.llm.top_products import top_products
from litsearch.llm.url_rules import ALLOW, BLOCK, judge_urls
from litsearch.llm.weak_labels import with_quality

TOKENIZER = "byte_bpe_50k.json"

#: Which hosts and paths a crawl leaves out, and exceptions: (host, path, verdict).
CRAWL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 80 % or more."""
    return near_duplicates(_documents(spark, folder), words=4)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and the verdict for each document: it fails with under 20 words or over 30 % of
    them in repeated windows, or where it is unlike its language."""
    measured = with_divergence(_documents(spark, folder))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("usual")).alias("kept"), "class_distance", "word_distance")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations as a prefix tree and returns digests of what the output holds: all
    turns, and all text under the loss."""
    stream, members = prefix_tree(conversations, TOKENIZER)
    turns = read_back(stored(stream, "chat-stream"), members, TOKENIZER)
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join(F.col("turns.loss"), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a + t.formatted).alias("formatted_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, on values in steps of 1/256."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.transform(
        "embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(
            F.floor(x.cast("double") * 256).cast("double"))).alias("embedding"))
    found = top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from labelled ones outside the held-out fifth."""
    documents = _documents(spark, folder)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = train(documents, labels)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens: where each piece goes, with a digest of its ids."""
    pieces = stored(token_pieces(_documents(spark, folder), TOKENIZER, with_ids=False), "token-pieces")
    return pack(pieces)


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a weighted mix uses each document and when, in the order of first use."""
    placed = training_positions(_documents(spark, folder))
    return placed.select("doc_id", "size", "source_size", "target", "taken", "positions").orderBy(
        F.asc_nulls_last(F.get("positions", F.lit(0))), "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score and verdict of the label-free classifier for each document."""
    return with_quality(_documents(spark, folder)).select("doc_id", "quality", "kept")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that stand in earlier ones."""
    return without_repeated_runs(_documents(spark, folder)).select("doc_id", "text", "removed_words")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the crawl rules on every page's url, and the rule that decided."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the 64-dimensional vectors, on values in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite)
    return cluster_vectors(vectors.select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256)).alias("embedding")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn by how much their wording is like the benchmark's."""
    return resample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
