"""Token totals by source, language and tokenizer version, kept current by signed changes.

Every batch of document changes becomes additive rows: an insert adds a document's tokens, a
delete takes them away, and a revision does both. The rows of a batch are summed and written to
a new folder under the batch's id, which counts once Spark has marked it as complete. Totals are
the sum over all batches, with one complete folder for each. So a batch that is repeated, resumed
or even run twice at the same time counts once, and nothing is ever changed or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litsearch.llm.tokens import PieceEncoder, encoded_blocks

KEYS = ["source", "lang", "tokenizer_version"]
TOTALS = ["documents", "tokens", "characters"]
SCHEMA = "source string, lang string, tokenizer_version string, documents long, tokens long, characters long"


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text with a tokenizer file; a null text has none."""

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(tokenizer)
        for texts in batches:
            parts = [np.diff(edges) for _, _, edges in encoded_blocks(texts, encoder)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())

    return run(text)


def signed_counts(changes: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Additive totals of a batch of changes.

    ``changes`` has a row for each side of a change: sign (+1 for a document that is there
    afterwards, -1 for one that was there before), source, lang and text. A revision is both.
    Null texts count as documents without tokens, null keys are keys of their own, rows without
    a sign are ignored. A source with very many rows is summed within each task first.
    """
    counted = changes.where("sign is not null").select(
        "source", "lang", F.lit(version).alias("tokenizer_version"), F.col("sign").cast("long").alias("documents"),
        (F.col("sign") * token_count(F.col("text"), tokenizer)).alias("tokens"),
        (F.col("sign") * F.coalesce(F.length("text"), F.lit(0))).cast("long").alias("characters"))
    return counted.groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in TOTALS])


def _complete_folders(spark: SparkSession, rollup: str, batch: str = "*") -> list[str]:
    """One complete folder for each batch."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{rollup}/batch={batch}/run=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = sorted(str(status.getPath().getParent()) for status in found)
    return list({folder.rpartition("/")[0]: folder for folder in reversed(folders)}.values())


def commit(rollup: str, batch: str, signed: DataFrame) -> bool:
    """Add the totals of batch ``batch`` (letters, digits and hyphens) to the table in folder
    ``rollup``; False, and nothing is computed, if it is there already."""
    if _complete_folders(signed.sparkSession, rollup, batch):
        return False
    signed.write.parquet(f"{rollup}/batch={batch}/run={uuid.uuid4().hex}")
    return True


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Current totals by source, language and tokenizer version, without those that are all 0."""
    folders = _complete_folders(spark, rollup)
    rows = spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)
    summed = rows.groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in TOTALS])
    return summed.where("documents <> 0 or tokens <> 0 or characters <> 0")
