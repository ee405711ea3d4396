"""Stored article tables: the flat legacy table and typed snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsearch.schema import FLAT_COLUMNS

SEARCH_COLUMNS = ["article_ids", "title", "full_text", "abstracts", "keywords"]


class MissingTable(LookupError):
    """The article table does not exist."""


class MissingColumns(LookupError):
    """The article table lacks required columns."""


def read_flat(spark: SparkSession, path: str) -> DataFrame:
    """The flat article table, nineteen text columns in stored order."""
    return spark.read.parquet(path).select(*FLAT_COLUMNS)


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``stored_order``: (file name, row position in file), the order rows were stored.

    Read from the Parquet scan's hidden metadata, so it costs no extra pass.
    """
    return df.withColumn(
        "stored_order", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )


def scan_articles(spark: SparkSession, path: str, columns: Sequence[str] = tuple(SEARCH_COLUMNS)) -> DataFrame:
    """Open a stored article table after checking that it exists and has ``columns``.

    Raises ``MissingTable`` or ``MissingColumns`` naming what is missing; nothing is
    written in either case. Only the listed columns are read.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        raise MissingTable(path)
    table = spark.read.parquet(path)
    missing = [c for c in columns if c not in table.columns]
    if missing:
        raise MissingColumns(f"{path} lacks columns: {', '.join(missing)}")
    return table.select(*columns)
