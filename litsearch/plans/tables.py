"""Where a job finds its input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsearch.schema import FLAT_COLUMNS
from litsearch.sources.articles import with_stored_order
from litsearch.sources.splits import spread


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def legacy(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    """The flat legacy article table; with ``ordered``, plus its ``stored_order`` column.

    It is spread over more tasks where the session asks for it (``sources.splits``): keyword
    matching costs far more per row than reading.
    """
    raw = table(spark, data_dir, "legacy_articles")
    extra = ["stored_order"] if ordered else []
    if ordered:
        raw = with_stored_order(raw)
    # Spread by the row's position in its file, unique per row, so rows stored many
    # times over still spread evenly; the position is not kept.
    position = [F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")]
    df = raw.select(*FLAT_COLUMNS, *extra, *position)
    return spread(df, "__file", "__row").drop("__file", "__row")


def term_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "term_files")
