"""Intermediate tables, written to the folder that all executors share.

A written table cuts the lineage: when an executor is lost, later steps read the files again
instead of repeating everything before them, and every step sees the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from litsearch.config import run_dir


BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Rows go to Python in batches of about ``BATCH_BYTES`` inside the ``with`` block.

    Each task holds its batch outside the JVM's heap, and an executor keeps much of that memory.
    """
    before = spark.conf.get(BATCH_BYTES_CONF)
    spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    with _small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read from there."""
    return _written(df, run_dir(df.sparkSession, name))


@contextmanager
def stored_meanwhile(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``stored`` for tables that are read only inside the ``with`` block: its end deletes them.

    Each lies in a new folder of its own, and only these folders are deleted.
    """
    made: list[str] = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        made.append(run_dir(spark, name))
        return _written(df, made[-1])

    try:
        yield keep
    finally:
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
