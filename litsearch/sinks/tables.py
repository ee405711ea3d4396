"""Stored tables: each write is a new Parquet folder, complete once Spark has marked it so.

Spark's writer puts ``_SUCCESS`` into a folder when all its files are there. Readers look only at
folders that have it, so they see a write whole or not at all, and a failed one never. Folder names
sort by the time of writing. Earlier folders stay for readers still using them; removing them is the
owner's retention choice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

WRITE = "written"


class NoSnapshot(LookupError):
    """The table folder holds no complete write."""


def complete_writes(spark: SparkSession, table: str) -> list[str]:
    """The folders of all complete writes to ``table``, oldest first."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/{WRITE}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(str(status.getPath().getParent()) for status in found)


def write_snapshot(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Add ``df`` to ``table`` as a new write; return its folder.

    ``partition_by`` lays the files out by those columns, so a filter on them reads only
    matching folders.
    """
    path = f"{table.rstrip('/')}/{WRITE}={time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return path


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete write, which replaces all earlier ones."""
    writes = complete_writes(spark, table)
    if not writes:
        raise NoSnapshot(table)
    return spark.read.parquet(writes[-1])
