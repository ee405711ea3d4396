"""Spreadsheet-ready CSV reports.

A report is a folder of CSV shards, each with a header row, every field quoted and
quotes doubled, at most ``MAX_ROWS_PER_FILE`` data rows per shard (a spreadsheet
sheet holds 1,048,576 rows including the header). Cells are cut to the 32,767
characters a spreadsheet cell holds, and a cell that a spreadsheet would read as a
formula (starting with '=', '+', '-' or '@') gets a leading apostrophe.

Rows are numbered 0-based by a sort key without moving them to one task: the sorted
rows are checkpointed (which fixes their partitioning), each partition's row count is
taken, and a row's number is its partition's offset plus its position in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsearch.config import ensure_checkpoint_dir

MAX_ROWS_PER_FILE = 1_048_575
MAX_CELL_CHARS = 32_767
FORMULA_STARTS = ("=", "+", "-", "@")

CSV_OPTIONS = {"header": "true", "quoteAll": "true", "quote": '"', "escape": '"', "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def safe_cell(col: Column) -> Column:
    """Cut to 32,767 characters, then prefix an apostrophe to a formula-like cell."""
    cut = F.substring(col, 1, MAX_CELL_CHARS)
    return F.when(F.substring(cut, 1, 1).isin(*FORMULA_STARTS), F.concat(F.lit("'"), cut)).otherwise(cut)


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str = "row_index") -> DataFrame:
    """``df`` sorted by ``order_by`` with a 0-based ``name`` column in that order.

    The partition counts are the only data brought to the Spark driver: one number
    per partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint()
    pid = F.spark_partition_id()
    counts = dict(ordered.groupBy(pid.alias("pid")).count().collect())
    offsets, total = [], 0
    for p in range(ordered.rdd.getNumPartitions()):
        offsets.append(total)
        total += counts.get(p, 0)
    # monotonically_increasing_id is (partition id << 33) + position in the partition.
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1) if offsets else F.lit(0)
    return ordered.select((offset + position).cast("bigint").alias(name), *df.columns)


def write_csv_report(df: DataFrame, path: str, index_col: str = "row_index") -> None:
    """Write ``df`` (an index column and text columns) as CSV shards under ``path``.

    ``path`` must not exist yet, so a report never mixes rows of two runs.
    """
    cells = [F.col(index_col)] + [safe_cell(F.col(c)).alias(c) for c in df.columns if c != index_col]
    (
        df.select(*cells)
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .csv(path)
    )


def read_csv_report(spark, path: str, columns: Sequence[str], index_col: str = "row_index") -> DataFrame:
    """Read a report back: the index as bigint and every other column as text.

    A file of quoted cells cannot tell a missing value from an empty one; both read as ''.
    """
    schema = ", ".join([f"`{index_col}` bigint"] + [f"`{c}` string" for c in columns if c != index_col])
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path).fillna("")
