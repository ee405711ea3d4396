"""Keep stored tables current as deliveries land: replace a file's rows by file.

Every batch of deliveries is one new write of the table (see ``sinks.tables``). It holds the rows of
the delivered files and, in a part of its own, the deliveries themselves. Of each file a reader takes
the rows of the write that holds its newest delivery, by (received_at, delivery_id). So a batch
replaces its files whole, a file that lost all its records leaves no row, and a batch costs what its
own files cost, however large the table is.

The stored deliveries also tell what has been applied: a delivery counts only if it is newer than
every applied one of its path. A rerun of a batch, a resumed run, or a restarted stream that repeats
its last batch therefore changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsearch.operators import ingest as ing
from litsearch.operators.joins import join_keys, materialise
from litsearch.sinks.tables import WRITE, complete_writes, write_snapshot
from litsearch.sources.deliveries import (
    PERIODICALS_ROOT, PROCEEDINGS_ROOT, in_flat_layout, in_nested_layout, latest_deliveries, repair,
)
from litsearch.sources.splits import spread_files

PART, ROWS, DELIVERIES = "part", "rows", "deliveries"
DELIVERY = ["received_at", "delivery_id"]


@dataclass(frozen=True)
class MaintainedTable:
    """A table kept by file, in the folder ``path``."""

    path: str


def _stored(spark: SparkSession, table: MaintainedTable) -> DataFrame | None:
    """All rows and deliveries of all complete writes, or None before the first one."""
    writes = complete_writes(spark, table.path)
    return spark.read.option("basePath", table.path).parquet(*writes) if writes else None


def read_maintained(spark: SparkSession, table: MaintainedTable, columns: list[str]) -> DataFrame | None:
    """The table's current rows (the listed columns), or None before the first batch.

    Files delivered by several batches are few, so their older (file, write) pairs are taken
    out of the rows by a join that leaves the rows in place while the pairs are small.
    """
    stored = _stored(spark, table)
    if stored is None:
        return None
    files = stored.where(F.col(PART) == DELIVERIES).select("source_file", WRITE, F.struct(*DELIVERY, WRITE).alias("delivery"))
    newest = files.groupBy("source_file").agg(F.max("delivery").alias("newest"), F.count("*").alias("n")).where("n > 1")
    replaced = files.join(newest, "source_file").where(F.col("delivery") < F.col("newest")).select("source_file", WRITE)
    return join_keys(stored.where(F.col(PART) == ROWS), replaced, ["source_file", WRITE], "left_anti").select(*columns)


def pending_deliveries(deliveries: DataFrame, table: MaintainedTable) -> DataFrame:
    """Keys (delivery_id, path, received_at) of the deliveries newer than every applied
    delivery of their path, the latest of each path."""
    keys = ["delivery_id", "path", "received_at"]
    latest = latest_deliveries(deliveries.select(*keys))
    stored = _stored(deliveries.sparkSession, table)
    if stored is None:
        return latest
    applied = stored.where(F.col(PART) == DELIVERIES).groupBy(F.col("source_file").alias("path")).agg(
        F.max(F.struct(*DELIVERY)).alias("applied"))
    newer = F.col("applied").isNull() | (F.struct(*DELIVERY) > F.col("applied"))
    return latest.join(applied, "path", "left").where(newer).select(*keys)


def quarantined_rows(deliveries: DataFrame, carry: bool = False) -> DataFrame:
    """Every article record of the deliveries in either archive layout, parsed once:
    ``ingest.ingest_quarantined`` rows (articles and records to quarantine)."""
    path = F.col("path")
    proceedings = deliveries.where(in_nested_layout(path, PROCEEDINGS_ROOT)).select("path", "content")
    periodicals = deliveries.where(in_flat_layout(path, PERIODICALS_ROOT)).select("path", "content")
    return ing.ingest_quarantined(repair(spread_files(proceedings)), ing.PROCEEDINGS, carry).unionByName(
        ing.ingest_quarantined(repair(spread_files(periodicals)), ing.PERIODICALS, carry)
    )


def apply_deliveries(
    deliveries: DataFrame,
    tables: list[tuple[MaintainedTable, Callable[[DataFrame], DataFrame]]],
    ledger_table: MaintainedTable,
    quarantine: MaintainedTable | None = None,
) -> int:
    """Apply a batch of deliveries to one or more tables kept by file.

    ``tables`` pairs each table with a function from the batch's typed articles to its
    new rows (which must carry ``source_file``). ``quarantine``, if given, is kept by
    file too, with the batch's malformed records (key, error, markup). ``ledger_table`` is the
    one of ``tables`` whose deliveries tell what has been applied. It is written last, so after a
    failure the whole batch is applied again. The batch is parsed once and stored, and every
    table is derived from that. Returns the number of deliveries applied.
    """
    pending = materialise(pending_deliveries(deliveries, ledger_table))
    applied = pending.count()
    if applied == 0:
        return 0
    parsed = materialise(quarantined_rows(join_keys(deliveries, pending.select("delivery_id"), "delivery_id", "left_semi")))
    articles = ing.accepted(parsed)
    if quarantine is not None:
        _add_batch(quarantine, ing.quarantined_records(parsed), pending)
    for table, derive in sorted(tables, key=lambda pair: pair[0] == ledger_table):
        _add_batch(table, derive(articles), pending)
    return applied


def _add_batch(table: MaintainedTable, rows: DataFrame, deliveries: DataFrame) -> None:
    """Write ``rows``, all rows of the delivered files, together with the deliveries."""
    delivered = deliveries.select(F.col("path").alias("source_file"), *DELIVERY, F.lit(DELIVERIES).alias(PART))
    write_snapshot(rows.withColumn(PART, F.lit(ROWS)).unionByName(delivered, allowMissingColumns=True), table.path, (PART,))
