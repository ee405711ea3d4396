"""Structured Streaming over the delivery table.

The delivery folder is read as a file stream; each micro-batch is applied to the
maintained article table by file (``operators.upsert``) inside ``foreachBatch``. The
stream's checkpoint records which input files each batch covered, and the upsert
ledger makes re-applying a batch after a restart a no-op, so stopping and restarting
at any point loses and doubles nothing.

A standing search keeps a second table, the matches, by file in the same batch: the
batch's files' old matches are dropped and their new matches written, so matches of
replaced files are retracted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from litsearch.operators.upsert import MaintainedTable, apply_deliveries
from litsearch.sources.deliveries import normalise_deliveries


def _stream_location(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a single file is its folder, filtered by name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return path.getParent().toString(), path.getName()
    return source, None


def delivery_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The delivery table at ``source`` (a landing folder of Parquet files, or one file)
    read as a stream; new files in the folder become new micro-batches."""
    folder, name = _stream_location(spark, source)
    # The schema comes from the Parquet footers of what is there now.
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return normalise_deliveries(reader.parquet(folder))


def start_ingest(
    spark: SparkSession,
    source: str,
    articles: MaintainedTable,
    checkpoint: str,
    matches: tuple[MaintainedTable, Callable[[DataFrame], DataFrame]] | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    quarantine: MaintainedTable | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the input is done.

    ``matches`` optionally pairs a matches table with the function deriving its rows
    from a batch's typed articles; ``quarantine`` optionally keeps the malformed
    records of the deliveries, by file like the articles.
    """
    targets: list[tuple[MaintainedTable, Callable[[DataFrame], DataFrame]]] = [(articles, lambda a: a)]
    if matches is not None:
        targets.append(matches)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_deliveries(batch, targets, articles, quarantine)

    writer = delivery_stream(spark, source, files_per_batch).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
