"""Delivered archive files: the delivery table, folder scans, layouts and repair.

Archives arrive either as a delivery table (one row per delivered file, with path,
timestamps and bytes) or as a folder of files. Both give a DataFrame of
``(path, content)`` rows that the ingest reads. A path delivered several times counts
once, with its latest delivery.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litsearch.functions.xml import repaired_text

PROCEEDINGS_ROOT = "/landing/proceedings"
PERIODICALS_ROOT = "/landing/periodicals"
_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(?://[^/]*)?"


DELIVERY_TIMES = ("modified_at", "received_at")


def normalise_deliveries(deliveries: DataFrame) -> DataFrame:
    """Give the delivery times the session's timestamp type.

    Delivery tables may store wall-clock UTC times without a zone (``timestamp_ntz``);
    jobs compare, order and report them as ``timestamp``.
    """
    present = [c for c in DELIVERY_TIMES if c in deliveries.columns]
    return deliveries.withColumns({c: F.col(c).cast("timestamp") for c in present}) if present else deliveries


def read_volume_files(spark: SparkSession, path: str) -> DataFrame:
    """The delivery table: delivery_id, path, modified_at, received_at, length, content."""
    return normalise_deliveries(spark.read.parquet(path))


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep, per path, the delivery with the greatest received_at, then delivery_id.

    Only the narrow key columns are grouped: a path delivered more than once yields
    its superseded delivery ids, and those are removed from the deliveries with an
    anti-join on delivery_id. Redeliveries are few, so the superseded ids are
    broadcast when within the byte bound (``operators.joins``) and file bytes never
    move; beyond it both sides are shuffled.
    """
    from litsearch.operators.joins import join_keys

    keys = deliveries.select("path", "delivery_id", "received_at")
    latest = keys.groupBy("path").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.struct("received_at", "delivery_id"))["delivery_id"].alias("__latest"),
    ).where(F.col("__n") > 1)
    superseded = (
        keys.join(latest, "path")
        .where(F.col("delivery_id") != F.col("__latest"))
        .select("delivery_id")
    )
    return join_keys(deliveries, superseded, "delivery_id", "left_anti")


def _root(root: str) -> str:
    return root.rstrip("/")


def _quote(text: str) -> str:
    """Escape regex metacharacters of a literal folder name."""
    return "".join("\\" + c if c in r".^$*+?()[]{}|\-/" else c for c in text)


def in_flat_layout(path: Column, root: str) -> Column:
    """Entries directly inside ``root`` whose name starts with neither '.' nor '_'."""
    return path.rlike("^" + _quote(_root(root)) + r"/[^/._][^/]*$")


def in_nested_layout(path: Column, root: str) -> Column:
    """Paths ``root/N/N.xml`` with the same N twice and no slash in N."""
    return path.rlike("^" + _quote(_root(root)) + r"/([^/]+)/\1\.xml$")


def flat_archive(deliveries: DataFrame, root: str = PERIODICALS_ROOT) -> DataFrame:
    """Latest delivery of every entry directly in ``root``: (path, content bytes)."""
    files = deliveries.where(in_flat_layout(F.col("path"), root))
    return latest_deliveries(files).select("path", "content")


def nested_archive(deliveries: DataFrame, root: str = PROCEEDINGS_ROOT) -> DataFrame:
    """Latest delivery of every ``root/N/N.xml`` file: (path, content bytes)."""
    files = deliveries.where(in_nested_layout(F.col("path"), root))
    return latest_deliveries(files).select("path", "content")


def limit_files(files: DataFrame, max_files: int = 0) -> DataFrame:
    """Only the first ``max_files`` files by path (code-point order); 0 keeps all.

    The paths are chosen on the path column alone (a top-N of narrow rows); the chosen
    rows are then kept by a semi-join, so no file bytes are sorted; the paths are
    broadcast while they are within the byte bound.
    """
    from litsearch.operators.joins import join_keys

    if max_files <= 0:
        return files
    first = files.select("path").orderBy("path").limit(max_files)
    return join_keys(files, first, "path", "left_semi")


def read_archive(spark: SparkSession, root: str, nested: bool = False, max_files: int = 0) -> DataFrame:
    """Read an archive folder as (path, content bytes) rows, one per file.

    Flat layout: every entry directly in ``root``, whatever its extension. Nested layout:
    only ``root/N/N.xml``. Spark skips names starting with '.' or '_'.
    """
    base = _root(root)
    pattern = f"{base}/*/*.xml" if nested else f"{base}/*"
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    # Match the layout on the path without scheme and authority ('file:', 'hdfs://nn').
    bare = F.regexp_replace(F.col("path"), _SCHEME, "")
    bare_root = re.sub(_SCHEME, "", base)
    layout = in_nested_layout(bare, bare_root) if nested else in_flat_layout(bare, bare_root)
    return limit_files(files.where(layout), max_files)


def repair(files: DataFrame) -> DataFrame:
    """Replace the bytes in ``content`` by repaired XML text (see ``repaired_text``)."""
    return files.withColumn("content", repaired_text(F.col("content")))


def repair_counts(files: DataFrame) -> DataFrame:
    """One row: how many files there are and how many the repair changed."""
    raw = F.col("content").cast("string")
    changed = F.coalesce(repaired_text(F.col("content")) != raw, F.lit(False))
    return files.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(changed, 1).otherwise(0)).cast("bigint").alias("repaired_files"),
    )
