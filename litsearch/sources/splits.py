"""Spread an input over more tasks than its scan gives.

A Parquet scan cannot split below a row group, so a table written as one file with a
few row groups is read by a few tasks however many cores there are, while XML parsing and
keyword matching cost far more CPU per byte than reading. Set ``litsearch.spread.partitions``
to deal such inputs out by a hash of their key columns (deterministic, so a retried task reads
the same rows). It costs a shuffle of the input. The setting acts alike on inputs of every size.
Unset, tables that are only searched stay as the scan splits them. Archive files, whose parsing takes
far longer than a shuffle of their bytes, are dealt out all the same, and adaptive execution merges
small parts as long as every core has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PARTITIONS_CONF = "litsearch.spread.partitions"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` as ``litsearch.spread.partitions`` says; unchanged if unset."""
    partitions = df.sparkSession.conf.get(PARTITIONS_CONF, None)
    return df.repartition(int(partitions), *keys) if partitions else df


def spread_files(files: DataFrame) -> DataFrame:
    """Archive ``files`` hash-partitioned by path, whether or not ``litsearch.spread.partitions`` is set."""
    partitions = files.sparkSession.conf.get(PARTITIONS_CONF, None)
    return files.repartition(int(partitions), "path") if partitions else files.repartition("path")
