"""Joins of a large table with a key set: broadcast the keys only behind a size check.

A key set such as matched article ids or superseded delivery ids grows with the data.
When it is small, broadcasting it lets every task filter its own rows and the large
table (article text, file bytes) never moves. Beyond the bound the keys are joined the
ordinary way: both sides are shuffled on the key, and adaptive execution splits skewed
keys. The bound is in bytes and is checked by summing the sizes of the keys' values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litsearch.config import run_dir

MAX_BROADCAST_BYTES_CONF = "litsearch.broadcast.maxBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def max_broadcast_bytes(df: DataFrame) -> int:
    text = df.sparkSession.conf.get(MAX_BROADCAST_BYTES_CONF, None)
    return int(text) if text else DEFAULT_MAX_BROADCAST_BYTES


def materialise(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read from there, so that several
    readers do not compute it again, and each reads only the columns it needs."""
    path = run_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes: 8 a column, and the length of what varies."""
    total = F.lit(8 * len(df.columns)).cast("bigint")
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            total = total + F.coalesce(F.octet_length(col), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            total = total + F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0))
    return total


def within_bound(keys: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether the values of ``keys`` take at most ``max_bytes``."""
    bound = max_bytes if max_bytes is not None else max_broadcast_bytes(keys)
    return (keys.select(F.sum(row_bytes(keys))).first()[0] or 0) <= bound


def join_keys(big: DataFrame, keys: DataFrame, on: str | list[str], how: str,
              max_bytes: int | None = None) -> DataFrame:
    """``big.join(keys, on, how)``, broadcasting ``keys`` when within the byte bound."""
    side = F.broadcast(keys) if within_bound(keys, max_bytes) else keys
    return big.join(side, on, how)
