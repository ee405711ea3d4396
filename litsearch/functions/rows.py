"""Row selection that keeps expensive computed columns computed once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` is true, keeping all columns.

    Equivalent to ``df.where(cond)``, but written as an explode of a zero- or
    one-element array. Catalyst pushes a filter below the projections that computed
    its inputs and then evaluates them twice; a generator stays where it is, so
    parsed XML and hit matrices are computed once per row.
    """
    marker = F.explode(F.when(cond, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.select("*", marker.alias("__keep_row")).drop("__keep_row")
