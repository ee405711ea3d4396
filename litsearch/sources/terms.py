"""Term lists: comma-separated keywords, conference acronyms or journal names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsearch.functions.text import strip

class MissingTermList(LookupError):
    """A named term list does not exist."""


def read_terms(term_files: DataFrame) -> DataFrame:
    """Split every list at each comma: (path, term_pos, term).

    Each piece is stripped of leading and trailing white space as Python's
    ``str.strip`` does; inner spaces and newlines, case, duplicates and empty pieces
    are kept, so ``'a,  b c,'`` gives ``'a'``, ``'b c'``, ``''`` and an empty file one
    empty term. A byte-order mark is not white space and stays.
    """
    pieces = F.posexplode(F.split(F.col("content"), ",", -1)).alias("term_pos", "piece")
    return term_files.select("path", pieces).select(
        "path", F.col("term_pos").cast("int").alias("term_pos"), strip(F.col("piece")).alias("term")
    )


def term_list(term_files: DataFrame, path: str) -> list[str]:
    """The terms of list ``path`` in list order, for use as literals in a search plan.

    Raises ``MissingTermList`` when no list has that path.
    """
    rows = (
        read_terms(term_files.where(F.col("path") == path))
        .orderBy("term_pos")
        .select("term")
        .collect()
    )
    if not rows:
        raise MissingTermList(path)
    return [r.term for r in rows]
