"""One corpus from several article tables: each article once, from the best source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsearch.functions.text import strip
from litsearch.operators.joins import join_keys, materialise
from litsearch.schema import FLAT_COLUMNS

PLACE = ["origin", "file", "row"]


def one_row_per_article(candidates: DataFrame, preferred: str) -> DataFrame:
    """The flat columns, origin and copies of the best candidate for each article id.

    ``candidates`` holds the flat columns, origin, and file and row, which tell rows of one origin
    apart. Rows from ``preferred`` win over others, then the greatest file and row. Ids compare as
    exact text; one that is null, blank or 'N/A' identifies nothing, so its row stays on its own.
    copies is how many candidates a row stands for.

    Only ids and places are compared. Of ids held by one row nothing is sent on, and the places of
    the others are joined to the table; while they are small, no text is shuffled.
    """
    named = F.coalesce((strip(F.col("article_ids")) != "") & (F.col("article_ids") != "N/A"), F.lit(False))
    narrow = candidates.where(named).select(
        "article_ids", F.struct((F.col("origin") == preferred).alias("preferred"), "file", "row", "origin").alias("place"))
    best = narrow.groupBy("article_ids").agg(F.max("place").alias("best"), F.count("*").alias("n")).where("n > 1")
    shared = narrow.join(best, "article_ids").select(
        *[F.col("place")[c].alias(c) for c in PLACE], F.when(F.col("place") == F.col("best"), F.col("n")).otherwise(0).alias("copies"))
    joined = join_keys(candidates, materialise(shared), PLACE, "left").withColumn("copies", F.coalesce("copies", F.lit(1).cast("long")))
    return joined.where("copies > 0").select(*FLAT_COLUMNS, "origin", "copies")
