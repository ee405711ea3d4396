"""Figures per author, and per pair of authors, of an article table.

Author ids are compared exactly; authors without an id or with a blank one are left out. Records with
the same article_id are one article, and a record without one is an article of its own. Unknown venues
and years (NULL or 0) are not counted. Only ids, venues and years are shuffled, and distinct values are
reduced in each task first, so a very prolific author is no burden to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsearch.functions.text import strip


def _author_ids() -> Column:
    """The distinct ids of a record's authors."""
    return F.array_distinct(F.filter(F.transform("authors", lambda a: a["person_id"]), lambda i: strip(i) != ""))


def _article() -> Column:
    """What tells a record's article apart: its id, or its place in the archive if it has none."""
    named = strip(F.col("article_id")) != ""
    return F.struct(
        F.when(named, F.col("article_id")).alias("id"),
        F.when(~F.coalesce(named, F.lit(False)), F.struct("source_file", "article_pos")).alias("place"))


def _known_year() -> Column:
    return F.when(F.col("year") != 0, F.col("year"))


def publication_counts(articles: DataFrame) -> DataFrame:
    """One row per author id of the typed ``articles``: author_id, articles, venues, years,
    first_year and last_year."""
    listed = articles.select(
        F.explode(_author_ids()).alias("author_id"), _article().alias("article"), "venue", _known_year().alias("year"))
    return listed.groupBy("author_id").agg(
        F.count_distinct("article").alias("articles"), F.count_distinct("venue").alias("venues"),
        F.count_distinct("year").alias("years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def coauthor_pairs(articles: DataFrame) -> DataFrame:
    """One row per pair of authors that a record lists together: author_a, author_b (the smaller id
    first), articles, first_year and last_year.

    Pairs are formed within each record, from its own author list; records never meet each other
    before the counts do.
    """
    ids = articles.select(F.sort_array(_author_ids()).alias("ids"), _article().alias("article"), _known_year().alias("year"))
    first = ids.select("*", F.posexplode("ids").alias("at", "author_a"))
    after = F.slice("ids", F.col("at") + 2, F.size("ids"))
    pairs = first.select("author_a", F.explode(after).alias("author_b"), "article", "year")
    return pairs.groupBy("author_a", "author_b").agg(
        F.count_distinct("article").alias("articles"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
