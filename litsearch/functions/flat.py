"""Flat text rendering of typed article columns, as the older flat table stores them.

The older table kept every value as text: 'N/A' for a missing value, keywords joined
with '; ', and three author strings built by walking the authors in order, where some
authors reset the text built so far. The walks are ``aggregate`` folds over the
authors array, so they run on the JVM inside the row's projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litsearch.functions.text import strip
from litsearch.schema import AUTHOR, FLAT_COLUMNS

NA = "N/A"


def or_na(col: Column) -> Column:
    """The value, or 'N/A' when NULL."""
    return F.coalesce(col, F.lit(NA))


def keywords_text(keywords: Column) -> Column:
    """Keywords joined with '; ' (empty ones kept); 'N/A' when that gives ''."""
    joined = F.array_join(F.coalesce(keywords, F.array().cast("array<string>")), "; ")
    return F.when(joined == "", F.lit(NA)).otherwise(joined)


def _authors(authors: Column) -> Column:
    return F.coalesce(authors, F.array().cast(T.ArrayType(AUTHOR)))


def author_names(authors: Column) -> Column:
    """Names joined with '; ': an author with a first or last name that is not blank
    adds '; ' (unless first such) and 'first last'; any other author adds 'N/A'.

    ``[Ann Lee, blank, Cy Roe]`` gives ``'Ann LeeN/A; Cy Roe'``.
    """
    start = F.struct(F.lit("").alias("text"), F.lit(False).alias("named"))

    def step(acc: Column, au: Column) -> Column:
        first = F.coalesce(au["first_name"], F.lit(""))
        last = F.coalesce(au["last_name"], F.lit(""))
        named = (strip(first) != "") | (strip(last) != "")
        sep = F.when(acc["named"], F.lit("; ")).otherwise(F.lit(""))
        return F.when(
            named, F.struct(F.concat(acc["text"], sep, first, F.lit(" "), last).alias("text"), F.lit(True).alias("named"))
        ).otherwise(F.struct(F.concat(acc["text"], F.lit(NA)).alias("text"), acc["named"].alias("named")))

    return F.aggregate(_authors(authors), start, step, lambda acc: acc["text"])


def _resetting_walk(authors: Column, keep) -> Column:
    """Walk from '': an author for which ``keep`` gives text appends it and '; ';
    any other author replaces everything so far with 'N/A'."""
    def step(acc: Column, au: Column) -> Column:
        value = keep(au)
        return F.when(value.isNotNull(), F.concat(acc, value, F.lit("; "))).otherwise(F.lit(NA))

    return F.aggregate(_authors(authors), F.lit(""), step)


def author_ids(authors: Column) -> Column:
    """Ids each followed by '; '; an author without an id resets the text to 'N/A'.

    ``[P1, absent, P3]`` gives ``'N/AP3; '``.
    """
    return _resetting_walk(authors, lambda au: au["person_id"])


def author_affiliations(authors: Column) -> Column:
    """Affiliations longer than 2 characters each followed by '; '; an author with a
    missing or shorter affiliation resets the text to 'N/A'."""
    return _resetting_walk(authors, lambda au: F.when(F.length(au["affiliation"]) > 2, au["affiliation"]))


def to_flat(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed article table rendered as the nineteen-column flat text table, plus
    the ``keep`` columns unchanged."""
    c = F.col
    return typed.select(
        or_na(c("article_id")).alias("article_ids"),
        or_na(c("title")).alias("title"),
        or_na(c("doi")).alias("dois"),
        or_na(c("url")).alias("urls"),
        or_na(c("year_text")).alias("publication_year"),
        or_na(c("acronym")).alias("publication_acronym"),
        or_na(c("venue")).alias("publication_venue"),
        or_na(c("article_type")).alias("article_type"),
        keywords_text(c("keywords")).alias("keywords"),
        or_na(c("abstract")).alias("abstracts"),
        author_names(c("authors")).alias("authors"),
        author_affiliations(c("authors")).alias("author_instituions"),
        author_ids(c("authors")).alias("author_ids"),
        or_na(c("page_count")).alias("page_nums"),
        or_na(c("page_start")).alias("page_starts"),
        or_na(c("page_end")).alias("page_ends"),
        or_na(c("full_text")).alias("full_text"),
        or_na(c("publisher")).alias("publishers"),
        or_na(c("sponsor")).alias("sponsors"),
        *keep,
    ).select(*FLAT_COLUMNS, *keep)
