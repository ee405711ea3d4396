"""Search: keyword, year and venue criteria combined, with relevance annotations.

``search`` judges every row on its own. ``select_by_ids`` and ``annotate_by_id``
reproduce the older tool's id-based selection, where every copy of a matched article id
is returned and carries the annotations of the last matching copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsearch.functions.text import leading_int
from litsearch.operators.joins import join_keys, materialise
from litsearch.operators.keywords import TermHits, flat_empty_fields, flat_fields
from litsearch.operators.venues import conference_match, journal_match, year_in_range
from litsearch.schema import ANNOTATION_COLUMNS, PROVENANCE


class ConflictingVenueLists(ValueError):
    """A search names both a conference list and a journal list."""


def null_annotations() -> list[Column]:
    return [
        F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("array<string>").alias("included_keywords"),
        F.lit(None).cast(PROVENANCE).alias("fields_with_key"),
        F.lit(None).cast("array<string>").alias("empty_fields"),
    ]


def venue_year_condition(
    years: tuple[int | None, int | None] | None = None,
    conferences: Sequence[str] | None = None,
    journals: Sequence[str] | None = None,
    year_text_col: str = "publication_year",
    acronym_col: str = "publication_acronym",
    venue_col: str = "publication_venue",
) -> Column:
    """The year and venue criteria that are set, ANDed; TRUE when none is set."""
    if conferences is not None and journals is not None:
        raise ConflictingVenueLists("give a conference list or a journal list, not both")
    cond = F.lit(True)
    if years is not None:
        cond = cond & year_in_range(leading_int(F.col(year_text_col)), *years)
    if conferences is not None:
        cond = cond & conference_match(F.col(acronym_col), conferences)
    if journals is not None:
        cond = cond & journal_match(F.col(venue_col), journals)
    return cond


def search(
    df: DataFrame,
    keywords: Sequence[str] | None = None,
    years: tuple[int | None, int | None] | None = None,
    conferences: Sequence[str] | None = None,
    journals: Sequence[str] | None = None,
    fields: Mapping[str, Column] | None = None,
    empty: Column | None = None,
) -> DataFrame:
    """Rows meeting every set criterion, plus the four annotations.

    Year and venue tests run first because they are cheap; the keyword test runs only
    on their survivors. Without a keyword list the annotations are NULL; with no
    criterion at all every row is returned.
    """
    cond = venue_year_condition(years, conferences, journals)
    base = df.where(cond) if (years is not None or conferences is not None or journals is not None) else df
    if keywords is None:
        return base.select(*df.columns, *null_annotations())
    hits = TermHits(base, keywords, fields if fields is not None else flat_fields(base))
    return hits.matches().select(
        *df.columns,
        hits.score().alias("score"),
        hits.matched_terms().alias("included_keywords"),
        hits.provenance().alias("fields_with_key"),
        (empty if empty is not None else flat_empty_fields()).alias("empty_fields"),
    )


def matched_ids(df: DataFrame, terms: Sequence[str], id_col: str = "article_ids") -> DataFrame:
    """Distinct ids of the rows any term hits (partial aggregation before the shuffle)."""
    hits = TermHits(df.select(id_col, *[c for c in ("title", "full_text", "abstracts", "keywords")]), terms,
                    flat_fields(df))
    return hits.matches().select(id_col).distinct()


def select_by_ids(df: DataFrame, terms: Sequence[str], id_col: str = "article_ids") -> DataFrame:
    """Every row whose id equals the id of some matching row, each row once.

    The matched ids are computed once and written to the checkpoint folder; when
    within the broadcast bound they filter the table in place, else both sides are
    shuffled on the id.
    """
    return join_keys(df, materialise(matched_ids(df, terms, id_col)), id_col, "left_semi")


def last_match_annotations(df: DataFrame, terms: Sequence[str], order_col: str, id_col: str = "article_ids") -> DataFrame:
    """Per matched id, the annotations of its last matching row by ``order_col``.

    ``max_by`` aggregates partially in each task, so an id held by many rows is
    reduced before the shuffle; only ids and small annotations move.
    """
    columns = [id_col, order_col, "title", "full_text", "abstracts", "keywords"]
    narrow = df.select(*columns)
    hits = TermHits(narrow, terms, flat_fields(narrow))
    annotated = hits.matches().select(
        id_col,
        order_col,
        F.struct(
            hits.score().alias("score"),
            hits.matched_terms().alias("included_keywords"),
            hits.provenance().alias("fields_with_key"),
            flat_empty_fields().alias("empty_fields"),
        ).alias("annotation"),
    )
    return annotated.groupBy(id_col).agg(F.max_by("annotation", order_col).alias("annotation"))


def annotate_by_id(df: DataFrame, terms: Sequence[str], order_col: str, id_col: str = "article_ids",
                   keep_order: bool = False) -> DataFrame:
    """Rows of ``select_by_ids``, each with the annotations of the last matching row
    bearing its id (by ``order_col``), including rows that do not match themselves.

    The per-id annotations are computed once (checkpointed). While their bytes are within
    the broadcast bound they are sent to the table, so no article text moves; beyond it both
    sides are shuffled on the id, and adaptive execution splits ids held by very many rows.
    """
    last = materialise(last_match_annotations(df, terms, order_col, id_col))
    out_cols = [c for c in df.columns if keep_order or c != order_col]
    return join_keys(df, last, id_col, "inner").select(
        *out_cols, *[F.col("annotation")[c].alias(c) for c in ANNOTATION_COLUMNS]
    )


def text_annotations() -> list[Column]:
    """The four annotations as the older tool printed them.

    score: an integer ('2') when only title or abstract were hit, else one decimal
    ('2.0', '1.5'); included_keywords: each term followed by ', '; fields_with_key:
    each 'term: field, '; empty_fields: 'abstract, ', 'full text, ', 'keywords' as
    flagged, or 'N/A' when none.
    """
    decimal = F.exists(F.col("fields_with_key"), lambda p: p["field"].isin("full_text", "keywords"))
    score = F.when(decimal, F.col("score").cast("string")).otherwise(F.col("score").cast("bigint").cast("string"))
    included = F.array_join(F.transform("included_keywords", lambda t: F.concat(t, F.lit(", "))), "")
    fields = F.array_join(
        F.transform("fields_with_key", lambda p: F.concat(p["term"], F.lit(": "), p["field"], F.lit(", "))), ""
    )
    flags = F.array_join(
        F.transform("empty_fields", lambda f: F.when(f == "keywords", f).otherwise(F.concat(f, F.lit(", ")))), ""
    )
    empty = F.when(flags == "", F.lit("N/A")).otherwise(flags)
    return [
        F.when(F.col("score").isNotNull(), score).alias("score"),
        F.when(F.col("score").isNotNull(), included).alias("included_keywords"),
        F.when(F.col("score").isNotNull(), fields).alias("fields_with_key"),
        F.when(F.col("score").isNotNull(), empty).alias("empty_fields"),
    ]
