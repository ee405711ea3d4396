"""Search jobs over the flat legacy article table.

Every job reads ``legacy_articles`` and, where it needs a list, ``term_files``; lists
are named by their path inside ``term_files``. Each input row is judged on its own,
so repeated rows and repeated ids stay in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsearch.functions.text import leading_int
from litsearch.operators import contexts, suggestions
from litsearch.operators import keywords as kw
from litsearch.operators import search as srch
from litsearch.operators import venues
from litsearch.plans.sql_parts import (
    ARTS_CTE, EMPTY_FIELDS, FLAT, FLAT_A, TERMS_CTE, YEAR, annotations_cte, conference_cond, hits_cte, journal_cond,
)
from litsearch.plans.tables import legacy, term_files
from litsearch.schema import ANNOTATION_COLUMNS, FLAT_COLUMNS
from litsearch.sources.terms import read_terms as split_terms
from litsearch.sources.terms import term_list

TOPICS = "/lists/topics/list_01.txt"
CONFERENCES = "/lists/venues/conferences_main.txt"
JOURNALS = "/lists/venues/journals.txt"
YEARS = (2008, 2016)


def _terms(spark: SparkSession, data_dir: str, path: str) -> list[str]:
    return term_list(term_files(spark, data_dir), path)


# ---------------------------------------------------------------- term lists

def read_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term list split into ordered, stripped terms: (path, term_pos, term)."""
    return split_terms(term_files(spark, data_dir))


READ_TERMS_SQL = f"WITH {TERMS_CTE} SELECT path, term_pos::INTEGER AS term_pos, term FROM terms"


# ---------------------------------------------------------------- keyword matching

def keyword_filter(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """Rows in which any listed term occurs in title, full text, abstract or keywords."""
    return kw.keyword_filter(legacy(spark, data_dir), _terms(spark, data_dir, terms))


KEYWORD_FILTER_SQL = f"""WITH {TERMS_CTE}, {ARTS_CTE}, {hits_cte(TOPICS)}
SELECT {FLAT_A} FROM arts a
WHERE a.rid IN (SELECT rid FROM hits WHERE h_title OR h_full_text OR h_abstract OR h_keywords)"""


def _annotated(spark: SparkSession, data_dir: str, terms: str) -> DataFrame:
    df = legacy(spark, data_dir)
    return kw.annotate(df.select("article_ids", "title", "full_text", "abstracts", "keywords"),
                       _terms(spark, data_dir, terms))


def relevance_score(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """Score of each matching row: title 2, full text 1.5, abstract 1, keywords 0.5."""
    return _annotated(spark, data_dir, terms).select("article_ids", "score")


def matched_terms(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """Terms hitting any field of each matching row, in list order and spelling."""
    return _annotated(spark, data_dir, terms).select("article_ids", "included_keywords")


def match_provenance(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """One (term, field) entry per hit of each matching row."""
    return _annotated(spark, data_dir, terms).select("article_ids", "fields_with_key")


_ANN_SQL = f"WITH {TERMS_CTE}, {ARTS_CTE}, {hits_cte(TOPICS)}, {annotations_cte()}"
RELEVANCE_SCORE_SQL = f"{_ANN_SQL} SELECT a.article_ids, n.score FROM arts a JOIN ann n ON a.rid = n.rid"
MATCHED_TERMS_SQL = f"{_ANN_SQL} SELECT a.article_ids, n.included_keywords FROM arts a JOIN ann n ON a.rid = n.rid"
MATCH_PROVENANCE_SQL = f"{_ANN_SQL} SELECT a.article_ids, n.fields_with_key FROM arts a JOIN ann n ON a.rid = n.rid"


def empty_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row: which of abstract, full text and keywords are missing or nearly empty."""
    return legacy(spark, data_dir).select("article_ids", kw.flat_empty_fields().alias("empty_fields"))


EMPTY_FIELD_AUDIT_SQL = f"SELECT a.article_ids, {EMPTY_FIELDS} AS empty_fields FROM legacy_articles a"


def term_hits(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """Every (row, term, field) hit: article_ids, term_pos, term, field."""
    df = legacy(spark, data_dir).select("article_ids", "title", "full_text", "abstracts", "keywords")
    return kw.term_hits(df, _terms(spark, data_dir, terms))


TERM_HITS_SQL = f"""WITH {TERMS_CTE}, {ARTS_CTE}, {hits_cte(TOPICS)}
SELECT a.article_ids, h.term_pos::INTEGER AS term_pos, h.term, f.field
FROM hits h JOIN arts a ON a.rid = h.rid
CROSS JOIN (VALUES ('title'), ('full_text'), ('abstract'), ('keywords')) f(field)
WHERE (f.field = 'title' AND h_title) OR (f.field = 'full_text' AND h_full_text)
   OR (f.field = 'abstract' AND h_abstract) OR (f.field = 'keywords' AND h_keywords)"""


def match_contexts(spark: SparkSession, data_dir: str, terms: str = TOPICS, width: int = 60) -> DataFrame:
    """Every keyword hit within its surrounding text, so that a reviewer can tell real hits from
    chance substrings."""
    df = legacy(spark, data_dir).select("article_ids", "title", "full_text", "abstracts", "keywords")
    return contexts.match_contexts(df, _terms(spark, data_dir, terms), width)


def term_hit_summary(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """Per list entry: how many rows it hits overall and in each field."""
    df = legacy(spark, data_dir).select("title", "full_text", "abstracts", "keywords")
    return kw.term_hit_summary(df, _terms(spark, data_dir, terms))


TERM_HIT_SUMMARY_SQL = f"""WITH {TERMS_CTE}, {ARTS_CTE}, {hits_cte(TOPICS)}
SELECT term_pos::INTEGER AS term_pos, term,
  count(*) FILTER (WHERE h_title OR h_full_text OR h_abstract OR h_keywords) AS rows_hit,
  count(*) FILTER (WHERE h_title) AS title_rows, count(*) FILTER (WHERE h_full_text) AS full_text_rows,
  count(*) FILTER (WHERE h_abstract) AS abstract_rows, count(*) FILTER (WHERE h_keywords) AS keywords_rows
FROM hits GROUP BY term_pos, term"""


def term_cooccurrence(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """How often two terms of a list hit the same row, which shows topics to merge or to split."""
    df = legacy(spark, data_dir).select("title", "full_text", "abstracts", "keywords")
    return kw.term_pairs(df, _terms(spark, data_dir, terms))


TERM_COOCCURRENCE_SQL = f"""WITH {TERMS_CTE}, {ARTS_CTE}, {hits_cte(TOPICS)},
m AS (SELECT rid, term_pos, term FROM hits WHERE h_title OR h_full_text OR h_abstract OR h_keywords),
n AS (SELECT term_pos, count(*) AS rows_hit FROM m GROUP BY term_pos)
SELECT a.term_pos::INTEGER AS term_pos_a, b.term_pos::INTEGER AS term_pos_b, a.term AS term_a, b.term AS term_b,
  count(*) AS rows_both, any_value(na.rows_hit) AS rows_a, any_value(nb.rows_hit) AS rows_b
FROM m a JOIN m b ON a.rid = b.rid AND a.term_pos < b.term_pos
JOIN n na ON na.term_pos = a.term_pos JOIN n nb ON nb.term_pos = b.term_pos
GROUP BY a.term_pos, b.term_pos, a.term, b.term"""


# ---------------------------------------------------------------- venue and year

def year_range(spark: SparkSession, data_dir: str, start: int = YEARS[0], end: int = YEARS[1]) -> DataFrame:
    """Rows whose publication year (leading integer, else 0) lies in [start, end]."""
    return venues.year_range(legacy(spark, data_dir), start, end)


YEAR_RANGE_SQL = f"SELECT {FLAT_A} FROM legacy_articles a WHERE {YEAR} BETWEEN {YEARS[0]} AND {YEARS[1]}"


def conference_filter(spark: SparkSession, data_dir: str, conferences: str = CONFERENCES) -> DataFrame:
    """Rows of listed conferences by acronym prefix with a suffix of at most four characters."""
    return venues.conference_filter(legacy(spark, data_dir), _terms(spark, data_dir, conferences))


CONFERENCE_FILTER_SQL = f"WITH {TERMS_CTE} SELECT {FLAT_A} FROM legacy_articles a WHERE {conference_cond(CONFERENCES)}"


def conference_coverage(spark: SparkSession, data_dir: str, conferences: str = CONFERENCES,
                        start: int = YEARS[0], end: int = YEARS[1]) -> DataFrame:
    """Articles stored for each listed conference and year, and how many lack a text, so that gaps
    are known before a search is trusted."""
    return suggestions.conference_coverage(legacy(spark, data_dir), _terms(spark, data_dir, conferences), (start, end))


CONFERENCE_COVERAGE_SQL = f"""WITH {TERMS_CTE},
names AS (SELECT DISTINCT term AS conference FROM terms WHERE path = '{CONFERENCES}' AND term <> ''),
grid AS (SELECT conference, y::INTEGER AS year FROM names, range({YEARS[0]}, {YEARS[1]} + 1) r(y)),
stored AS (
  SELECT n.conference, {YEAR} AS year, a.article_ids,
    bool_and(length(coalesce(a.abstracts, '')) < 5) AS no_abstract, bool_and(length(coalesce(a.full_text, '')) < 5) AS no_text
  FROM legacy_articles a JOIN names n ON starts_with(a.publication_acronym, n.conference)
    AND substring(a.publication_acronym, length(n.conference) + 1, 1) IN (' ', '''')
    AND length(a.publication_acronym) <= length(n.conference) + 4
  GROUP BY ALL)
SELECT conference, year, count(article_ids) AS articles, count(*) FILTER (WHERE no_abstract) AS without_abstract,
  count(*) FILTER (WHERE no_text) AS without_full_text
FROM grid LEFT JOIN stored USING (conference, year) GROUP BY ALL"""


def journal_filter(spark: SparkSession, data_dir: str, journals: str = JOURNALS) -> DataFrame:
    """Rows whose venue contains a listed journal name and is longer than it."""
    return venues.journal_filter(legacy(spark, data_dir), _terms(spark, data_dir, journals))


JOURNAL_FILTER_SQL = f"WITH {TERMS_CTE} SELECT {FLAT_A} FROM legacy_articles a WHERE {journal_cond(JOURNALS)}"


# ---------------------------------------------------------------- combined search

def search(
    spark: SparkSession,
    data_dir: str,
    keywords: str | None = TOPICS,
    years: tuple[int | None, int | None] | None = YEARS,
    conferences: str | None = CONFERENCES,
    journals: str | None = None,
) -> DataFrame:
    """Rows meeting every set criterion, with annotations when a keyword list is set."""
    if conferences is not None and journals is not None:
        raise srch.ConflictingVenueLists("give a conference list or a journal list, not both")
    return srch.search(
        legacy(spark, data_dir),
        keywords=_terms(spark, data_dir, keywords) if keywords else None,
        years=years,
        conferences=_terms(spark, data_dir, conferences) if conferences else None,
        journals=_terms(spark, data_dir, journals) if journals else None,
    )


SEARCH_SQL = f"""WITH {TERMS_CTE}, {ARTS_CTE}, {hits_cte(TOPICS)}, {annotations_cte()}
SELECT {FLAT_A}, n.score, n.included_keywords, n.fields_with_key, {EMPTY_FIELDS} AS empty_fields
FROM arts a JOIN ann n ON a.rid = n.rid
WHERE {YEAR} BETWEEN {YEARS[0]} AND {YEARS[1]} AND {conference_cond(CONFERENCES)}"""


FLAGSHIP_TOPICS = "/lists/topics/list_07.txt"


def flagship_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers at the main conferences from 2008 to 2016 that mention a listed topic.

    One row per qualifying row: article_ids, publication_acronym, year, score and
    included_keywords.
    """
    found = search(spark, data_dir, keywords=FLAGSHIP_TOPICS, years=YEARS, conferences=CONFERENCES)
    return found.select(
        "article_ids", "publication_acronym", leading_int(F.col("publication_year")).alias("year"),
        "score", "included_keywords",
    )


FLAGSHIP_SEARCH_SQL = f"""WITH {TERMS_CTE}, {ARTS_CTE}, {hits_cte(FLAGSHIP_TOPICS)}, {annotations_cte()}
SELECT a.article_ids, a.publication_acronym, {YEAR} AS year, n.score, n.included_keywords
FROM arts a JOIN ann n ON a.rid = n.rid
WHERE {YEAR} BETWEEN {YEARS[0]} AND {YEARS[1]} AND {conference_cond(CONFERENCES)}"""


def match_counts_by_venue_year(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """Keyword matches and their total score per (publication_venue, year)."""
    found = search(spark, data_dir, keywords=terms, years=None, conferences=None)
    return found.groupBy("publication_venue", leading_int(F.col("publication_year")).alias("year")).agg(
        F.count(F.lit(1)).alias("matches"), F.sum("score").alias("score_sum")
    )


MATCH_COUNTS_BY_VENUE_YEAR_SQL = f"""WITH {TERMS_CTE}, {ARTS_CTE}, {hits_cte(TOPICS)}, {annotations_cte()}
SELECT a.publication_venue, {YEAR} AS year, count(*) AS matches, sum(n.score)::DOUBLE AS score_sum
FROM arts a JOIN ann n ON a.rid = n.rid GROUP BY ALL"""


# ---------------------------------------------------------------- id-based selection

def select_by_ids(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """Every row whose article id is among the ids of keyword matches."""
    return srch.select_by_ids(legacy(spark, data_dir), _terms(spark, data_dir, terms))


SELECT_BY_IDS_SQL = f"""WITH {TERMS_CTE}, {ARTS_CTE}, {hits_cte(TOPICS)}
SELECT {FLAT_A} FROM arts a WHERE a.article_ids IN (
  SELECT b.article_ids FROM arts b JOIN hits h ON b.rid = h.rid
  WHERE h_title OR h_full_text OR h_abstract OR h_keywords)"""


def annotate_by_id(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """Rows selected by id, with the annotations of the last matching row of that id."""
    return srch.annotate_by_id(legacy(spark, data_dir, ordered=True), _terms(spark, data_dir, terms), "stored_order")


ANNOTATE_BY_ID_SQL = f"""WITH {TERMS_CTE}, {ARTS_CTE}, {hits_cte(TOPICS)}, {annotations_cte()},
last AS (
  SELECT a.article_ids, arg_max({{'score': n.score, 'included_keywords': n.included_keywords,
      'fields_with_key': n.fields_with_key, 'empty_fields': {EMPTY_FIELDS}}}, a.rid) AS v
  FROM arts a JOIN ann n ON a.rid = n.rid GROUP BY a.article_ids
)
SELECT {FLAT_A}, l.v.score AS score, l.v.included_keywords AS included_keywords,
  l.v.fields_with_key AS fields_with_key, l.v.empty_fields AS empty_fields
FROM arts a JOIN last l ON a.article_ids = l.article_ids"""


SCREENING_STAGES = ["all records", "keyword match", "in year range", "at listed venue"]


def search_screening_counts(
    spark: SparkSession,
    data_dir: str,
    keywords: str = TOPICS,
    years: tuple[int | None, int | None] = YEARS,
    conferences: str | None = CONFERENCES,
    journals: str | None = None,
) -> DataFrame:
    """How a literature search narrows the flat table, stage by stage.

    One row per stage, in order: all records; those a keyword hits; of those, the ones
    in the year range; of those, the ones at a listed venue. Each stage gives its row
    count and its count of distinct article ids, the figures a review reports for its
    screening. One scan: rows are reduced to one row per id with per-stage counts and
    flags (combined within each task first, so an id held by many rows costs little),
    then summed.
    """
    if conferences is not None and journals is not None:
        raise srch.ConflictingVenueLists("give a conference list or a journal list, not both")
    df = legacy(spark, data_dir)
    hits = kw.TermHits(df, _terms(spark, data_dir, keywords), kw.flat_fields(df))
    venue = srch.venue_year_condition(
        None,
        _terms(spark, data_dir, conferences) if conferences else None,
        _terms(spark, data_dir, journals) if journals else None,
    )
    matched = hits.any_hit()
    in_years = matched & srch.venue_year_condition(years)
    stages = [F.lit(True), matched, in_years, in_years & venue]
    per_id = hits.frame.groupBy("article_ids").agg(
        *[F.count(F.when(c, F.lit(1))).alias(f"rows{i}") for i, c in enumerate(stages)],
        *[F.max(F.when(c, F.lit(1)).otherwise(F.lit(0))).alias(f"ids{i}") for i, c in enumerate(stages)],
    )
    totals = per_id.agg(
        *[F.sum(f"rows{i}").cast("bigint").alias(f"rows{i}") for i in range(len(stages))],
        *[F.sum(f"ids{i}").cast("bigint").alias(f"ids{i}") for i in range(len(stages))],
    )
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("stage_pos"), F.lit(name).alias("stage"),
            F.coalesce(F.col(f"rows{i}"), F.lit(0).cast("bigint")).alias("rows"),
            F.coalesce(F.col(f"ids{i}"), F.lit(0).cast("bigint")).alias("distinct_ids"),
        )
        for i, name in enumerate(SCREENING_STAGES)
    ]
    return totals.select(F.inline(F.array(*rows)))


SEARCH_SCREENING_COUNTS_SQL = f"""WITH {TERMS_CTE}, {ARTS_CTE}, {hits_cte(TOPICS)},
m AS (SELECT rid FROM hits GROUP BY rid HAVING bool_or(h_title OR h_full_text OR h_abstract OR h_keywords)),
f AS (
  SELECT a.article_ids, a.rid IN (SELECT rid FROM m) AS s1,
    a.rid IN (SELECT rid FROM m) AND {YEAR} BETWEEN {YEARS[0]} AND {YEARS[1]} AS s2,
    a.rid IN (SELECT rid FROM m) AND {YEAR} BETWEEN {YEARS[0]} AND {YEARS[1]}
      AND coalesce({conference_cond(CONFERENCES)}, false) AS s3
  FROM arts a
)
SELECT 0::INTEGER AS stage_pos, 'all records' AS stage, count(*)::BIGINT AS rows,
  count(DISTINCT article_ids)::BIGINT AS distinct_ids FROM f
UNION ALL SELECT 1, 'keyword match', count(*) FILTER (WHERE s1), count(DISTINCT article_ids) FILTER (WHERE s1) FROM f
UNION ALL SELECT 2, 'in year range', count(*) FILTER (WHERE s2), count(DISTINCT article_ids) FILTER (WHERE s2) FROM f
UNION ALL SELECT 3, 'at listed venue', count(*) FILTER (WHERE s3), count(DISTINCT article_ids) FILTER (WHERE s3) FROM f"""


# ---------------------------------------------------------------- table checks

def duplicate_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by two or more rows, with how many rows and distinct row contents.

    Rows are first grouped by id and a SHA-256 digest of their other columns (NULL
    and '' kept apart), then by id; both aggregations reduce within each task before
    shuffling, and no article text is shuffled, only the 32-byte digest.
    """
    df = legacy(spark, data_dir)
    others = [c for c in FLAT_COLUMNS if c != "article_ids"]
    digest = F.sha2(F.to_json(F.struct(*others)), 256)
    per_content = df.groupBy("article_ids", digest.alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_content.groupBy("article_ids")
        .agg(F.sum("copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )


DUPLICATE_ARTICLE_IDS_SQL = f"""SELECT article_ids, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
FROM (SELECT {FLAT}, count(*) AS copies FROM legacy_articles GROUP BY ALL)
GROUP BY article_ids HAVING sum(copies) >= 2"""


def scan_articles(spark: SparkSession, data_dir: str, table_name: str = "legacy_articles",
                  columns: tuple[str, ...] = ("article_ids", "title", "full_text", "abstracts", "keywords")) -> DataFrame:
    """Open a stored article table after checking it exists and has ``columns``."""
    from litsearch.plans.tables import table_path
    from litsearch.sources.articles import scan_articles as scan

    return scan(spark, table_path(data_dir, table_name), columns)


SCAN_ARTICLES_SQL = "SELECT article_ids, title, full_text, abstracts, keywords FROM legacy_articles"


# ---------------------------------------------------------------- saved matches and reports

def annotated_matches(spark: SparkSession, data_dir: str, terms: str = TOPICS, keep_order: bool = False) -> DataFrame:
    """Rows of annotate_by_id with typed annotations (optionally with stored_order)."""
    return srch.annotate_by_id(legacy(spark, data_dir, ordered=True), _terms(spark, data_dir, terms), "stored_order",
                               keep_order=keep_order)


def _saved_matches(spark: SparkSession, data_dir: str, terms: str) -> DataFrame:
    """The annotated matches with their stored_order, from a new snapshot of the matches table."""
    from litsearch.plans.ingest_jobs import article_table_dir
    from litsearch.sinks.tables import write_snapshot

    matches = annotated_matches(spark, data_dir, terms, keep_order=True)
    return spark.read.schema(matches.schema).parquet(write_snapshot(matches, article_table_dir(spark, "matches")))


def write_matches(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """Store the annotated matches as a new snapshot of the matches table; read it back."""
    return _saved_matches(spark, data_dir, terms).drop("stored_order")


def _export_rows(
    spark: SparkSession,
    data_dir: str,
    keywords: str | None,
    years: tuple[int | None, int | None] | None,
    conferences: str | None,
    journals: str | None,
    save_matches: bool,
) -> DataFrame:
    if conferences is not None and journals is not None:
        raise srch.ConflictingVenueLists("give a conference list or a journal list, not both")
    cond = srch.venue_year_condition(
        years,
        _terms(spark, data_dir, conferences) if conferences else None,
        _terms(spark, data_dir, journals) if journals else None,
    )
    if not keywords:
        rows = legacy(spark, data_dir, ordered=True).where(cond)
        return rows.select(*FLAT_COLUMNS, "stored_order",
                           *[F.lit(None).cast("string").alias(c) for c in ANNOTATION_COLUMNS])
    matches = _saved_matches(spark, data_dir, keywords) if save_matches else annotated_matches(
        spark, data_dir, keywords, keep_order=True)
    return matches.where(cond).select(*FLAT_COLUMNS, "stored_order", *srch.text_annotations())


def _write_report(rows: DataFrame, path: str) -> DataFrame:
    """Number ``rows`` 0-based in stored order and write them as a CSV report at
    ``path``; return the numbered rows (checkpointed, so they are computed once)."""
    from litsearch.sinks.reports import number_rows, write_csv_report

    numbered = number_rows(rows, ["stored_order"]).drop("stored_order")
    write_csv_report(numbered, path)
    return numbered


def keyword_search_export(
    spark: SparkSession,
    data_dir: str,
    keywords: str | None = TOPICS,
    years: tuple[int | None, int | None] | None = YEARS,
    conferences: str | None = CONFERENCES,
    journals: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """The older tool's keyword search end to end: rows selected by matched id and
    annotated (the matches are saved before filtering), filtered by year and venue,
    with text annotations, and exported as a CSV report (at ``report_dir``, else a new
    folder under the shared folder). Returns the exported rows as computed."""
    from litsearch.config import run_dir

    rows = _export_rows(spark, data_dir, keywords, years, conferences, journals, save_matches=True)
    return _write_report(rows, report_dir or run_dir(spark, "reports")).drop("row_index")


def export_report(
    spark: SparkSession,
    data_dir: str,
    keywords: str | None = TOPICS,
    years: tuple[int | None, int | None] | None = YEARS,
    conferences: str | None = CONFERENCES,
    journals: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Write keyword_search_export's rows as CSV shards numbered in stored order, and
    return the rows read back from the files."""
    from litsearch.config import run_dir
    from litsearch.sinks.reports import read_csv_report

    rows = _export_rows(spark, data_dir, keywords, years, conferences, journals, save_matches=False)
    path = report_dir or run_dir(spark, "reports")
    numbered = _write_report(rows, path)
    return read_csv_report(spark, path, numbered.columns)
