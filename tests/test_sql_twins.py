"""Each job that has a SQL twin against it, run by DuckDB over the same Parquet tables.

Rows are compared as multisets: arrays become tuples and doubles are rounded, so the
order of rows and tiny float differences do not matter.
"""

from __future__ import annotations

import collections
import glob
import math
import os

import duckdb
import pytest

from litsearch.plans import ingest_jobs as ij
from litsearch.plans import request_jobs as rj
from litsearch.plans import search_jobs as sj

JOBS = {
    "read_terms": (sj.read_terms, sj.READ_TERMS_SQL),
    "keyword_filter": (sj.keyword_filter, sj.KEYWORD_FILTER_SQL),
    "relevance_score": (sj.relevance_score, sj.RELEVANCE_SCORE_SQL),
    "matched_terms": (sj.matched_terms, sj.MATCHED_TERMS_SQL),
    "match_provenance": (sj.match_provenance, sj.MATCH_PROVENANCE_SQL),
    "empty_field_audit": (sj.empty_field_audit, sj.EMPTY_FIELD_AUDIT_SQL),
    "term_hits": (sj.term_hits, sj.TERM_HITS_SQL),
    "term_hit_summary": (sj.term_hit_summary, sj.TERM_HIT_SUMMARY_SQL),
    "term_cooccurrence": (sj.term_cooccurrence, sj.TERM_COOCCURRENCE_SQL),
    "year_range": (sj.year_range, sj.YEAR_RANGE_SQL),
    "conference_filter": (sj.conference_filter, sj.CONFERENCE_FILTER_SQL),
    "conference_coverage": (sj.conference_coverage, sj.CONFERENCE_COVERAGE_SQL),
    "journal_filter": (sj.journal_filter, sj.JOURNAL_FILTER_SQL),
    "search": (sj.search, sj.SEARCH_SQL),
    "flagship_search": (sj.flagship_search, sj.FLAGSHIP_SEARCH_SQL),
    "match_counts_by_venue_year": (sj.match_counts_by_venue_year, sj.MATCH_COUNTS_BY_VENUE_YEAR_SQL),
    "search_screening_counts": (sj.search_screening_counts, sj.SEARCH_SCREENING_COUNTS_SQL),
    "select_by_ids": (sj.select_by_ids, sj.SELECT_BY_IDS_SQL),
    "annotate_by_id": (sj.annotate_by_id, sj.ANNOTATE_BY_ID_SQL),
    "duplicate_article_ids": (sj.duplicate_article_ids, sj.DUPLICATE_ARTICLE_IDS_SQL),
    "scan_articles": (sj.scan_articles, sj.SCAN_ARTICLES_SQL),
    "scan_flat": (ij.scan_flat, ij.SCAN_FLAT_SQL),
    "scan_nested": (ij.scan_nested, ij.SCAN_NESTED_SQL),
    "delivery_audit": (ij.delivery_audit, ij.DELIVERY_AUDIT_SQL),
    "validate_search_requests": (rj.validate_search_requests, rj.VALIDATE_SEARCH_REQUESTS_SQL),
}


def _norm(v):
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _rows(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_sql(spark, folder, name):
    job, sql = JOBS[name]
    got = _rows(job(spark, folder).collect())
    want = _rows(_duck(folder).execute(sql).fetchall())
    assert sum(got.values()) == sum(want.values())
    assert got == want


def test_flagship_finds_rows(spark, small_dir):
    assert sj.flagship_search(spark, small_dir).count() > 0
