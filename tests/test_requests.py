"""Saved search requests: validation holds bad ones back, and the batched runner gives
each request what running it on its own gives."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from litsearch.operators import requests as rq
from litsearch.operators import search as srch
from litsearch.plans import request_jobs as rj
from litsearch.plans.tables import legacy, term_files
from litsearch.sources.terms import term_list


def test_held_back_requests_are_exactly_those_with_problems(spark, small_dir):
    requests = rj.search_requests(spark, small_dir)
    terms = term_files(spark, small_dir)
    valid, held = rq.held_back(requests, terms)
    problems = {r.request_id: list(r.problems) for r in rj.validate_search_requests(spark, small_dir).collect()}
    assert {r.request_id for r in valid.collect()} == {i for i, p in problems.items() if not p}
    assert {r.request_id for r in held.collect()} == {i for i, p in problems.items() if p}
    assert valid.count() + held.count() == requests.count()


def test_batched_runs_equal_single_runs_on_the_flat_table(spark, small_dir):
    results = {r.request_id: r for r in rj.run_search_requests(spark, small_dir).collect()}
    terms = term_files(spark, small_dir)
    requests = rj.search_requests(spark, small_dir).where(F.col("source") == "legacy").collect()
    checked = 0
    for r in requests:
        got = results[r.request_id]
        if got.status != "ok" or r.carry_forward:
            continue

        def listed(path):
            return term_list(terms, path) if path else None

        keywords, conferences, journals = listed(r.keyword_list), listed(r.conference_list), listed(r.journal_list)
        years = None if r.year_from is None and r.year_to is None else (r.year_from, r.year_to)
        cond = srch.venue_year_condition(years, conferences, journals)
        if r.by_id and keywords is not None:
            rows = srch.annotate_by_id(legacy(spark, small_dir, ordered=True), keywords, "stored_order").where(cond)
        else:
            rows = srch.search(legacy(spark, small_dir), keywords=keywords, years=years,
                               conferences=conferences, journals=journals)
        expected = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s")).first()
        assert got.row_count == expected.n, r.request_id
        if expected.s is None:
            assert got.score_sum is None
        else:
            assert math.isclose(got.score_sum, expected.s, abs_tol=1e-9), r.request_id
        checked += 1
    assert checked >= 5


def test_each_source_is_read_once_for_all_its_requests(spark):
    """Requests made up for the test; carrying values forward means nothing for the flat table."""
    terms = spark.createDataFrame([("/lists/a.txt", "graph")], "path string, content string")
    terms = terms.withColumn("content", F.col("content").cast("binary"))
    requests = spark.createDataFrame(
        [(i, "2025-01-01", "legacy", "/lists/a.txt", None, None, None, None, by_id, carry)
         for i, (by_id, carry) in enumerate([(False, False), (True, False), (False, True), (True, True)])],
        "request_id long, requested_at string, source string, keyword_list string, year_from int, year_to int, "
        "conference_list string, journal_list string, by_id boolean, carry_forward boolean")
    rows = [(1, "1", "Graphs"), (2, "1", "Trees"), (3, "2", "Trees")]
    columns = ["full_text", "abstracts", "keywords", "publication_year", "publication_acronym", "publication_venue"]
    flat = spark.createDataFrame(rows, "stored_order int, article_ids string, title string").select(
        "*", *[F.lit("").alias(c) for c in columns])
    asked = []
    result = rq.run_requests(requests, terms, lambda *source: asked.append(source) or flat)
    assert asked == [("legacy", False, False)]
    assert {r.request_id: (r.row_count, r.score_sum) for r in result.collect()} == {0: (1, 2.0), 1: (2, 4.0), 2: (1, 2.0), 3: (2, 4.0)}
