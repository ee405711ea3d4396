"""Article versions and searches as of an earlier time, against repeated plain ingests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from litsearch.operators.history import article_versions, valid_at
from litsearch.operators.ingest import ingest_deliveries
from litsearch.plans import ingest_jobs as ij
from litsearch.schema import TYPED_COLUMNS


def rec(i: str, title: str) -> str:
    return f"<article_rec><article_id>{i}</article_id><title>{title}</title><fulltext/></article_rec>"


# Made-up deliveries: (delivery_id, file, hour received, records).
DELIVERIES = [
    (1, "a", 1, [rec("1", "one"), rec("2", "two")]),
    (2, "a", 2, [rec("1", "one"), rec("2", "two")]),                      # the same bytes again
    (3, "a", 3, [rec("1", "one"), rec("2", "two, corrected")]),
    (4, "a", 4, [rec("1", "one")]),                                       # the second article is dropped
    (6, "a", 5, [rec("1", "one"), rec("2", "two, corrected")]),           # and comes back
    (5, "a", 5, [rec("1", "never seen")]),                                # same time, smaller id
    (7, "b", 2, []),
    (8, "b", 6, [rec("", "blank id"), "<article_rec><title>no id</title></article_rec>"]),
    (9, "a", 7, [rec("1", "<i>one</i>"), rec("2", "two, corrected")]),    # other bytes, equal article
]


def hour(n: int) -> datetime.datetime:
    return datetime.datetime(2024, 5, 1, n, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def deliveries(spark):
    rows = [(i, f"/landing/periodicals/{f}.xml", hour(h), hour(h), 0, bytearray(f"<x>{''.join(r)}</x>".encode()))
            for i, f, h, r in DELIVERIES]
    return spark.createDataFrame(
        rows, "delivery_id long, path string, modified_at timestamp, received_at timestamp, length long, content binary")


def test_versions_begin_and_end_with_the_deliveries_that_change_them(spark, deliveries):
    found = {(r.source_file[-5], r.article_pos, r.title, *(t and t.timestamp() for t in (r.valid_from, r.valid_to)))
             for r in article_versions(deliveries).collect()}
    stamp = lambda n: hour(n).timestamp()
    assert found == {
        ("a", 0, "one", stamp(1), None), ("a", 1, "two", stamp(1), stamp(3)), ("a", 1, "two, corrected", stamp(3), stamp(4)),
        ("a", 1, "two, corrected", stamp(5), None), ("b", 0, "blank id", stamp(6), None), ("b", 1, "no id", stamp(6), None)}


def same(left, right) -> bool:
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_versions_valid_at_any_time_equal_an_ingest_up_to_it(spark, small_dir):
    files = ij.volume_files(spark, small_dir)
    history = ij.article_history(spark, small_dir)
    lows = files.agg(F.percentile_approx(F.col("received_at").cast("double"), [0.3, 0.8, 1.0]).alias("q")).first().q
    for moment in lows:
        at = F.timestamp_micros(F.lit(int(moment * 1e6) + 1))
        then = ingest_deliveries(files.where(F.col("received_at") <= at))
        assert same(history.where(valid_at(at)).select(*TYPED_COLUMNS), then)


def test_update_search_lists_what_no_earlier_match_bears(spark, small_dir):
    def rows(df):
        return sorted(map(str, df.select("source_file", "article_pos", "article_id", "score", "included_keywords").collect()))

    current = ij.search_typed_articles(spark, small_dir)
    without_id = current.where("article_id is null or article_id rlike '^\\\\s*$'")
    assert rows(ij.update_search(spark, small_dir, "1999-01-01 00:00:00")) == rows(current) != []
    assert rows(ij.update_search(spark, small_dir, "2999-01-01 00:00:00")) == rows(without_id)
    since = "2025-01-01 00:00:00"
    earlier = ingest_deliveries(ij.volume_files(spark, small_dir).where(F.col("received_at") <= F.to_timestamp(F.lit(since + "Z"))))
    terms = ij.term_list(ij.term_files(spark, small_dir), ij.TOPICS)
    known = {r.article_id for r in ij.search_typed(earlier, terms).collect() if (r.article_id or "").strip()}
    expected = [r for r in current.collect() if r.article_id not in known]
    found = ij.update_search(spark, small_dir, since)
    assert sorted((r.source_file, r.article_pos) for r in found.collect()) == sorted((r.source_file, r.article_pos) for r in expected)
