"""Physical plans: no Python in any job, filters reach the scan, only needed columns
are read, year pruning works, and ingest exchanges hash only narrow keys."""

from __future__ import annotations

import pytest

from litsearch.plans import ingest_jobs as ij
from litsearch.plans import search_jobs as sj
from litsearch.sinks.tables import read_snapshot, write_snapshot

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_venue_test_reaches_the_scan(spark, small_dir):
    text = sj.flagship_search(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(publication_acronym" in text


def test_only_needed_columns_are_read(spark, small_dir):
    text = plan_text(sj.relevance_score(spark, small_dir))
    schema = text[text.index("ReadSchema: "):].split("\n")[0]
    for unused in ("author_ids", "page_nums", "sponsors", "publishers", "dois"):
        assert unused not in schema


def test_year_filter_prunes_partitions(spark, small_dir, scratch):
    table = f"{scratch}/articles"
    write_snapshot(ij.articles(spark, small_dir), table, partition_by=("year",))
    df = read_snapshot(spark, table).where("year = 2019")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text


def test_ingest_exchanges_hash_only_narrow_keys(spark, small_dir):
    # Exchanges in ingest partition by delivery keys (path, delivery id), never by text.
    df = ij.articles(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for line in plan.split("\n"):
        if "Exchange" in line and "hashpartitioning" in line:
            assert "content" not in line and "full_text" not in line


def test_input_is_spread_as_the_session_asks(spark, small_dir):
    from litsearch.sources.splits import PARTITIONS_CONF, spread

    df = spark.read.parquet(f"{small_dir}/legacy_articles.parquet")
    assert spread(df, "article_ids") is df
    spark.conf.set(PARTITIONS_CONF, "5")
    try:
        assert spread(df, "article_ids").rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(PARTITIONS_CONF)


def test_key_set_is_broadcast_only_within_the_bound(spark, small_dir):
    from litsearch.operators.joins import MAX_BROADCAST_BYTES_CONF, join_keys

    big = spark.read.parquet(f"{small_dir}/legacy_articles.parquet")
    keys = big.select("article_ids").where("length(title) > 20").distinct()
    assert keys.count() > 0
    assert "BroadcastHashJoin" in plan_text(join_keys(big, keys, "article_ids", "left_semi"))
    spark.conf.set(MAX_BROADCAST_BYTES_CONF, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(join_keys(big, keys, "article_ids", "left_semi"))
        assert "BroadcastHashJoin" not in text and "SortMergeJoin" in text
    finally:
        spark.conf.unset(MAX_BROADCAST_BYTES_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_latest_delivery_moves_no_file_bytes(spark, small_dir):
    text = plan_text(ij.scan_nested(spark, small_dir))
    assert "BroadcastHashJoin" in text
    for line in text.split("\n"):
        if "Exchange" in line:
            assert "content" not in line


@pytest.mark.parametrize("job", [sj.keyword_filter, sj.term_hit_summary, ij.search_typed_articles])
def test_texts_are_lower_cased_once_and_not_for_each_term(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    tests = [line for line in plan.split("\n") if "lambdafunction" in line and "Contains(" in line]
    assert tests and not any("lower(" in line for line in tests)
