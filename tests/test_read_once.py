"""Jobs that list parts of articles parse every record of both archives once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from litsearch.functions import elements
from litsearch.operators import similarity, upsert
from litsearch.operators.joins import materialise
from litsearch.plans import ingest_jobs as ij


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ij.article_authors, ij.coauthor_pairs, ij.article_keyword_rows])
def test_each_record_is_parsed_once(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [read(record") == 2
    assert len(max((line for line in plan.splitlines() if "Filter " in line), key=len)) < 2000


def test_bodies_are_read_without_white_space_at_their_ends(spark):
    record = "<article_rec><fulltext><ft_body><![CDATA[  a b\n]]></ft_body></fulltext></article_rec>"
    read = spark.createDataFrame([(record,)], "record string").select(elements.article(F.col("record")).alias("read"))
    assert read.first().read.body == "a b"


@pytest.mark.parametrize("job, module", [
    (ij.ingest_resume, upsert), (ij.find_missed_articles, similarity), (ij.reconcile_with_legacy, None), (ij.review_corpus, ij),
])
def test_files_are_dealt_out_to_all_cores_before_they_are_parsed(spark, small_dir, monkeypatch, job, module):
    plans = []

    def noted(df):
        plans.append(plan_text(df))
        return materialise(df)

    if module:
        monkeypatch.setattr(module, "materialise", noted)
    plans.append(plan_text(job(spark, small_dir)))
    parsing = [plan for plan in plans if "ArrowEvalPython [read(record" in plan]
    assert parsing and all(plan.count("REPARTITION_BY_COL") == 2 for plan in parsing)


def test_each_file_goes_to_python_once_for_its_header_and_records(spark, small_dir):
    plan = plan_text(ij.coauthor_pairs(spark, small_dir))
    assert plan.count("ArrowEvalPython [take_apart(repair(") == 2
    assert plan.count("ArrowEvalPython [") == 4


def test_long_batches_are_read_whole_and_in_order(spark):
    texts = [f"<kw>{i}</kw>" if i % 7 else None for i in range(3 * elements.TEXTS_AT_ONCE + 1)]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string").coalesce(1)
    cut = {row.i: row.cut for row in rows.select("i", elements.slices(F.col("text"), "kw").alias("cut")).collect()}
    assert cut == {i: text and [text] for i, text in enumerate(texts)}
