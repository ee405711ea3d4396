"""Words are counted inside their row, and an article's counts are never dealt out by word."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from litsearch.functions.text import counted
from litsearch.operators import similarity
from litsearch.operators.joins import materialise


def test_each_word_of_a_row_is_counted_once(spark):
    rng = random.Random(3)
    lists = [rng.choices(["a", "b", "é", "", "the", "ice"], k=rng.randint(0, 12)) for _ in range(500)]
    rows = spark.createDataFrame(list(enumerate(lists)), "i int, words array<string>").coalesce(1)
    found = rows.select("i", counted(F.col("words")).alias("found"))
    assert {r.i: sorted(r.found) for r in found.collect()} == {i: sorted(Counter(words).items()) for i, words in enumerate(lists)}
    assert [r.found for r in found.where(F.size("words") == 0).limit(1).collect()] == [[]]


def test_counting_an_articles_words_needs_no_shuffle(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialise(df)

    monkeypatch.setattr(similarity, "materialise", noted)
    texts = ["sea ice", "ice ice shelf", "coral reef"]  # made up for this test
    rows = [("f", i, str(i), text, None, None, None) for i, text in enumerate(texts)]
    articles = spark.createDataFrame(
        rows, "source_file string, article_pos int, article_id string, title string, full_text string, abstract string, keywords array<string>")
    assert {r.article_pos: r.similarity > 0 for r in similarity.missed_articles(articles, ["sea"]).collect()} == {1: True, 2: False}
    assert "Exchange" not in plans[0]
    assert not any("hashpartitioning(source_file" in plan for plan in plans)
