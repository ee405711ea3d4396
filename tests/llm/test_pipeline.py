"""Every stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size long, kept string, _group int"
WORDS = [f"w{i}" for i in range(60)]
NEAR = [" ".join([*WORDS[:59], last]) for last in ("x", "y", "z")]
ROWS = [
    (1, None, "en", None), (2, "", None, "s"), (3, " \n ", "en", "s"), (4, "one", "en", "t"), (4, "one", "en", "t"),
    (7, NEAR[0], "en", "s"), (6, NEAR[1], "en", "s"), (6, "another text under the same id", "en", "t"), (None, NEAR[2], None, None),
    (None, "left alone without an id", "en", "t"), (8, "again " * 4000, "en", "s"),
]


def documents(spark, rows=ROWS):
    return spark.createDataFrame([(*row, len(row[1] or ""), 5, "x", 1) for row in rows], SCHEMA)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, name, stage):
    docs = documents(spark)
    result = stage(spark, docs, "")
    assert result.count() > 0
    assert stage(spark, docs.limit(0), "").count() == 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.columns == docs.columns
        given = {word for r in docs.collect() for word in (r.text or "").split()}
        assert {word for r in result.collect() for word in (r.text or "").split()} <= given


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark), "").select("doc_id", "text").collect()
    gone = Counter([(7, NEAR[0]), (None, NEAR[2]), (4, "one")])
    assert Counter(map(tuple, kept)) == Counter((row[0], row[1]) for row in ROWS) - gone


def test_stages_follow_each_other(spark, scratch):
    documents(spark, ROWS * 3).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.count() > 0 and packed.where("length > 1024").count() == 0
