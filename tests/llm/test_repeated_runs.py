"""Deletion of repeated passages against a plain comparison of all word runs."""

import os
import random

from litsearch.config import OUTPUT_DIR_CONF
from litsearch.llm.repeated_runs import without_repeated_runs

LINE, LEAST = 16, 50


def expected(rows):
    """Words that stand, with at least LINE words in a row, earlier in id order or in the text."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        words, own, covered = (text or "").split(), {}, set()
        for i in range(len(words) - LINE + 1):
            gram = tuple(words[i:i + LINE])
            if gram in seen or gram in own:
                covered |= set(range(i, i + LINE))
            own.setdefault(gram, i)
        seen |= own
        kept, run = [], []
        for i in range(len(words) + 1):
            if i in covered:
                run.append(words[i])
                continue
            kept += run if len(run) < LEAST else []
            run = []
            kept += words[i:i + 1]
        out[doc_id] = kept
    return out


def test_shared_passages_go_from_later_documents(spark):
    """Invented texts that share passages of 50 to 200 words at any place."""
    rng = random.Random(3)
    fresh = lambda n: [f"w{rng.randrange(10**6)}ß" for _ in range(n)]
    passages = [fresh(n) for n in (50, 51, 60, 80, 200, 49, 12)]
    rows = []
    for i in range(80):
        words = fresh(rng.choice([0, 5, 40, 300]))
        for passage in rng.sample(passages, 2):
            words += passage + fresh(rng.choice([1, 5, 40]))
        rows.append((i, " ".join(words).replace(" ", "\n", i % 4)))
    rows += [(100, rows[3][1]), (101, "again " * 300), (102, None), (103, ""), (104, " \n "), (105, " ".join(fresh(20000)))]
    docs = spark.createDataFrame([(a, b, "kept", 7) for a, b in rows], "doc_id long, text string, hash string, word int")
    got = {r.doc_id: r for r in without_repeated_runs(docs.repartition(5)).collect()}
    assert len(got) == len(rows)
    wanted = expected(rows)
    for doc_id, text in rows:
        row = got[doc_id]
        assert (row.text or "").split() == wanted[doc_id], doc_id
        assert row.removed_words == len((text or "").split()) - len(wanted[doc_id])
        assert (row.hash, row.word) == ("kept", 7)
        if not row.removed_words:
            assert row.text == text


def test_a_partial_or_edited_first_copy_hides_no_whole_one(spark):
    """Invented passages: a first document has a part or an edited copy, the next two the whole."""
    rng = random.Random(6)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows = []
    for i in range(0, 600, 3):
        passage = fresh(rng.randint(55, 99))
        first = passage[:48] if i % 2 else passage[:30] + ["edited"] + passage[31:]
        rows += [(i + n, " ".join(fresh(20) + own + fresh(20))) for n, own in enumerate((first, passage, passage))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text.split() for r in without_repeated_runs(docs.repartition(5)).collect()}
    assert got == expected(rows)
    assert all(len(got[i]) == 40 for i in range(2, 600, 3))


def test_white_space_around_a_deleted_run(spark):
    run = " ".join(f"w{i}" for i in range(60))
    rows = [(1, run), (2, f"a b {run} c d"), (3, f"e f\n{run}\ng h"), (4, f"i {run}\n j"), (5, run)]
    got = {r.doc_id: r.text for r in without_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: run, 2: "a b c d", 3: "e f\ng h", 4: "i\n j", 5: ""}


def test_no_rows_and_repeated_or_missing_ids(spark):
    schema = "doc_id long, text string"
    assert without_repeated_runs(spark.createDataFrame([], schema)).collect() == []
    run = " ".join(f"w{i}" for i in range(60))
    rows = [(None, run), (None, run), (4, run), (4, run), (4, "other text"), (5, f"x {run}")]
    got = sorted((r.doc_id or 0, r.text) for r in without_repeated_runs(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, run), (0, run), (4, "other text"), (4, run), (4, run), (5, "x ")]


def test_only_the_table_that_the_result_reads_stays_on_disk(spark, scratch):
    text, before = " ".join(f"w{i}" for i in range(60)), spark.conf.get(OUTPUT_DIR_CONF, None)
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    try:
        cleaned = without_repeated_runs(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"))
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, before) if before else spark.conf.unset(OUTPUT_DIR_CONF)
    assert [kind for kind in os.listdir(scratch) if os.listdir(f"{scratch}/{kind}")] == ["repeated-lines"]
    assert {r.doc_id: r.removed_words for r in cleaned.collect()} == {1: 0, 2: 60}
