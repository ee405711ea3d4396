"""Properties of the text rules and the search, each checked against plain Python on
generated input. Each example builds one small DataFrame, so the number of examples
is kept low."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from litsearch.functions.text import leading_int, strip
from litsearch.operators import keywords as kw
from litsearch.operators import search as srch
from litsearch.operators.venues import conference_match, journal_match
from litsearch.schema import FIELD_WEIGHTS, FLAT_COLUMNS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.text(alphabet=st.sampled_from(list("ab AB\t\n  \u001c-'1920cİıΣσς")), max_size=12)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=30))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip(F.col("v"))).collect()]
    assert got == [v.strip() for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list(" +-0123456789cN/A")), max_size=8), min_size=1, max_size=30))
def test_leading_int_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(leading_int(F.col("v"))).collect()]

    def expected(v):
        m = re.match(r"^\s*([+-]?[0-9]+)", v)
        if not m:
            return 0
        n = int(m.group(1))
        return n if -(2 ** 31) <= n < 2 ** 31 else 0

    assert got == [expected(v) for v in values]


acronyms = st.text(alphabet=st.sampled_from(list("CHIUST '19EAchi")), max_size=10)
names = st.lists(st.text(alphabet=st.sampled_from(list("CHIUS")), min_size=1, max_size=4), min_size=1, max_size=4)


@SETTINGS
@given(st.lists(st.one_of(st.none(), acronyms), min_size=1, max_size=30), names)
def test_conference_rule_matches_python(spark, values, listed):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(conference_match(F.col("v"), listed)).collect()]

    def expected(v):
        return v is not None and any(
            v.startswith(n) and v[len(n):len(n) + 1] in (" ", "'") and len(v) <= len(n) + 4 for n in listed
        )

    assert got == [expected(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), acronyms), min_size=1, max_size=30), names)
def test_journal_rule_matches_python(spark, values, listed):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(journal_match(F.col("v"), listed)).collect()]
    assert got == [v is not None and any(n in v and len(v) > len(n) for n in listed) for v in values]


words = st.sampled_from(["alpha", "Beta", "gamma delta", "misimpression", "", "ÉEUX", "ß", "İx"])
field_text = st.one_of(st.none(), st.lists(words, max_size=4).map(" ".join))


def flat_rows(spark, rows):
    data = [
        tuple([f"id{i % 3}", title, "N/A", "N/A", str(2000 + i % 20), "CHI '19", "Venue", "N/A", kws, abstract]
              + ["N/A"] * 6 + [body, "N/A", "N/A"])
        for i, (title, body, abstract, kws) in enumerate(rows)
    ]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in FLAT_COLUMNS))


rows_strategy = st.lists(st.tuples(field_text, field_text, field_text, field_text), min_size=1, max_size=12)
terms_strategy = st.lists(words, min_size=1, max_size=4)


def python_score(row, terms):
    title, body, abstract, kws = [(x or "").lower() for x in row]
    fields = {"title": title, "full_text": body, "abstract": abstract, "keywords": kws}
    hit = {f: any(t.lower() in text for t in terms) for f, text in fields.items()}
    if not any(hit.values()):
        return None
    return sum(FIELD_WEIGHTS[f] for f, h in hit.items() if h)


@SETTINGS
@given(rows_strategy, terms_strategy)
def test_score_matches_python_and_ignores_term_order(spark, rows, terms):
    df = flat_rows(spark, rows).withColumn("__row", F.monotonically_increasing_id())
    forward = {r["__row"]: r.score for r in kw.annotate(df, terms).collect()}
    backward = {r["__row"]: r.score for r in kw.annotate(df, list(reversed(terms))).collect()}
    assert forward == backward
    ordered = [r["__row"] for r in df.select("__row").collect()]
    expected = {ordered[i]: python_score(row, terms) for i, row in enumerate(rows)}
    assert forward == {k: v for k, v in expected.items() if v is not None}


@SETTINGS
@given(rows_strategy, terms_strategy, words)
def test_adding_a_term_never_removes_a_row(spark, rows, terms, extra):
    df = flat_rows(spark, rows)
    assert kw.keyword_filter(df, terms).count() <= kw.keyword_filter(df, terms + [extra]).count()


@SETTINGS
@given(rows_strategy, terms_strategy)
def test_search_is_the_intersection_of_its_criteria(spark, rows, terms):
    df = flat_rows(spark, rows).withColumn("__row", F.monotonically_increasing_id()).cache()
    both = {r["__row"] for r in srch.search(df, keywords=terms, years=(2003, 2012)).collect()}
    by_keyword = {r["__row"] for r in srch.search(df, keywords=terms).collect()}
    by_year = {r["__row"] for r in srch.search(df, years=(2003, 2012)).collect()}
    assert both == by_keyword & by_year


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    from litsearch.plans.tables import legacy

    terms = ["the", "of", "a"]
    base = legacy(spark, small_dir)
    one = kw.annotate(base.coalesce(1), terms).select("article_ids", "score").collect()
    many = kw.annotate(base.repartition(7), terms).select("article_ids", "score").collect()
    assert sorted(one) == sorted(many)


def test_by_id_equals_row_wise_when_ids_are_unique(spark):
    rows = [("alpha", None, "beta", None), (None, "gamma delta", None, None), ("x", "y", "z", "w")]
    data = [
        tuple([f"u{i}", t, "N/A", "N/A", "2010", "CHI '19", "V", "N/A", k, a] + ["N/A"] * 6 + [b, "N/A", "N/A"])
        for i, (t, b, a, k) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in FLAT_COLUMNS))
    ordered = df.withColumn("stored_order", F.monotonically_increasing_id())
    terms = ["alpha", "delta"]
    by_id = {(r.article_ids, r.score) for r in srch.annotate_by_id(ordered, terms, "stored_order").collect()}
    row_wise = {(r.article_ids, r.score) for r in srch.search(df, keywords=terms).collect()}
    assert by_id == row_wise == {("u0", 2.0), ("u1", 1.5)}


def test_duplicated_id_takes_the_last_matching_copy(spark):
    # Three rows share an id; the first two match; all three come back with the
    # second row's annotations.
    rows = [("alpha", None), ("alpha beta", "beta"), ("none", None)]
    data = [
        tuple(["same", t, "N/A", "N/A", "2010", "CHI '19", "V", "N/A", "N/A", "N/A"] + ["N/A"] * 6 + [b, "N/A", "N/A"])
        for t, b in rows
    ]
    df = spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in FLAT_COLUMNS))
    ordered = df.withColumn("stored_order", F.monotonically_increasing_id())
    out = srch.annotate_by_id(ordered, ["alpha", "beta"], "stored_order").collect()
    assert len(out) == 3
    assert {r.score for r in out} == {3.5}
    assert {tuple(r.included_keywords) for r in out} == {("alpha", "beta")}
