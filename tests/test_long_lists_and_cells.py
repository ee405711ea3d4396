"""Long term lists, report cells and CDATA sections, against values worked out by hand."""

import random

from pyspark.sql import functions as F

from litsearch.functions.xml import escape_bare_ampersands
from litsearch.operators import keywords as kw
from litsearch.sinks.reports import read_csv_report, write_csv_report

FLAT = "article_ids string, title string, full_text string, abstracts string, keywords string"


def test_a_list_of_twenty_thousand_terms(spark):
    rows = [("1", "About term00042 and term19999", "", "TERM00042", None), ("2", "nothing", None, "", "")]
    df = spark.createDataFrame(rows, FLAT)
    terms = [f"Term{i:05}" for i in range(20_000)]
    found = kw.annotate(df, terms).collect()
    assert [(r.article_ids, r.score, r.included_keywords) for r in found] == [("1", 3.0, ["Term00042", "Term19999"])]
    summary = kw.term_hit_summary(df, terms)
    assert summary.count() == 20_000
    hit = {r.term: (r.rows_hit, r.title_rows, r.abstract_rows) for r in summary.where("rows_hit > 0").collect()}
    assert hit == {"Term00042": (1, 1, 1), "Term19999": (1, 1, 0)}


def test_report_cells_survive(spark, scratch):
    cells = ["P1; P2; ", " lead", "", None, 'a "quoted" cell', "two\nlines", "a,b", "title: "]
    df = spark.createDataFrame(list(enumerate(cells)), "row_index long, cell string")
    write_csv_report(df, f"{scratch}/report")
    back = dict(read_csv_report(spark, f"{scratch}/report", ["cell"]).collect())
    assert back == {i: cell or "" for i, cell in enumerate(cells)}


def test_ampersands_outside_sections_only(spark):
    """Made-up snippets with nested, open and neighbouring CDATA starts."""
    cases = {
        "a & b <![CDATA[ p & q <![CDATA[ r & s ]]> t & u": "a &amp; b <![CDATA[ p & q <![CDATA[ r & s ]]> t &amp; u",
        "<![CDATA[x&y": "<![CDATA[x&amp;y",
        "<![CDATA[&]]><![CDATA[&]]>&": "<![CDATA[&]]><![CDATA[&]]>&amp;",
        "&amp; &#10; &x": "&amp; &#10; &amp;x",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert dict(df.select("t", escape_bare_ampersands(F.col("t"))).collect()) == cases


def test_the_index_of_a_long_list_finds_what_a_test_of_every_term_does(spark, monkeypatch):
    """Made-up texts and terms over few letters, so that many terms hit."""
    rng = random.Random(4)
    word = lambda most: "".join(rng.choices(["a", "B", "ß", "İ", "Σ", " ", "\n", "😀", '"'], k=rng.randint(0, most)))
    rows = [(str(i), word(60), word(9), None, word(2)) for i in range(80)]
    df = spark.createDataFrame(rows, FLAT)
    terms = [word(6) for _ in range(300)]
    plain = sorted(map(str, kw.annotate(df, terms).collect()))
    monkeypatch.setattr(kw, "LONG_LIST", 1)
    assert sorted(map(str, kw.annotate(df, terms).collect())) == plain
    assert kw.annotate(df, ["zzz"]).count() == 0
