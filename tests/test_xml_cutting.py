"""Cutting records and elements out of XML in which other text looks like tags. All texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from litsearch.functions import xml as X
from litsearch.operators import ingest as ing


def articles(spark, *records):
    files = spark.createDataFrame([("/a/a.xml", f"<root>{''.join(records)}</root>")], "path string, content string")
    return ing.ingest(files, ing.PROCEEDINGS).orderBy("article_pos").collect()


def test_quoted_attribute_values_may_hold_tag_ends(spark):
    rows = articles(spark, """<article_rec n='a>b'><kw a="x/>y">one</kw><kw/><kw b="/">two</kw></article_rec>""")
    assert [r.keywords for r in rows] == [["one", "", "two"]]


def test_tags_in_cdata_and_comments_are_text(spark):
    rows = articles(
        spark, "<!-- <article_rec><title>gone</title></article_rec> -->",
        "<article_rec><title><![CDATA[<kw>no</kw>]]></title><!-- <kw>no</kw> --><kw>yes</kw></article_rec>",
        "<article_rec><title>b</title><fulltext><ft_body><![CDATA[a </article_rec> b]]></ft_body></fulltext></article_rec>")
    assert [(r.title, r.keywords, r.full_text) for r in rows] == [("<kw>no</kw>", ["yes"], None), ("b", [], " </article_rec> b")]


@pytest.mark.parametrize("text", ["\ufffe", "\uffff", "&#1;", "&#xFFFE;", "&#65535;", "]]>", "<a b='1' b='2'/>", "<!-- -- -->",
                                  "<n:a/>", "<a b='<'/>", "&unknown;", "<?xml version='1.0'?>", "<!DOCTYPE a>", "\U0001F600"])
def test_what_counts_as_well_formed_can_be_read(spark, text):
    df = spark.createDataFrame([(f"<r>{text}</r>",)], "x string")
    valid = X.is_well_formed(F.col("x"))
    df.select(F.when(valid, F.xpath_string("x", F.lit("string(/*)")))).collect()


def test_one_bad_character_costs_one_record(spark):
    rows = articles(spark, "<article_rec><title>a\ufffe</title></article_rec>", "<article_rec><title>b</title></article_rec>")
    assert [(r.article_pos, r.title) for r in rows] == [(1, "b")]


def test_ampersands_are_escaped_up_to_and_after_each_section(spark):
    cases = {
        "a & b &amp; &#38; &x;": "a &amp; b &amp; &#38; &amp;x;",
        "&<![CDATA[ & <![CDATA[ & ]]>&]]>&": "&amp;<![CDATA[ & <![CDATA[ & ]]>&amp;]]>&amp;",
        "<![CDATA[&]]]]><![CDATA[>&]]> & <![CDATA[ & no end": "<![CDATA[&]]]]><![CDATA[>&]]> &amp; <![CDATA[ &amp; no end",
        "<![CDATA[&]>]]>&": "<![CDATA[&]>]]>&amp;",
    }
    df = spark.createDataFrame([(text,) for text in cases], "x string")
    assert {r.x: r.y for r in df.select("x", X.escape_bare_ampersands(F.col("x")).alias("y")).collect()} == cases
