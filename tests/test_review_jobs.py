"""Contexts of hits, the merged corpus and term suggestions against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from litsearch.operators.contexts import match_contexts
from litsearch.operators.corpus import one_row_per_article
from litsearch.operators.suggestions import conference_coverage, suggest_terms
from litsearch.plans import ingest_jobs as ij
from litsearch.plans import search_jobs as sj
from litsearch.schema import FLAT_COLUMNS

FIELDS = {"title": 1, "full_text": 2, "abstract": 3, "keywords": 4}


def plain_contexts(rows, terms, width):
    """The shortest part of the text whose characters, lower-cased one by one, hold the occurrence."""
    found = Counter()
    for row in rows:
        for field, column in FIELDS.items():
            text = row[column] or ""
            owner = [i for i, c in enumerate(text) for _ in c.lower()]
            for pos, term in enumerate(terms):
                at, n = text.lower().find(term.lower()) if term else -1, 0
                while at >= 0:
                    end = at + len(term.lower())
                    first, last = owner[at], owner[end - 1]
                    found[row[0], pos, term, field, n, text[max(0, first - width):first], text[first:last + 1], text[last + 1:last + 1 + width]] += 1
                    at, n = text.lower().find(term.lower(), end), n + 1
    return found


@pytest.mark.parametrize("width", [0, 7])
def test_contexts_show_every_occurrence_in_the_spelling_of_the_text(spark, width):
    rng = random.Random(2)
    # Made-up texts; the dotted capital I has two characters in lower case.
    alphabet = ["a", "A", "b", "İ", "i", "̇", " ", "\n", "Σ", "😀", ".", "\\E"]
    rows = [(str(i), *("".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(4))) for i in range(60)]
    rows += [("x", None, "aA" * 1500, "", "b"), ("x", None, "aA" * 1500, "", "b"), ("y", "aba ababa", "İİ", None, None)]
    terms = ["a", "AA", "aba", "İ", "i", "̇", "", ".", "\\e", "a", "Σ", "😀 ", "̇i"]
    df = spark.createDataFrame(rows, "article_ids string, title string, full_text string, abstracts string, keywords string")
    assert Counter(map(tuple, match_contexts(df, terms, width).collect())) == plain_contexts(rows, terms, width)


def test_contexts_cover_exactly_the_term_hits(spark, odd_dir):
    found = sj.match_contexts(spark, odd_dir)
    first = found.where("occurrence = 0").select("article_ids", "term_pos", "term", "field")
    hits = sj.term_hits(spark, odd_dir).where("term <> ''")
    assert first.exceptAll(hits).count() == hits.exceptAll(first).count() == 0 < hits.count()


def test_one_row_stands_for_all_copies_of_an_article(spark):
    ids = ["1", "1", "01", "N/A", "N/A", " ", "", None, "2", "2", "2", "3"]
    rows = [(*([i] + [str(n)] * 18), "new" if n in (0, 1, 3, 11) else "old", "f" if n % 2 else "g", n) for n, i in enumerate(ids)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FLAT_COLUMNS) + ", origin string, file string, row long")
    found = {(r.article_ids, r.title, r.origin, r.copies) for r in one_row_per_article(df, "new").collect()}
    assert found == {("1", "0", "new", 2), ("01", "2", "old", 1), ("N/A", "3", "new", 1), ("N/A", "4", "old", 1), (" ", "5", "old", 1),
                     ("", "6", "old", 1), (None, "7", "old", 1), ("2", "10", "old", 3), ("3", "11", "new", 1)}


def test_review_corpus_counts_every_candidate(spark, odd_dir):
    corpus = ij.review_corpus(spark, odd_dir)
    archive, older = ij.to_flat(spark, odd_dir), ij.legacy(spark, odd_dir)
    assert corpus.selectExpr("sum(copies)").first()[0] == archive.count() + older.count()
    named = corpus.where("trim(article_ids) <> '' and article_ids <> 'N/A'")
    assert named.count() == named.select("article_ids").distinct().count()
    assert corpus.where("origin = 'archive'").select(*FLAT_COLUMNS).exceptAll(archive).count() == 0
    assert corpus.where("origin = 'legacy'").join(archive.select("article_ids"), "article_ids", "left_semi").where(
        "trim(article_ids) <> '' and article_ids <> 'N/A'").count() == 0


def test_suggested_keywords_and_their_lift(spark):
    rows = [("Topic one", None, None, [" Care ", "care", "Topics", None]), ("x", "the TOPIC", None, ["Design", ""]),
            ("y", None, None, ["care", "other"]), ("z", None, None, None), ("w", None, "none", [])]
    articles = spark.createDataFrame(rows, "title string, full_text string, abstract string, keywords array<string>")
    found = {tuple(r) for r in suggest_terms(articles, ["topic", "", "Topic"]).collect()}
    assert found == {("care", 1, 1, 0.5 / (2 / 5)), ("design", 1, 0, 0.5 / (1 / 5))}
    assert suggest_terms(articles, ["", ""]).count() == 0
    assert suggest_terms(articles.limit(0), ["topic"]).count() == 0


def test_coverage_lists_conferences_without_articles(spark, odd_dir):
    flat = ij.legacy(spark, odd_dir)
    found = conference_coverage(flat, ["no such", "", "no such", "HFX"], (2019, 2021)).collect()
    assert sorted((r.conference, r.year) for r in found) == [(c, y) for c in ("HFX", "no such") for y in (2019, 2020, 2021)]
    assert all(r.articles == 0 for r in found if r.conference == "no such")
    assert conference_coverage(flat, ["HFX"], (2021, 2019)).count() == 0
