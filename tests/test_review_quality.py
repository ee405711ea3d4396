"""Grouping of works, inherited texts and missed articles against plain Python, on made-up articles."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter

import pytest

from litsearch.operators.inherited import without_inherited_text
from litsearch.operators.joins import MAX_BROADCAST_BYTES_CONF
from litsearch.operators.similarity import missed_articles
from litsearch.operators.works import same_work_groups
from litsearch.plans import ingest_jobs as ij
from litsearch.schema import FLAT_COLUMNS


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(spark, request):
    """Key sets below and above the broadcast bound."""
    if request.param == "shuffle":
        spark.conf.set(MAX_BROADCAST_BYTES_CONF, "0")
    yield
    spark.conf.unset(MAX_BROADCAST_BYTES_CONF)


def plain_works(rows):
    """Sets of row numbers that DOIs and titles connect."""
    keys = []
    for _, title, doi in rows:
        key = "".join(c for c in (title or "").lower() if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd")
        own = {("t", key)} if key and title != "N/A" else set()
        keys.append(own | ({("d", doi.strip().lower())} if doi and doi.strip() and doi != "N/A" else set()))
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(keys):
            group[i] = min(group[j] for j, b in enumerate(keys) if i == j or a & b)
    return {frozenset(i for i, g in enumerate(group) if g == one) for one, n in Counter(group).items() if n > 1}


def test_works_are_linked_by_doi_or_title(spark, either_join):
    rng = random.Random(4)
    titles = ["Data: a View", "DATA - A VIEW", "Dáta: a view", "N/A", "", None, "?!", "12", "1 2."] + [f"title {i}" for i in range(30)]
    dois = ["10.1/A", " 10.1/a\n", "N/A", None, " "] + [f"10.2/{i}" for i in range(30)]
    rows = [(i, rng.choice(titles), rng.choice(dois)) for i in range(45)]
    found = same_work_groups(spark.createDataFrame(rows, "row int, title string, dois string")).collect()
    works = {}
    for r in found:
        works.setdefault(r.work_id, set()).add(r.row)
    assert set(map(frozenset, works.values())) == plain_works(rows)
    assert all(r.articles == len(works[r.work_id]) and (r.row, r.title, r.dois) == rows[r.row] for r in found)


def test_a_chain_of_links_is_one_work(spark):
    rows = [(i, f"t{i // 2}", f"d{(i + 1) // 2}") for i in range(40)] + [(99, "other", None)]
    found = same_work_groups(spark.createDataFrame(rows, "row int, title string, dois string")).collect()
    assert len(found) == 40 and {(r.work_id, r.articles) for r in found} == {(found[0].work_id, 40)}
    assert same_work_groups(spark.createDataFrame([], "row int, title string, dois string")).count() == 0


def test_inherited_text_goes_back_to_its_owner(spark, either_join):
    #        id    text   venue year    expected text and owner
    cases = [("1", "body", "V", "2001", "body", None), ("2", "body", "V", "2001", "N/A", "1"),
             ("1", "body", "V", "2001", "body", None), ("3", "body", "W", "2001", "body", None),
             ("4", "body", None, "2001", "body", None), ("5", "body", None, "2001", "N/A", "4"),
             ("6", "N/A", "V", "2001", "N/A", None), ("7", "N/A", "V", "2001", "N/A", None),
             ("8", None, "V", "2001", None, None), ("9", " ", "V", "2001", " ", None), ("10", " ", "V", "2001", " ", None),
             ("11", "Body", "V", "2001", "Body", None), (None, "Body", "V", "2001", "N/A", "11")]
    fixed = {"article_ids": 0, "full_text": 1, "publication_venue": 2, "publication_year": 3}
    rows = [(*[c[fixed[name]] if name in fixed else f"{name} {i}" for name in FLAT_COLUMNS], ("f", i)) for i, c in enumerate(cases)]
    schema = ", ".join(f"{c} string" for c in FLAT_COLUMNS) + ", stored_order struct<file: string, row: long>"
    mended = without_inherited_text(spark.createDataFrame(rows, schema).repartition(3))
    assert mended.columns == [*FLAT_COLUMNS, "inherited_from"]
    text = FLAT_COLUMNS.index("full_text")
    expected = [(*row[:text], c[4], *row[text + 1:-1], c[5]) for row, c in zip(rows, cases)]
    assert Counter(map(tuple, mended.collect())) == Counter(expected)


def test_a_mended_table_keeps_its_rows_and_texts(spark, odd_dir):
    mended, older = ij.remove_inherited_text(spark, odd_dir), ij.legacy(spark, odd_dir)
    others = [c for c in FLAT_COLUMNS if c != "full_text"]
    assert mended.count() == older.count()
    assert mended.select(*others).exceptAll(older.select(*others)).count() == 0
    texts = ["full_text", "publication_venue", "publication_year"]
    assert older.select(*texts).distinct().exceptAll(mended.select(*texts).distinct()).count() == 0


def plain_similarity(rows, terms):
    profiles, hit = [], []
    for _, _, _, title, body, abstract, keywords in rows:
        text = "\n".join([title or "", body or "", abstract or "", "; ".join(k for k in keywords or [] if k is not None)])
        spaced = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text)
        profiles.append(Counter(word.lower() for word in spaced.split()))
        hit.append(any(term and term.lower() in text.lower() for term in terms))
    held = Counter(word for p in profiles for word in p)
    weighted = []
    for p in profiles:
        weights = {w: n * math.log(len(rows) / held[w]) for w, n in p.items()}
        length = math.sqrt(sum(x * x for x in weights.values()))
        weighted.append({w: x / length if length else 0.0 for w, x in weights.items()})
    topic = Counter()
    for p, matches in zip(weighted, hit):
        topic.update(p if matches else {})
    length = math.sqrt(sum(x * x for x in topic.values()))
    return {row[:2]: sum(x * topic[w] for w, x in p.items()) / length if length else 0.0
            for row, p, matches in zip(rows, weighted, hit) if not matches}


@pytest.mark.parametrize("terms", [["care", "", "Care", "İz"], ["absent"], []])
def test_missed_articles_resemble_the_topic(spark, either_join, terms):
    rng = random.Random(8)
    vocabulary = ["care", "Nurse", "nurse", "WARD", "ward's", "x2", "the", "Σas", "İz", "résumé", "a_b", "١٢", "code", "data"]

    def text(most):
        return None if rng.random() < 0.1 else " ".join(["the", *rng.choices(vocabulary[1:] if rng.random() < 0.7 else vocabulary, k=rng.randint(0, most))])

    rows = [("f", i, str(i % 7), text(3), text(12), text(4), rng.choice([None, [], ["ward", None, ""]])) for i in range(40)]
    rows += [("g", 0, None, None, None, None, None), ("g", 1, None, "the", "", "", [])]
    df = spark.createDataFrame(rows, "source_file string, article_pos int, article_id string, title string, full_text string,"
                                     " abstract string, keywords array<string>")
    found = {(r.source_file, r.article_pos): r.similarity for r in missed_articles(df, terms).collect()}
    assert found == pytest.approx(plain_similarity(rows, terms))
    assert missed_articles(df.limit(0), terms).count() == 0
