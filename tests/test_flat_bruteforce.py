"""The flat rendering checked against a plain-Python rendering of the same typed rows.

The typed articles of the test tables (with their blank names, missing ids, short
affiliations, empty and repeated keywords) are rendered one by one in Python by the
flat table's rules and compared with ``to_flat``.
"""

from __future__ import annotations

import pytest

from litsearch.functions import flat
from litsearch.plans import ingest_jobs as ij
from litsearch.schema import FLAT_COLUMNS

NA = "N/A"


def author_names(authors):
    text, seen = "", False
    for a in authors:
        first, last = a["first_name"], a["last_name"]
        if (first or "").strip() or (last or "").strip():
            text += ("; " if seen else "") + (first or "") + " " + (last or "")
            seen = True
        else:
            text += NA
    return text


def resetting(authors, value):
    text = ""
    for a in authors:
        v = value(a)
        text = text + v + "; " if v is not None else NA
    return text


def keywords_text(keywords):
    joined = "; ".join(keywords)
    return joined if joined else NA


def or_na(v):
    return NA if v is None else v


def flat_row(r):
    authors = r["authors"] or []
    return {
        "article_ids": or_na(r["article_id"]), "title": or_na(r["title"]), "dois": or_na(r["doi"]),
        "urls": or_na(r["url"]), "publication_year": or_na(r["year_text"]),
        "publication_acronym": or_na(r["acronym"]), "publication_venue": or_na(r["venue"]),
        "article_type": or_na(r["article_type"]), "keywords": keywords_text(r["keywords"] or []),
        "abstracts": or_na(r["abstract"]), "authors": author_names(authors),
        "author_instituions": resetting(
            authors, lambda a: a["affiliation"] if a["affiliation"] is not None and len(a["affiliation"]) > 2 else None),
        "author_ids": resetting(authors, lambda a: a["person_id"]),
        "page_nums": or_na(r["page_count"]), "page_starts": or_na(r["page_start"]), "page_ends": or_na(r["page_end"]),
        "full_text": or_na(r["full_text"]), "publishers": or_na(r["publisher"]), "sponsors": or_na(r["sponsor"]),
    }


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_to_flat_equals_python_rendering(spark, folder):
    typed = ij.articles(spark, folder).cache()
    rows = {(r["source_file"], r["article_pos"]): r.asDict(recursive=True) for r in typed.collect()}
    rendered = flat.to_flat(typed, keep=("source_file", "article_pos")).collect()
    assert len(rendered) == len(rows) > 0
    for r in rendered:
        expected = flat_row(rows[(r["source_file"], r["article_pos"])])
        assert {c: r[c] for c in FLAT_COLUMNS} == expected
    typed.unpersist()
