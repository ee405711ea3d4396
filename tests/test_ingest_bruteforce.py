"""Ingest checked against a brute-force reading of the same deliveries.

The brute force parses each delivered file whole with Python's ElementTree and reads
every field by hand, one article at a time. Files it cannot parse whole (a record
missing its end tag, for example) are left to the reject tests; every other file of
the test tables must give exactly the rows Spark gives.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pytest

from litsearch.plans import ingest_jobs as ij
from litsearch.schema import TYPED_COLUMNS

FORBIDDEN = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")
BARE_AMP = re.compile(r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)")
CDATA = re.compile(r"(<!\[CDATA\[.*?\]\]>)", re.S)
NESTED = re.compile(r"^/landing/proceedings/([^/]+)/\1\.xml$")
FLAT = re.compile(r"^/landing/periodicals/[^/._][^/]*$")


def repaired(content: bytes) -> str:
    text = content.decode("utf-8", errors="ignore").replace("�", "")
    text = FORBIDDEN.sub("", text.replace("\r\n", "\n").replace("\r", "\n"))
    parts = CDATA.split(text)
    return "".join(p if p.startswith("<![CDATA[") else BARE_AMP.sub("&amp;", p) for p in parts)


def text_of(el) -> str:
    return "".join(el.itertext())


def first(el, tag):
    found = next(el.iter(tag), None)
    return None if found is None else text_of(found)


def first_in_first(el, outer, inner):
    box = next(el.iter(outer), None)
    return None if box is None else first(box, inner)


def leading_int(text):
    m = re.match(r"^\s*([+-]?[0-9]+)", text or "")
    return int(m.group(1)) if m else 0


def strict_int(text):
    s = (text or "").strip()
    return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None


def last_non_null(values):
    kept = [v for v in values if v is not None]
    return kept[-1] if kept else None


def proceedings_header(root):
    heads = []
    for rec in root.iter("proceeding_rec"):
        desc, title, sub = first(rec, "proc_desc"), first(rec, "proc_title"), first(rec, "proc_subtitle")
        suffix = " on " + title if title is not None and len(title) > 1 else (
            " on " + sub if sub is not None and len(sub) > 1 else "")
        acronym = first(rec, "acronym")
        heads.append({
            "venue": None if desc is None else desc + suffix,
            "acronym": acronym if acronym is not None and len(acronym) > 1 else None,
            "year_text": first(rec, "copyright_year"),
            "publisher": first_in_first(rec, "publisher", "publisher_name"),
            "sponsor": first_in_first(rec, "sponsor_rec", "sponsor_name"),
        })
    fields = ["venue", "acronym", "year_text", "publisher", "sponsor"]
    return {f: last_non_null([h[f] for h in heads]) for f in fields}


def journal_header(root):
    heads = []
    for rec in root.iter("journal_rec"):
        abbr = first(rec, "journal_abbr")
        heads.append({
            "venue": first(rec, "journal_name"),
            "acronym": abbr if abbr is not None and len(abbr) > 1 else None,
            "publisher": first_in_first(rec, "publisher", "publisher_name"),
            "sponsor": first_in_first(rec, "sponsor_rec", "sponsor_name"),
        })
    out = {f: last_non_null([h[f] for h in heads]) for f in ["venue", "acronym", "publisher", "sponsor"]}
    out["year_text"] = last_non_null([first_in_first(c, "copyright_holder", "copyright_holder_year")
                                      for c in root.iter("ccc")])
    return out


def article(rec, header, source_file, pos):
    title, subtitle = first(rec, "title"), first(rec, "subtitle")
    if title is not None and subtitle is not None:
        title = title + ": " + subtitle
    types = list(rec.iter("article_type"))
    art_type = types[-1].get("art_type") if types else None
    abstract_raw = first(rec, "abstract")
    pages, start, end = first(rec, "pages"), first(rec, "page_from"), first(rec, "page_to")
    if pages is not None:
        count = pages
    elif start is not None and end is not None and strict_int(start) is not None and strict_int(end) is not None:
        count = str(strict_int(end) - strict_int(start))
    else:
        count = None
    full_text = None
    if next(rec.iter("fulltext"), None) is not None:
        body = first(rec, "ft_body")
        if body is not None:
            text = body.strip()
            found = text.find("INTRODUCTION")
            cut_at = found if found >= 0 else len(title or "") + len(abstract_raw or "")
            cut = text[cut_at:] if len(text) > cut_at else text
            full_text = cut if len(cut) >= 2 else None
    authors = [
        {p: first(au, p) for p in ("first_name", "last_name", "person_id", "affiliation")}
        for au in rec.iter("au")
    ]
    return {
        "source_file": source_file, "article_pos": pos,
        "article_id": first(rec, "article_id"), "title": title,
        "doi": first(rec, "doi_number"), "url": first(rec, "url"),
        "year_text": header["year_text"], "year": leading_int(header["year_text"]),
        "acronym": header["acronym"], "venue": header["venue"],
        "article_type": art_type if art_type else None,
        "keywords": [text_of(k) for k in rec.iter("kw")],
        "abstract": abstract_raw if abstract_raw is not None and len(abstract_raw) >= 2 else None,
        "authors": authors, "page_count": count, "page_start": start, "page_end": end,
        "full_text": full_text, "publisher": header["publisher"], "sponsor": header["sponsor"],
    }


def brute_force(deliveries):
    latest = {}
    for d in deliveries:
        key = (d["received_at"], d["delivery_id"])
        if d["path"] not in latest or key > latest[d["path"]][0]:
            latest[d["path"]] = (key, d)
    rows, parsed_files = [], set()
    for path, (_, d) in latest.items():
        if NESTED.match(path):
            header_of = proceedings_header
        elif FLAT.match(path):
            header_of = journal_header
        else:
            continue
        try:
            root = ET.fromstring(repaired(bytes(d["content"])))
        except ET.ParseError:
            continue
        parsed_files.add(path)
        header = header_of(root)
        for pos, rec in enumerate(root.iter("article_rec")):
            rows.append(article(rec, header, path, pos))
    return rows, parsed_files


def canonical(row):
    out = []
    for c in TYPED_COLUMNS:
        v = row[c]
        if c == "authors":
            v = tuple(tuple(a[p] for p in ("first_name", "last_name", "person_id", "affiliation")) for a in v)
        elif c == "keywords":
            v = tuple(v)
        out.append(v)
    return tuple(out)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_ingest_equals_brute_force(spark, folder):
    deliveries = [r.asDict() for r in ij.volume_files(spark, folder).collect()]
    expected, parsed_files = brute_force(deliveries)
    assert len(parsed_files) >= 3 and len(expected) >= 20, "too few delivered files parsed whole"
    got = [r.asDict(recursive=True) for r in ij.articles(spark, folder).collect()]
    got = [r for r in got if r["source_file"] in parsed_files]
    assert sorted(map(canonical, got), key=repr) == sorted(map(canonical, expected), key=repr)


def test_repair_equals_python_repair(spark, folder):
    deliveries = [r.asDict() for r in ij.volume_files(spark, folder).collect()]
    latest = {}
    for d in deliveries:
        key = (d["received_at"], d["delivery_id"])
        if d["path"] not in latest or key > latest[d["path"]][0]:
            latest[d["path"]] = (key, d)
    expected = {p: repaired(bytes(d["content"])) for p, (_, d) in latest.items()}
    got = {r.path: r.content for r in ij.repair_documents(spark, folder).collect()}
    assert got == expected


def test_repair_counts_are_observed(spark, folder):
    from pyspark.sql import Observation

    observation = Observation("repair-check")
    ij.repair_documents(spark, folder, observation).collect()
    counts = ij.repair_counts(spark, folder).first()
    assert observation.get == {"files": counts.files, "repaired_files": counts.repaired_files}
    assert counts.repaired_files > 0


def test_merged_headers_equal_python_merge(spark, folder):
    deliveries = [r.asDict() for r in ij.volume_files(spark, folder).collect()]
    _, parsed_files = brute_force(deliveries)
    latest = {}
    for d in deliveries:
        key = (d["received_at"], d["delivery_id"])
        if d["path"] not in latest or key > latest[d["path"]][0]:
            latest[d["path"]] = (key, d)
    expected = {}
    for path in parsed_files:
        root = ET.fromstring(repaired(bytes(latest[path][1]["content"])))
        tag, merge = ("proceeding_rec", proceedings_header) if NESTED.match(path) else ("journal_rec", journal_header)
        count = len(list(root.iter(tag)))
        if count >= 2:
            h = merge(root)
            expected[path] = (count, h["venue"], h["acronym"], h["publisher"], h["sponsor"])
    got = {r.source_file: (r.header_count, r.venue, r.acronym, r.publisher, r.sponsor)
           for r in ij.last_header_wins(spark, folder).collect() if r.source_file in parsed_files}
    assert got == expected
