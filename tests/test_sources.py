"""Reading archive folders and term lists."""

from __future__ import annotations

import os

from litsearch.sources.deliveries import read_archive
from litsearch.sources.terms import read_terms


def write(path: str, data: bytes = b"<x/>") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_flat_and_nested_layouts(spark, scratch):
    # Made-up archive folder with entries inside and outside both layouts.
    for name in ["a.xml", "notes.txt", ".DS_Store", "_SUCCESS", "b.xml.part",
                 "v1/v1.xml", "v1/v1_v2.xml", "v2/v2.xml", "v3/other.xml"]:
        write(f"{scratch}/{name}")
    flat = {os.path.basename(r.path) for r in read_archive(spark, scratch).collect()}
    assert flat == {"a.xml", "notes.txt", "b.xml.part"}
    nested = {r.path.split(scratch)[-1] for r in read_archive(spark, scratch, nested=True).collect()}
    assert nested == {"/v1/v1.xml", "/v2/v2.xml"}
    first = [r.path.split(scratch)[-1] for r in read_archive(spark, scratch, nested=True, max_files=1).collect()]
    assert first == ["/v1/v1.xml"]


def test_terms_keep_order_case_repeats_and_empty_terms(spark):
    # Made-up term list: a BOM, tabs, newlines, repeats and a trailing comma.
    lists = spark.createDataFrame(
        [("/l/a.txt", "\ufeffAlpha,  b c,\tAlpha,\nx-y ,"), ("/l/empty.txt", "")], "path string, content string"
    )
    rows = sorted((r.path, r.term_pos, r.term) for r in read_terms(lists).collect())
    assert rows == [
        ("/l/a.txt", 0, "\ufeffAlpha"), ("/l/a.txt", 1, "b c"), ("/l/a.txt", 2, "Alpha"),
        ("/l/a.txt", 3, "x-y"), ("/l/a.txt", 4, ""), ("/l/empty.txt", 0, ""),
    ]
