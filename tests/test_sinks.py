"""Outputs: table snapshots replace the previous table whole, reports number rows and
keep cells spreadsheet-safe, and saved matches and stored articles read back exactly."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from litsearch.plans import ingest_jobs as ij
from litsearch.plans import search_jobs as sj
from litsearch.sinks.reports import MAX_CELL_CHARS, number_rows, read_csv_report, write_csv_report
from litsearch.sinks.tables import read_snapshot, write_snapshot
from litsearch.sources.articles import MissingColumns, MissingTable, scan_articles


def test_snapshot_replaces_previous_table(spark, scratch):
    table = f"{scratch}/t"
    write_snapshot(spark.range(5).toDF("x"), table)
    write_snapshot(spark.range(3).toDF("x"), table)
    assert sorted(r.x for r in read_snapshot(spark, table).collect()) == [0, 1, 2]
    assert len(glob.glob(f"{table}/*/_SUCCESS")) == 2


def test_write_articles_reads_back_the_ingest(spark, small_dir):
    stored = ij.write_articles(spark, small_dir)
    fresh = ij.articles(spark, small_dir)
    assert stored.columns == fresh.columns
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0


def test_report_numbers_rows_and_protects_cells(spark, scratch):
    # Made-up cells: formula-like text and one cell longer than a spreadsheet holds.
    data = [(i, t) for i, t in enumerate(["=SUM(A1)", "+1", "plain", "-x", "@me", "x" * (MAX_CELL_CHARS + 10)])]
    df = spark.createDataFrame(data, "k int, text string").repartition(3)
    numbered = number_rows(df, ["k"]).drop("k")
    path = f"{scratch}/report"
    write_csv_report(numbered, path)
    back = read_csv_report(spark, path, numbered.columns).orderBy("row_index").collect()
    assert [r.row_index for r in back] == list(range(6))
    assert [r.text for r in back[:5]] == ["'=SUM(A1)", "'+1", "plain", "'-x", "'@me"]
    assert len(back[5].text) == MAX_CELL_CHARS
    assert all(open(f, encoding="utf-8").readline().startswith('"row_index"')
               for f in glob.glob(f"{path}/*.csv"))


def test_export_report_index_is_dense(spark, small_dir, scratch):
    out = sj.export_report(spark, small_dir, report_dir=f"{scratch}/r")
    n = out.count()
    assert sorted(r.row_index for r in out.select("row_index").collect()) == list(range(n))
    assert n == sj.keyword_search_export(spark, small_dir).count()


def test_saved_matches_keep_annotations(spark, small_dir):
    saved = sj.write_matches(spark, small_dir)
    assert saved.where(F.col("score").isNull()).count() == 0
    assert saved.count() == sj.annotate_by_id(spark, small_dir).count()


def test_scan_articles_checks_table_and_columns(spark, small_dir, scratch):
    import pytest

    with pytest.raises(MissingTable):
        scan_articles(spark, f"{scratch}/nothing")
    with pytest.raises(MissingColumns):
        scan_articles(spark, f"{small_dir}/term_files.parquet")
    assert os.path.exists(f"{small_dir}/legacy_articles.parquet")
    assert scan_articles(spark, f"{small_dir}/legacy_articles.parquet").columns == [
        "article_ids", "title", "full_text", "abstracts", "keywords"]


def test_keyword_search_export_writes_its_report(spark, small_dir, scratch):
    path = f"{scratch}/export"
    rows = sj.keyword_search_export(spark, small_dir, report_dir=path)
    back = read_csv_report(spark, path, ["row_index", *rows.columns])
    assert back.count() == rows.count() > 0
    assert rows.columns[-4:] == ["score", "included_keywords", "fields_with_key", "empty_fields"]
