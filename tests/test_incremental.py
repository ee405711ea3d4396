"""Incremental ingest: upserts by file, resumed runs and a stream that is stopped and
restarted must all end with the same table as one full ingest."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from litsearch.operators.upsert import MaintainedTable, apply_deliveries, read_maintained
from litsearch.plans import ingest_jobs as ij
from litsearch.schema import TYPED_COLUMNS
from litsearch.streaming.deliveries import start_ingest


def rows(df):
    def freeze(v):
        if isinstance(v, list):
            return tuple(freeze(x) for x in v)
        if hasattr(v, "asDict"):
            return tuple(freeze(x) for x in v)
        return v

    return collections.Counter(tuple(freeze(x) for x in r) for r in df.select(*TYPED_COLUMNS).collect())


def test_upsert_in_batches_equals_full_ingest(spark, small_dir):
    assert rows(ij.ingest_upsert_deliveries(spark, small_dir)) == rows(ij.articles(spark, small_dir))


def test_resume_equals_full_ingest(spark, small_dir):
    assert rows(ij.ingest_resume(spark, small_dir)) == rows(ij.articles(spark, small_dir))


def test_reapplying_a_batch_changes_nothing(spark, small_dir, scratch):
    deliveries = ij.volume_files(spark, small_dir)
    table = MaintainedTable(f"{scratch}/articles")
    first = apply_deliveries(deliveries, [(table, lambda a: a)], table)
    again = apply_deliveries(deliveries, [(table, lambda a: a)], table)
    assert first > 0 and again == 0
    assert rows(read_maintained(spark, table, TYPED_COLUMNS)) == rows(ij.articles(spark, small_dir))


def test_redelivery_replaces_all_rows_of_its_file(spark, small_dir, scratch):
    deliveries = ij.volume_files(spark, small_dir)
    table = MaintainedTable(f"{scratch}/articles")
    apply_deliveries(deliveries, [(table, lambda a: a)], table)
    # A made-up correction of one proceedings file that keeps only its first record.
    target = (
        deliveries.where(F.col("path").rlike(r"^/landing/proceedings/([^/]+)/\1\.xml$"))
        .orderBy("path").first()
    )
    text = bytes(target.content).decode("utf-8", errors="ignore")
    start = text.index("<article_rec")
    second = text.find("<article_rec", start + 1)
    end = text.rindex("</article_rec>") + len("</article_rec>")
    trimmed = text[:second] + text[end:] if second > 0 else text
    later = spark.createDataFrame(
        [(10 ** 12, target.path, target.modified_at, target.received_at.replace(year=target.received_at.year + 1),
          len(trimmed), bytearray(trimmed.encode("utf-8")))],
        deliveries.schema,
    )
    apply_deliveries(later, [(table, lambda a: a)], table)
    kept = read_maintained(spark, table, TYPED_COLUMNS)
    assert kept.where(F.col("source_file") == target.path).count() == 1
    others = ij.articles(spark, small_dir).where(F.col("source_file") != target.path)
    assert rows(kept.where(F.col("source_file") != target.path)) == rows(others)


def test_stream_survives_stop_and_restart(spark, small_dir, scratch):
    deliveries = ij.volume_files(spark, small_dir)
    landing = f"{scratch}/landing"
    ordered = [r.delivery_id for r in deliveries.orderBy("received_at", "delivery_id").select("delivery_id").collect()]
    half = ordered[: len(ordered) // 2]
    deliveries.where(F.col("delivery_id").isin(half)).coalesce(1).write.parquet(f"{landing}/part=1")
    table = MaintainedTable(f"{scratch}/articles")
    checkpoint = f"{scratch}/checkpoint"
    start_ingest(spark, f"{landing}/part=1", table, checkpoint).awaitTermination()
    # The rest lands while the stream is stopped; the restart picks up only new files.
    deliveries.where(~F.col("delivery_id").isin(half)).coalesce(1).write.mode("append").parquet(f"{landing}/part=1")
    start_ingest(spark, f"{landing}/part=1", table, checkpoint).awaitTermination()
    assert rows(read_maintained(spark, table, TYPED_COLUMNS)) == rows(ij.articles(spark, small_dir))


def test_quarantine_table_holds_the_rejects(spark, data_root, scratch):
    folder = f"{data_root}/sf0.1"
    deliveries = ij.volume_files(spark, folder)
    table = MaintainedTable(f"{scratch}/articles")
    quarantine = MaintainedTable(f"{scratch}/quarantine")
    apply_deliveries(deliveries, [(table, lambda a: a)], table, quarantine)
    kept = read_maintained(spark, quarantine, ["source_file", "article_pos", "error"]).collect()
    expected = ij.ingest_rejects(spark, folder).collect()
    assert len(expected) > 0
    assert sorted(map(tuple, kept)) == sorted(map(tuple, expected))


def test_limit_files_takes_the_first_paths(spark, small_dir):
    from litsearch.sources import deliveries as dl

    files = dl.nested_archive(ij.volume_files(spark, small_dir))
    paths = sorted(r.path for r in files.select("path").collect())
    for n in (0, 1, 2):
        got = {r.source_file for r in ij.ingest_limit_files(spark, small_dir, n).select("source_file").collect()}
        allowed = set(paths if n == 0 else paths[:n])
        assert got <= allowed and (n == 0 or len(got) <= n)
    assert dl.limit_files(files, 2).count() == 2


def test_standing_search_equals_search_of_the_final_table(spark, small_dir):
    cols = ["source_file", "article_pos", "article_id", "score", "included_keywords"]
    standing = ij.standing_search_stream(spark, small_dir).select(*cols)
    direct = ij.search_typed_articles(spark, small_dir).select(*cols)
    assert standing.count() > 0
    assert rows_of(standing) == rows_of(direct)


def test_standing_search_retracts_matches_of_a_replaced_file(spark, small_dir, scratch):
    from litsearch.plans.ingest_jobs import search_typed

    deliveries = ij.volume_files(spark, small_dir)
    table = MaintainedTable(f"{scratch}/articles")
    matches = MaintainedTable(f"{scratch}/matches")
    found = ij.search_typed_articles(spark, small_dir).select("source_file", "article_id", "included_keywords")
    hit = found.first()
    terms = list(hit.included_keywords)
    targets = [(matches, lambda a: search_typed(a, terms))]
    apply_deliveries(deliveries, [(table, lambda a: a), *targets], table)
    before = read_maintained(spark, matches, ["source_file"]).where(F.col("source_file") == hit.source_file).count()
    assert before > 0
    # A made-up redelivery of that file with every record removed.
    original = deliveries.where(F.col("path") == hit.source_file).orderBy(F.desc("received_at")).first()
    text = bytes(original.content).decode("utf-8", errors="ignore")
    emptied = text[: text.index("<article_rec")] + text[text.rindex("</article_rec>") + len("</article_rec>"):]
    later = spark.createDataFrame(
        [(10 ** 12, original.path, original.modified_at, original.received_at.replace(year=original.received_at.year + 1),
          len(emptied), bytearray(emptied.encode("utf-8")))],
        deliveries.schema,
    )
    apply_deliveries(later, [(table, lambda a: a), *targets], table)
    assert read_maintained(spark, matches, ["source_file"]).where(F.col("source_file") == hit.source_file).count() == 0


def rows_of(df):
    return collections.Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_a_batch_writes_only_its_own_rows_and_can_be_repeated(spark, small_dir, scratch):
    from litsearch.sinks.tables import complete_writes

    deliveries = ij.volume_files(spark, small_dir)
    table, matches = MaintainedTable(f"{scratch}/articles"), MaintainedTable(f"{scratch}/copy")
    both = [(table, lambda a: a), (matches, lambda a: a)]
    apply_deliveries(deliveries, both, table)
    before = rows(read_maintained(spark, table, TYPED_COLUMNS))
    one = read_maintained(spark, table, ["source_file"]).first().source_file
    # A table that knows no deliveries stands for a failure before the last table was written.
    forgetful = MaintainedTable(f"{scratch}/articles-after-failure")
    again = [(forgetful, lambda a: a), (matches, lambda a: a)]
    assert apply_deliveries(deliveries.where(F.col("path") == one), again, forgetful) == 1
    newest = spark.read.parquet(complete_writes(spark, matches.path)[-1]).where("part = 'rows'")
    assert {r[0] for r in newest.select("source_file").collect()} == {one}
    assert rows(read_maintained(spark, matches, TYPED_COLUMNS)) == before
    # A write that never finished has no mark and is not seen.
    unfinished = f"{matches.path}/written=99999999999999999999-x"
    newest.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    assert len(complete_writes(spark, matches.path)) == 2
    assert rows(read_maintained(spark, matches, TYPED_COLUMNS)) == before
