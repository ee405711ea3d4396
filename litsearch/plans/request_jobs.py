"""Jobs over the saved search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsearch.functions import flat
from litsearch.operators import ingest as ing
from litsearch.operators import requests as rq
from litsearch.operators.joins import materialise
from litsearch.plans.tables import legacy, table, table_path, term_files
from litsearch.sources.splits import spread_files
from litsearch.sources.deliveries import PROCEEDINGS_ROOT, flat_archive, nested_archive, read_volume_files, repair


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "search_requests")


def validate_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the list of problems that hold it back; empty when it is valid."""
    return rq.request_problems(search_requests(spark, data_dir), term_files(spark, data_dir))


VALIDATE_SEARCH_REQUESTS_SQL = """WITH missing AS (
  SELECT DISTINCT request_id FROM (
    SELECT request_id, unnest([keyword_list, conference_list, journal_list]) AS p FROM search_requests)
  WHERE p IS NOT NULL AND p NOT IN (SELECT path FROM term_files)
)
SELECT r.request_id, list_filter([
    CASE WHEN m.request_id IS NOT NULL THEN 'missing_list' END,
    CASE WHEN r.conference_list IS NOT NULL AND r.journal_list IS NOT NULL THEN 'conflicting_venue_lists' END,
    CASE WHEN r.year_from > r.year_to THEN 'reversed_years' END,
    CASE WHEN EXISTS (
      SELECT 1 FROM search_requests e
      WHERE e.requested_at < r.requested_at AND e.source IS NOT DISTINCT FROM r.source
        AND e.keyword_list IS NOT DISTINCT FROM r.keyword_list
        AND e.conference_list IS NOT DISTINCT FROM r.conference_list
        AND e.journal_list IS NOT DISTINCT FROM r.journal_list
        AND e.year_from IS NOT DISTINCT FROM r.year_from AND e.year_to IS NOT DISTINCT FROM r.year_to
        AND e.by_id IS NOT DISTINCT FROM r.by_id AND e.carry_forward IS NOT DISTINCT FROM r.carry_forward
    ) THEN 'repeat' END], lambda x: x IS NOT NULL) AS problems
FROM search_requests r LEFT JOIN missing m ON m.request_id = r.request_id"""


def _ingested_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """A landing folder ingested once with both carry-forward readings
    (``ingest.ingest(..., both=True)``): as proceedings (nested layout) when it is the
    proceedings root, else as a flat folder of journal issues."""
    deliveries = read_volume_files(spark, table_path(data_dir, "volume_files"))
    if source.rstrip("/") == PROCEEDINGS_ROOT:
        kind, files = ing.PROCEEDINGS, nested_archive(deliveries, source)
    else:
        kind, files = ing.PERIODICALS, flat_archive(deliveries, source)
    return ing.ingest(repair(spread_files(files)), kind, both=True)


def source_tables(spark: SparkSession, data_dir: str):
    """A function ``(source, carry, reused) -> flat table`` for requests, with
    ``stored_order`` for id-based selection.

    'legacy' is the stored flat table. A landing folder is ingested once for both
    carry-forward readings; when several plans read it, that ingest is written once to
    the shared folder and every reading is derived from the copy.
    """
    ingested: dict[str, DataFrame] = {}

    def table(source: str, carry: bool, reused: bool = False) -> DataFrame:
        if source == rq.LEGACY_SOURCE:
            return legacy(spark, data_dir, ordered=True)
        if source not in ingested:
            both = _ingested_source(spark, data_dir, source)
            if reused:
                both = materialise(both)
            ingested[source] = both
        typed = ing.choose_inherited(ingested[source], carry)
        ordered = typed.withColumn("stored_order", F.struct("source_file", "article_pos"))
        return flat.to_flat(ordered, keep=("stored_order",))

    return table


def run_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: status ('ok', 'missing_list', 'conflict'), row_count, score_sum."""
    return rq.run_requests(
        search_requests(spark, data_dir),
        term_files(spark, data_dir),
        source_tables(spark, data_dir),
    )
