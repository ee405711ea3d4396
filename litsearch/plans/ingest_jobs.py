"""Ingest jobs over the delivery table ``volume_files``.

Each job reads ``<data_dir>/volume_files.parquet``, takes the latest delivery of each
landing path, repairs it and parses it into articles (see ``operators.ingest``). The
per-field jobs are projections of the same typed article table, keyed by
(source_file, article_pos); Catalyst prunes the parsing work a projection does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from litsearch.config import shared_dir
from litsearch.functions import flat
from litsearch.functions.text import leading_int
from litsearch.functions.text import strip_markup as strip_markup_col
from litsearch.functions.xml import repaired_text
from litsearch.operators import ingest as ing
from litsearch.operators import authors, suggestions, works
from litsearch.operators.corpus import PLACE, one_row_per_article
from litsearch.operators.history import article_versions, articles_now_and_then, new_matches
from litsearch.operators.inherited import without_inherited_text
from litsearch.operators.joins import materialise
from litsearch.operators.keywords import TermHits, typed_fields
from litsearch.operators.similarity import missed_articles
from litsearch.plans.tables import legacy, table, table_path, term_files
from litsearch.schema import FLAT_COLUMNS, TYPED_COLUMNS
from litsearch.sinks.tables import read_snapshot, write_snapshot
from litsearch.sources import deliveries as dl
from litsearch.sources.splits import spread_files
from litsearch.sources.terms import term_list

TOPICS = "/lists/topics/list_01.txt"
KEY = ["source_file", "article_pos"]


def volume_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.read_volume_files(spark, table_path(data_dir, "volume_files"))


def _archive(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return ing.archive(volume_files(spark, data_dir), kind)


def articles(spark: SparkSession, data_dir: str, carry: bool = False) -> DataFrame:
    """Typed articles of both archives (not written anywhere)."""
    return ing.ingest_deliveries(volume_files(spark, data_dir), carry)


def article_table_dir(spark: SparkSession, name: str) -> str:
    """Where the article tables live: ``<shared folder>/tables/<name>``."""
    return f"{shared_dir(spark)}/tables/{name}"


def _stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Publish ``df`` as the new snapshot of table ``name`` and read it back."""
    spark = df.sparkSession
    path = article_table_dir(spark, name)
    write_snapshot(df, path, partition_by)
    return read_snapshot(spark, path).select(*df.columns)


# ---------------------------------------------------------------- deliveries and files

REPAIR_METRICS = "repair_documents"


def repair_documents(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Latest delivery of every path, decoded and repaired: (path, content text).

    The number of files and of files the repair changed are counted in the same pass
    and published as observed metrics (``files``, ``repaired_files``) when the result
    is computed: in ``observation`` if given, else under the name ``repair_documents``.
    """
    latest = dl.latest_deliveries(volume_files(spark, data_dir))
    repaired = latest.select(
        "path",
        repaired_text(F.col("content")).alias("content"),
        F.col("content").cast("string").alias("__raw"),
    )
    changed = F.coalesce(F.col("content") != F.col("__raw"), F.lit(False))
    observed = repaired.observe(
        observation if observation is not None else REPAIR_METRICS,
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(changed, 1).otherwise(0)).cast("bigint").alias("repaired_files"),
    )
    return observed.select("path", "content")


def repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how many latest deliveries there are and how many the repair changed."""
    return dl.repair_counts(dl.latest_deliveries(volume_files(spark, data_dir)))


def scan_flat(spark: SparkSession, data_dir: str, folder: str = dl.PERIODICALS_ROOT) -> DataFrame:
    """Latest delivery of every entry directly in ``folder`` (not hidden): (path, content)."""
    return dl.flat_archive(volume_files(spark, data_dir), folder)


def scan_nested(spark: SparkSession, data_dir: str, folder: str = dl.PROCEEDINGS_ROOT) -> DataFrame:
    """Latest delivery of every ``folder/N/N.xml`` file: (path, content)."""
    return dl.nested_archive(volume_files(spark, data_dir), folder)


_LATEST_SQL = """latest AS (
  SELECT path, content FROM (
    SELECT path, content,
      row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) AS rn
    FROM volume_files)
  WHERE rn = 1
)"""
SCAN_FLAT_SQL = f"""WITH {_LATEST_SQL}
SELECT path, content FROM latest WHERE regexp_matches(path, '^/landing/periodicals/[^/._][^/]*$')"""
SCAN_NESTED_SQL = f"""WITH {_LATEST_SQL}
SELECT path, content FROM latest
WHERE starts_with(path, '/landing/proceedings/') AND len(string_split(path, '/')) = 5
  AND string_split(path, '/')[5] = string_split(path, '/')[4] || '.xml'"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing path: deliveries, distinct contents, first and last arrival, current delivery.

    Contents are compared by length and SHA-256, so only 40-odd bytes per delivery
    reach the shuffle instead of the file bytes.
    """
    vf = volume_files(spark, data_dir)
    digest = F.struct(F.col("length"), F.sha2(F.col("content"), 256))
    return vf.groupBy("path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(digest).alias("distinct_contents"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.max(F.struct("received_at", "delivery_id"))["delivery_id"].alias("current_delivery_id"),
    )


DELIVERY_AUDIT_SQL = """SELECT path, count(*)::BIGINT AS deliveries, count(DISTINCT content)::BIGINT AS distinct_contents,
  min(received_at) AS first_received, max(received_at) AS last_received,
  arg_max(delivery_id, struct_pack(r := received_at, d := delivery_id)) AS current_delivery_id
FROM volume_files GROUP BY path"""


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article record of both archives, with an error for malformed ones."""
    proceedings, periodicals = ing.both_archives(volume_files(spark, data_dir))
    return ing.extract_records(proceedings).unionByName(
        ing.extract_records(periodicals)
    )


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records with tag-like spans, newlines and double quotes removed."""
    recs = extract_records(spark, data_dir)
    return recs.where(F.col("error").isNull()).select(*KEY, strip_markup_col(F.col("record")).alias("cleaned"))


# ---------------------------------------------------------------- headers

def _file_headers(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return ing.file_headers(_archive(spark, data_dir, kind), kind)


def proceedings_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per proceedings file with a header record: venue, acronym, year_text, publisher, sponsor."""
    h = _file_headers(spark, data_dir, ing.PROCEEDINGS).where(F.col("header_count") > 0)
    return h.select("source_file", *[F.col("header")[c].alias(c) for c in
                                      ("venue", "acronym", "year_text", "publisher", "sponsor")])


def proceedings_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per proceedings file with a header record: its venue name."""
    return proceedings_header(spark, data_dir).select("source_file", "venue")


def periodical_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per periodical file with a journal record: venue, acronym, publisher, sponsor."""
    h = _file_headers(spark, data_dir, ing.PERIODICALS).where(F.col("header_count") > 0)
    return h.select("source_file", *[F.col("header")[c].alias(c) for c in ("venue", "acronym", "publisher", "sponsor")])


def periodical_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per periodical file: the issue year text from its copyright records, and its year."""
    files = _archive(spark, data_dir, ing.PERIODICALS)
    year_text = ing.issue_year(F.col("content"))
    return files.select(F.col("path").alias("source_file"), year_text.alias("year_text")).withColumn(
        "year", leading_int(F.col("year_text"))
    )


def last_header_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of both archives with two or more header records, and their merged header."""
    both = _file_headers(spark, data_dir, ing.PROCEEDINGS).unionByName(
        _file_headers(spark, data_dir, ing.PERIODICALS)
    )
    return both.where(F.col("header_count") >= 2).select(
        "source_file", "header_count", *[F.col("header")[c].alias(c) for c in ("venue", "acronym", "publisher", "sponsor")]
    )


# ---------------------------------------------------------------- article tables

def _stored_with_quarantine(quarantined: DataFrame, name: str) -> DataFrame:
    """Publish one pass of ``ingest_quarantined`` as a new snapshot of table ``name``,
    partitioned by status (articles and quarantined records), and read back the
    articles; the quarantine is ``quarantined_records`` of the same snapshot."""
    spark = quarantined.sparkSession
    path = article_table_dir(spark, name)
    write_snapshot(quarantined, path, (ing.STATUS,))
    return ing.accepted(read_snapshot(spark, path))


def ingest_proceedings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proceedings archive as the typed article table, stored as a new snapshot
    together with its quarantined malformed records."""
    kind = ing.PROCEEDINGS
    return _stored_with_quarantine(ing.ingest_quarantined(_archive(spark, data_dir, kind), kind),
                                   "proceedings_articles")


def ingest_periodicals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periodicals archive as the typed article table, stored as a new snapshot
    together with its quarantined malformed records."""
    kind = ing.PERIODICALS
    return _stored_with_quarantine(ing.ingest_quarantined(_archive(spark, data_dir, kind), kind),
                                   "periodical_articles")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed article records of both archives: source_file, article_pos, error."""
    return ing.rejects_of_deliveries(volume_files(spark, data_dir))


def ingest_recover_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields salvaged from the malformed records of both archives, one row per record
    found in a broken slice: source_file, article_pos, piece_pos, then the typed
    article columns."""
    return ing.recovered_of_deliveries(volume_files(spark, data_dir))


def ingest_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proceedings articles with pages and full text inherited from earlier records."""
    return ing.ingest(_archive(spark, data_dir, ing.PROCEEDINGS), ing.PROCEEDINGS, carry=True)


def ingest_limit_files(spark: SparkSession, data_dir: str, max_files: int = 0) -> DataFrame:
    """Proceedings articles of the first ``max_files`` files by path; 0 reads all."""
    files = dl.limit_files(dl.nested_archive(volume_files(spark, data_dir)), max_files)
    return ing.ingest(dl.repair(spread_files(files)), ing.PROCEEDINGS)


def write_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both archives' articles stored as one snapshot partitioned by year, read back.

    Rows are gathered by year before the write, large years in several parts, so the number
    of files follows the amount of data.
    """
    by_year = articles(spark, data_dir).hint("rebalance", "year")
    return _stored(by_year, "articles", partition_by=("year",)).select(*TYPED_COLUMNS)


# ---------------------------------------------------------------- article fields

def _fields(spark: SparkSession, data_dir: str, *cols) -> DataFrame:
    return articles(spark, data_dir).select(*KEY, *cols)


def article_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir, "article_id", "url", "doi")


def full_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir, "title")


def page_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir, "page_count", "page_start", "page_end")


def article_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir, "article_type")


def abstract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir, "abstract")


def trim_front_matter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir, "full_text")


def attach_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir, "article_id", "venue", "acronym", "year_text", "year", "publisher", "sponsor")


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir, flat.keywords_text(F.col("keywords")).alias("keywords"))


def author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir, flat.author_names(F.col("authors")).alias("authors"))


def author_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir, flat.author_ids(F.col("authors")).alias("author_ids"))


def author_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir, flat.author_affiliations(F.col("authors")).alias("author_instituions"))


def article_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per author of every article, in order, with the delivered texts."""
    arts = articles(spark, data_dir).select(*KEY, F.posexplode("authors").alias("author_pos", "au"))
    return arts.select(
        *KEY, F.col("author_pos").cast("int").alias("author_pos"),
        *[F.col("au")[c].alias(c) for c in ("first_name", "last_name", "person_id", "affiliation")],
    )


def author_publication_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, venues and years per author id over both archives, to spot prolific authors."""
    return authors.publication_counts(articles(spark, data_dir))


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that each pair of authors wrote together over both archives, to map research groups."""
    return authors.coauthor_pairs(articles(spark, data_dir))


def article_keyword_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per author keyword of every article, in order."""
    arts = articles(spark, data_dir).select(*KEY, F.posexplode("keywords").alias("kw_pos", "keyword"))
    return arts.select(*KEY, F.col("kw_pos").cast("int").alias("kw_pos"), "keyword")


# ---------------------------------------------------------------- flat rendering

def to_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both archives rendered as the nineteen-column flat text table."""
    return flat.to_flat(articles(spark, data_dir))


def flat_export_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proceedings articles rendered as the nineteen-column flat text table."""
    return flat.to_flat(ing.ingest(_archive(spark, data_dir, ing.PROCEEDINGS), ing.PROCEEDINGS))


def review_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one corpus a literature review searches: both archives and the older flat table, each
    article once, stored as a table that replaces the previous one."""
    parsed = flat.to_flat(articles(spark, data_dir), keep=tuple(KEY)).withColumnRenamed("source_file", "file")
    parsed = parsed.withColumns({"row": F.col("article_pos").cast("bigint"), "origin": F.lit("archive")})
    older = legacy(spark, data_dir, ordered=True).select("*", "stored_order.*").withColumn("origin", F.lit("legacy"))
    columns = [*FLAT_COLUMNS, *PLACE]
    candidates = materialise(parsed.select(*columns)).union(older.select(*columns))
    return _stored(one_row_per_article(candidates, "archive"), "review_corpus")


def same_work_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles of the review corpus stored under different ids that may be one work, by DOI or title,
    so that a review counts each study once."""
    shown = ["article_ids", "title", "dois", "publication_year", "publication_venue", "authors", "origin"]
    return works.same_work_groups(review_corpus(spark, data_dir).select(*shown))


def remove_inherited_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older flat table without full text that articles inherited from an earlier one, stored as
    a table of its own, so that searches over it give no false hits."""
    return _stored(without_inherited_text(legacy(spark, data_dir, ordered=True)), "flat_without_inherited_text")


def reconcile_with_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article id on either side: row counts, and the differing flat columns when
    each side holds the id exactly once.

    Each side is first reduced to one row per id (partial aggregation in each task),
    so the full outer join moves one row per id and side. The long text columns are
    compared by SHA-256 digest, so no article text is shuffled.
    """
    others = [c for c in FLAT_COLUMNS if c != "article_ids"]
    long_text = {"title", "abstracts", "full_text", "keywords", "authors", "author_instituions", "author_ids"}

    def per_id(df: DataFrame, n: str, row: str) -> DataFrame:
        values = [F.sha2(F.col(c), 256).alias(c) if c in long_text else F.col(c) for c in others]
        return df.groupBy("article_ids").agg(
            F.count(F.lit(1)).alias(n), F.any_value(F.struct(*values)).alias(row)
        )

    left = per_id(to_flat(spark, data_dir), "archive_rows", "a")
    right = per_id(legacy(spark, data_dir), "legacy_rows", "l")
    joined = left.join(right, "article_ids", "full_outer")
    a_n = F.coalesce(F.col("archive_rows"), F.lit(0))
    l_n = F.coalesce(F.col("legacy_rows"), F.lit(0))
    diffs = F.array_compact(
        F.array(*[F.when(~F.col("a")[c].eqNullSafe(F.col("l")[c]), F.lit(c)) for c in others])
    )
    return joined.select(
        "article_ids",
        a_n.alias("archive_rows"),
        l_n.alias("legacy_rows"),
        F.when((a_n == 1) & (l_n == 1), diffs).alias("differing"),
    )


# ---------------------------------------------------------------- search of typed articles

def search_typed(articles_df: DataFrame, terms: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed articles hit by any term: key, article_id, ``keep``, score, included_keywords."""
    extra = [c for c in keep if c not in ("title", "full_text", "abstract", "keywords")]
    narrow = articles_df.select(*KEY, "article_id", "title", "full_text", "abstract", "keywords", *extra)
    hits = TermHits(narrow, terms, typed_fields(narrow))
    return hits.matches().select(
        *KEY, "article_id", *keep, hits.score().alias("score"), hits.matched_terms().alias("included_keywords")
    )


def search_typed_articles(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """Keyword search of both archives' typed articles, with score and matched terms."""
    return search_typed(articles(spark, data_dir), term_list(term_files(spark, data_dir), terms))


def suggest_terms(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """Author keywords that archive articles matching a topic list bear, with how typical each is
    of them, as candidates for the list."""
    return suggestions.suggest_terms(articles(spark, data_dir), term_list(term_files(spark, data_dir), terms))


def find_missed_articles(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """Archive articles that a topic list misses, with how much their wording resembles that of the
    articles it finds, so that a review overlooks little."""
    return missed_articles(articles(spark, data_dir), term_list(term_files(spark, data_dir), terms))


# ---------------------------------------------------------------- the archive over time

def article_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each archived article with the time it was current, stored as a table.

    ``operators.history.valid_at`` selects the articles as they stood at any time, so that a
    review's search can be repeated as of its date.
    """
    return _stored(article_versions(volume_files(spark, data_dir)), "article_history")


def update_search(spark: SparkSession, data_dir: str, since: str = "2025-01-01 00:00:00", terms: str = TOPICS) -> DataFrame:
    """Archive articles that match a topic list now but did not at ``since`` (UTC), when the
    review was last searched."""
    moment = F.to_timestamp(F.lit(f"{since}Z"))
    both = articles_now_and_then(volume_files(spark, data_dir), moment)
    words = term_list(term_files(spark, data_dir), terms)
    found = new_matches(materialise(search_typed(both, words, keep=("title", "now", "then"))))
    return found.select(*KEY, "article_id", "title", "score", "included_keywords")


# ---------------------------------------------------------------- incremental ingest

def _new_article_table(spark: SparkSession, job: str) -> "MaintainedTable":
    from litsearch.config import run_dir
    from litsearch.operators.upsert import MaintainedTable

    return MaintainedTable(run_dir(spark, job))


def _received_cutoffs(deliveries: DataFrame, parts: int) -> list:
    """``parts - 1`` received_at values splitting the deliveries into arrival ranges."""
    if parts <= 1:
        return []
    probs = [i / parts for i in range(1, parts)]
    row = deliveries.agg(F.percentile_approx(F.col("received_at").cast("double"), probs).alias("q")).first()
    return sorted(set(row.q or []))


def _in_range(lo, hi):
    t = F.col("received_at").cast("double")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (t > F.lit(lo))
    if hi is not None:
        cond = cond & (t <= F.lit(hi))
    return cond


def ingest_upsert_deliveries(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Apply the deliveries in arrival order, in ``batches`` consecutive arrival ranges,
    to an article table kept by file; return the final table."""
    from litsearch.operators.upsert import apply_deliveries, read_maintained

    vf = volume_files(spark, data_dir)
    table = _new_article_table(spark, "upsert")
    bounds = [None, *_received_cutoffs(vf, batches), None]
    for lo, hi in zip(bounds, bounds[1:]):
        apply_deliveries(vf.where(_in_range(lo, hi)), [(table, lambda a: a)], table)
    return read_maintained(spark, table, TYPED_COLUMNS)


def ingest_resume(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """An interrupted ingest resumed: a first run applies deliveries received up to
    ``cutoff`` (default: the median arrival), a second applies only those not yet
    applied, and a repeat of the second changes nothing."""
    from litsearch.operators.upsert import apply_deliveries, read_maintained

    vf = volume_files(spark, data_dir)
    table = _new_article_table(spark, "resume")
    if cutoff is None:
        first_part = vf.where(_in_range(None, (_received_cutoffs(vf, 2) or [None])[0]))
    else:
        first_part = vf.where(F.col("received_at") <= F.to_timestamp(F.lit(cutoff)))
    apply_deliveries(first_part, [(table, lambda a: a)], table)
    apply_deliveries(vf, [(table, lambda a: a)], table)
    apply_deliveries(vf, [(table, lambda a: a)], table)
    return read_maintained(spark, table, TYPED_COLUMNS)


def ingest_stream_deliveries(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """volume_files read as a stream and applied batch by batch; the final article table."""
    from litsearch.config import run_dir
    from litsearch.operators.upsert import read_maintained
    from litsearch.plans.tables import table_path
    from litsearch.streaming.deliveries import start_ingest

    table = _new_article_table(spark, "stream")
    quarantine = _new_article_table(spark, "stream-quarantine")
    q = start_ingest(spark, table_path(data_dir, "volume_files"), table, run_dir(spark, "stream-checkpoint"),
                     files_per_batch=files_per_batch, quarantine=quarantine)
    q.awaitTermination()
    return read_maintained(spark, table, TYPED_COLUMNS)


def standing_search_stream(spark: SparkSession, data_dir: str, terms: str = TOPICS) -> DataFrame:
    """A standing keyword search kept by file as deliveries stream in; final matches."""
    from litsearch.config import run_dir
    from litsearch.operators.upsert import read_maintained
    from litsearch.plans.tables import table_path
    from litsearch.streaming.deliveries import start_ingest

    words = term_list(term_files(spark, data_dir), terms)
    table = _new_article_table(spark, "standing")
    matches = _new_article_table(spark, "standing-matches")
    q = start_ingest(spark, table_path(data_dir, "volume_files"), table, run_dir(spark, "standing-checkpoint"),
                     matches=(matches, lambda a: search_typed(a, words)))
    q.awaitTermination()
    return read_maintained(spark, matches, [*KEY, "article_id", "score", "included_keywords"])
