"""Ingest: delivered archive files -> typed article table.

Per file, the header records (``proceeding_rec`` or ``journal_rec``, and ``ccc`` for
journal issues) are read on the file row, so every article of the file gets them
without a join or shuffle. The file's ``article_rec`` slices are then exploded with
their 0-based position and parsed in a chain of projections:

1. each record is parsed once for all its values (``functions.elements``); a body that is
   a single CDATA section is taken as it stands, so the parser never sees it;
2. records that are not well-formed become rejects;
3. the values of the others become the typed columns.

Everything stays in one stage with no exchange, except the opt-in carry-forward,
which needs a window per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litsearch.functions import elements
from litsearch.functions import xml as X
from litsearch.functions.rows import keep_rows
from litsearch.functions.text import leading_int, strict_int
from litsearch.schema import TYPED_COLUMNS
from litsearch.sources.deliveries import (
    PERIODICALS_ROOT, PROCEEDINGS_ROOT, flat_archive, in_flat_layout, in_nested_layout, latest_deliveries,
    nested_archive, repair,
)
from litsearch.sources.splits import spread_files

PROCEEDINGS = "proceedings"
PERIODICALS = "periodicals"

REJECT_MESSAGE = "record is not well-formed XML after repair"

# First publisher_name inside the first publisher; first sponsor_name inside the first sponsor_rec.
_PUBLISHER = "publisher/publisher_name"
_SPONSOR = "sponsor_rec/sponsor_name"
_YEAR = "copyright_holder/copyright_holder_year"
#: The elements whose values make up a file's header, the header record first.
_HEADER_PATHS = {
    PROCEEDINGS: {"proceeding_rec": ["proc_desc", "proc_title", "proc_subtitle", "acronym", "copyright_year", _PUBLISHER, _SPONSOR]},
    PERIODICALS: {"journal_rec": ["journal_name", "journal_abbr", _PUBLISHER, _SPONSOR], "ccc": [_YEAR]},
}


# ---------------------------------------------------------------- archives

def archive(deliveries: DataFrame, kind: str) -> DataFrame:
    """Latest delivery of each file of one layout, repaired: (path, content text).

    The files are spread over more tasks first where the session asks for it (see
    ``sources.splits``), because parsing dominates the cost of ingest.
    """
    if kind == PROCEEDINGS:
        files = nested_archive(deliveries)
    elif kind == PERIODICALS:
        files = flat_archive(deliveries)
    else:
        raise ValueError(f"unknown archive kind {kind!r}")
    return repair(spread_files(files))


# ---------------------------------------------------------------- headers

def _longer_than(text: Column, n: int) -> Column:
    return F.length(text) > n


def _last_value(headers: Column, field: str) -> Column:
    """Of several header records, the last value of ``field`` that is not NULL."""
    return F.try_element_at(F.array_compact(F.transform(headers, lambda h: h[field])), F.lit(-1))


def proceedings_headers(values: Column) -> Column:
    """Every well-formed ``proceeding_rec`` of a file as a struct, in document order.

    venue is proc_desc, then ' on ' and proc_title if that has more than one
    character, else proc_subtitle under the same test; acronym needs more than one
    character; publisher is the first publisher_name in the first publisher; sponsor
    the first sponsor_name in the sponsor_rec.
    """
    def one(v: Column) -> Column:
        desc, title, sub = v[0], v[1], v[2]
        suffix = F.coalesce(
            F.when(_longer_than(title, 1), F.concat(F.lit(" on "), title)),
            F.when(_longer_than(sub, 1), F.concat(F.lit(" on "), sub)),
            F.lit(""),
        )
        acronym = v[3]
        return F.struct(
            F.when(desc.isNotNull(), F.concat(desc, suffix)).alias("venue"),
            F.when(_longer_than(acronym, 1), acronym).alias("acronym"),
            v[4].alias("year_text"),
            v[5].alias("publisher"),
            v[6].alias("sponsor"),
        )

    return F.transform(values, one)


def journal_headers(values: Column) -> Column:
    """Every well-formed ``journal_rec`` of a file as a struct, in document order."""
    def one(v: Column) -> Column:
        abbr = v[1]
        return F.struct(
            v[0].alias("venue"),
            F.when(_longer_than(abbr, 1), abbr).alias("acronym"),
            v[2].alias("publisher"),
            v[3].alias("sponsor"),
        )

    return F.transform(values, one)


def issue_year(content: Column) -> Column:
    """Year text of a journal issue: of all ``ccc`` elements anywhere in the file, the
    last whose first copyright_holder holds a copyright_holder_year; NULL if none."""
    return _last_year(elements.values(content, "ccc", [_YEAR]))


def _last_year(values: Column) -> Column:
    return F.try_element_at(F.array_compact(F.transform(values, lambda v: v[0])), F.lit(-1))


def merge_headers(headers: Column, fields: list[str]) -> Column:
    """Per field, the last value that passed its test; NULL when none did."""
    return F.struct(*[_last_value(headers, f).alias(f) for f in fields])


def merged_header(headers: Column, parts: Column, kind: str) -> Column:
    """The merged header of one file: venue, acronym, year_text, publisher, sponsor.

    ``headers`` are its header records, bound to a column so that they are rendered once for all
    five fields, and ``parts`` what the file holds.
    """
    if kind == PROCEEDINGS:
        return merge_headers(headers, ["venue", "acronym", "year_text", "publisher", "sponsor"])
    merged = merge_headers(headers, ["venue", "acronym", "publisher", "sponsor"])
    return F.struct(
        merged["venue"].alias("venue"),
        merged["acronym"].alias("acronym"),
        _last_year(parts["ccc"]).alias("year_text"),
        merged["publisher"].alias("publisher"),
        merged["sponsor"].alias("sponsor"),
    )


def with_header(files: DataFrame, kind: str) -> DataFrame:
    """Add ``__header``, the merged header, and ``__records``, the markup of every article record, to
    (path, content) file rows."""
    tag = next(iter(_HEADER_PATHS[kind]))
    read = files.withColumn("__parts", elements.parts(F.col("content"), _HEADER_PATHS[kind], "article_rec"))
    rendered = proceedings_headers if kind == PROCEEDINGS else journal_headers
    headed = read.withColumn("__headers", rendered(F.col("__parts")[tag]))
    return headed.withColumns({
        "__header": merged_header(F.col("__headers"), F.col("__parts"), kind),
        "__records": F.col("__parts.records"),
    }).drop("__headers", "__parts")


def header_count(content: Column, kind: str) -> Column:
    tag = "proceeding_rec" if kind == PROCEEDINGS else "journal_rec"
    return F.size(elements.slices(content, tag))


def file_headers(files: DataFrame, kind: str) -> DataFrame:
    """(source_file, header struct, header_count) per archive file."""
    return with_header(files, kind).select(
        F.col("path").alias("source_file"),
        F.col("__header").alias("header"),
        header_count(F.col("content"), kind).cast("int").alias("header_count"),
    )


# ---------------------------------------------------------------- records

def records(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``article_rec`` slice: source_file, article_pos (0-based), record.

    ``files`` may come from ``with_header``, which has cut the records out already.
    """
    found = F.col("__records") if "__records" in files.columns else elements.slices(F.col("content"), "article_rec")
    return files.select(
        F.col("path").alias("source_file"),
        *keep,
        F.posexplode(found).alias("article_pos", "record"),
    ).withColumn("article_pos", F.col("article_pos").cast("int"))


def checked_records(recs: DataFrame) -> DataFrame:
    """Add what each record says (``__read``, see ``elements.article``) and ``valid``, whether it
    is well-formed."""
    return recs.withColumn("__read", elements.article(F.col("record"))).withColumn("valid", F.col("__read.valid"))


def extract_records(files: DataFrame) -> DataFrame:
    """Every record of every file: source_file, article_pos, record, error (NULL if fine)."""
    checked = checked_records(records(files))
    return checked.select(
        "source_file", "article_pos", "record", F.when(~F.col("valid"), F.lit(REJECT_MESSAGE)).alias("error")
    )


def rejects(files: DataFrame) -> DataFrame:
    """Records that are not well-formed after repair: source_file, article_pos, error."""
    checked = checked_records(records(files))
    return keep_rows(checked.select("source_file", "article_pos", "valid"), ~F.col("valid")).select(
        "source_file", "article_pos", F.lit(REJECT_MESSAGE).alias("error")
    )


def parsed_records(checked: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Well-formed records with what they say.

    With ``keep_invalid`` every record stays: a malformed one has no values, keeps
    ``valid`` false and its markup in ``__rejected_record``, so one pass yields both the
    articles and the records to quarantine.
    """
    if not keep_invalid:
        return checked.where("valid").drop("record", "valid")
    return checked.withColumn("__rejected_record", F.when(~F.col("valid"), F.col("record"))).drop("record")


def _field(name: str) -> Column:
    return F.col("__read")[name]


def _present(name: str) -> Column:
    return _field(name).isNotNull()


def full_title(title: Column, subtitle: Column) -> Column:
    """Title, then ': ' and the subtitle whenever a subtitle element exists."""
    return F.when(subtitle.isNotNull() & title.isNotNull(), F.concat(title, F.lit(": "), subtitle)).otherwise(title)


def page_count(pages: Column, start: Column, end: Column) -> Column:
    """Explicit pages text, else end minus start (no +1) when both are integers."""
    diff = F.try_subtract(strict_int(end), strict_int(start)).cast("string")
    return F.when(pages.isNotNull(), pages).when(start.isNotNull() & end.isNotNull(), diff)


def trim_front_matter(body: Column, title: Column, abstract_raw: Column) -> Column:
    """Cut the repeated title and abstract from the front of a stripped body.

    The cut starts at the first upper-case 'INTRODUCTION' (even inside a word), else
    after as many characters as title and abstract hold together; a body no longer
    than the cut is kept whole. Results under 2 characters are NULL.
    """
    found = F.instr(body, "INTRODUCTION")
    start = F.when(found > 0, found - 1).otherwise(
        F.coalesce(F.length(title), F.lit(0)) + F.coalesce(F.length(abstract_raw), F.lit(0))
    )
    cut = F.when(F.length(body) > start, body.substr(start + 1, F.length(body))).otherwise(body)
    return F.when(F.length(cut) >= 2, cut)


def article_fields(parsed: DataFrame) -> DataFrame:
    """Typed article columns from parsed records (header columns are added later)."""
    title = full_title(_field("title"), _field("subtitle"))
    abstract_raw = _field("abstract")
    has_fulltext = _field("has_fulltext")
    base = [c for c in parsed.columns if c != "__read"]
    return parsed.select(
        *base,
        _field("article_id").alias("article_id"),
        title.alias("title"),
        _field("doi").alias("doi"),
        _field("url").alias("url"),
        _field("article_type").alias("article_type"),
        _field("keywords").alias("keywords"),
        F.when(F.length(abstract_raw) >= 2, abstract_raw).alias("abstract"),
        _field("authors").alias("authors"),
        page_count(_field("pages"), _field("page_from"), _field("page_to")).alias("page_count"),
        _field("page_from").alias("page_start"),
        _field("page_to").alias("page_end"),
        F.when(has_fulltext, trim_front_matter(_field("body"), title, abstract_raw)).alias("full_text"),
        # Presence of the elements behind the four inherited columns (carry-forward).
        F.struct(
            (_present("pages") | (_present("page_from") & _present("page_to"))).alias("page_count"),
            _present("page_from").alias("page_start"),
            _present("page_to").alias("page_end"),
            has_fulltext.alias("full_text"),
        ).alias("__has"),
    )


INHERITED = ["page_count", "page_start", "page_end", "full_text"]


INHERITED_SUFFIX = "__inherited"


def carry_forward(articles: DataFrame, suffix: str = "") -> DataFrame:
    """Each of the four inherited columns takes the value of the nearest earlier record
    of the same file whose element was present, even if that value is NULL.

    With ``suffix``, the inherited values go to new columns ``<column><suffix>``, set
    only where the record lacks the element, and the record's own values stay.
    """
    w = Window.partitionBy("source_file").orderBy("article_pos").rowsBetween(Window.unboundedPreceding, 0)
    filled = {
        c: F.last(F.when(F.col("__has")[c], F.struct(F.col(c).alias("v"))), ignorenulls=True).over(w)["v"]
        for c in INHERITED
    }
    if not suffix:
        return articles.withColumns(filled)
    return articles.withColumns({c + suffix: F.when(~F.col("__has")[c], v) for c, v in filled.items()})


def ingest(files: DataFrame, kind: str, carry: bool = False, both: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed article table of repaired archive files ``(path, content)``.

    One row per well-formed article record, keyed by (source_file, article_pos), with
    the file's merged header. ``carry`` fills pages and full text from earlier records
    of the file, as older output did. ``both`` keeps the record's own values and adds
    what carry-forward would put in their place, so one parse serves both readings
    (see ``choose_inherited``). Columns of ``files`` named in ``keep`` follow the typed ones.
    """
    headed = with_header(files.select("path", "content", *keep), kind)
    recs = records(headed, keep=("__header", *keep))
    articles = article_fields(parsed_records(checked_records(recs)))
    if carry:
        articles = carry_forward(articles)
    elif both:
        articles = carry_forward(articles, INHERITED_SUFFIX)
        extra = tuple(F.col("__has")[c].alias(f"{c}__present") for c in INHERITED) + tuple(
            F.col(c + INHERITED_SUFFIX) for c in INHERITED)
        return _typed_columns(articles, extra=extra)
    return _typed_columns(articles, extra=tuple(F.col(c) for c in keep)).select(*TYPED_COLUMNS, *keep)


def choose_inherited(both: DataFrame, carry: bool) -> DataFrame:
    """The typed table from ``ingest(..., both=True)`` output: the records' own values,
    or with ``carry`` the inherited ones where a record lacks the element."""
    if not carry:
        return both.select(*TYPED_COLUMNS)
    return both.select(*[
        F.when(F.col(f"{c}__present"), F.col(c)).otherwise(F.col(c + INHERITED_SUFFIX)).alias(c)
        if c in INHERITED else F.col(c)
        for c in TYPED_COLUMNS
    ])


def _typed_columns(articles: DataFrame, keys: tuple[str, ...] = ("source_file", "article_pos"),
                   extra: tuple[Column, ...] = ()) -> DataFrame:
    """Article fields with the header columns spread out, in table order, then ``extra``."""
    h = F.col("__header")
    return articles.select(
        *keys,
        "article_id",
        "title",
        "doi",
        "url",
        h["year_text"].alias("year_text"),
        leading_int(h["year_text"]).alias("year"),
        h["acronym"].alias("acronym"),
        h["venue"].alias("venue"),
        "article_type",
        "keywords",
        "abstract",
        "authors",
        "page_count",
        "page_start",
        "page_end",
        "full_text",
        h["publisher"].alias("publisher"),
        h["sponsor"].alias("sponsor"),
        *extra,
    )


STATUS = "status"
OK_STATUS = "ok"
REJECTED_STATUS = "rejected"
QUARANTINE_COLUMNS = ["error", "record"]


def ingest_quarantined(files: DataFrame, kind: str, carry: bool = False) -> DataFrame:
    """Every article record of the files in one pass: the typed article columns, then
    ``error`` and ``record`` (the markup of a malformed record) and ``status``, 'ok'
    for articles and 'rejected' for records to quarantine (their typed columns NULL
    apart from the key and header).

    Writing this partitioned by ``status`` stores the articles and the quarantine
    together, from one read and parse of the files; readers of either side prune to
    their partition.
    """
    headed = with_header(files.select("path", "content"), kind)
    recs = records(headed, keep=("__header",))
    articles = article_fields(parsed_records(checked_records(recs), keep_invalid=True))
    if carry:
        articles = carry_forward(articles)
    ok = F.col("valid")
    return _typed_columns(
        articles,
        extra=(
            F.when(~ok, F.lit(REJECT_MESSAGE)).alias("error"),
            F.col("__rejected_record").alias("record"),
            F.when(ok, F.lit(OK_STATUS)).otherwise(F.lit(REJECTED_STATUS)).alias(STATUS),
        ),
    )


def accepted(quarantined: DataFrame) -> DataFrame:
    """The article rows of ``ingest_quarantined`` output, as the typed table."""
    return quarantined.where(F.col(STATUS) == OK_STATUS).select(*TYPED_COLUMNS)


def quarantined_records(quarantined: DataFrame) -> DataFrame:
    """The rejected records of ``ingest_quarantined`` output: key, error and markup."""
    return quarantined.where(F.col(STATUS) == REJECTED_STATUS).select("source_file", "article_pos", *QUARANTINE_COLUMNS)


def both_archives(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired (path, content) files of the proceedings and periodicals archives.

    The latest delivery of each path is chosen once for both layouts, so the size
    check of the superseded deliveries runs once.
    """
    path = F.col("path")
    nested = in_nested_layout(path, PROCEEDINGS_ROOT)
    flat = in_flat_layout(path, PERIODICALS_ROOT)
    latest = latest_deliveries(deliveries.where(nested | flat)).select("path", "content")
    return (
        repair(spread_files(latest.where(nested))),
        repair(spread_files(latest.where(flat))),
    )


def ingest_each(deliveries: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Typed articles of every delivery in either archive layout, superseded ones too, with the
    delivery's columns ``keep``."""
    path, columns = F.col("path"), ["path", "content", *keep]
    nested = deliveries.where(in_nested_layout(path, PROCEEDINGS_ROOT)).select(*columns)
    flat = deliveries.where(in_flat_layout(path, PERIODICALS_ROOT)).select(*columns)
    return ingest(repair(spread_files(nested)), PROCEEDINGS, keep=keep).unionByName(
        ingest(repair(spread_files(flat)), PERIODICALS, keep=keep))


def ingest_deliveries(deliveries: DataFrame, carry: bool = False) -> DataFrame:
    """Typed articles of both archives of a delivery table."""
    proceedings, periodicals = both_archives(deliveries)
    return ingest(proceedings, PROCEEDINGS, carry).unionByName(ingest(periodicals, PERIODICALS, carry))


def rejects_of_deliveries(deliveries: DataFrame) -> DataFrame:
    proceedings, periodicals = both_archives(deliveries)
    return rejects(proceedings).unionByName(rejects(periodicals))


# ---------------------------------------------------------------- salvage of broken records

# Where a record starts: a broken record that lost its end tag runs on into the next.
_RECORD_START = r"(?=<article_rec[\s/>])"
_SCALAR_TAGS = ["article_id", "title", "subtitle", "url", "doi_number", "page_from", "page_to", "pages", "abstract"]
_AUTHOR_TAGS = ["first_name", "last_name", "person_id", "affiliation"]


def _lenient_element(slice_: Column, tag: str) -> Column:
    """A well-formed ``tag`` element for one slice: the slice itself when it parses,
    else the element rebuilt around the slice's text with any markup in it dropped,
    as a recovering parser reads it. '' for an empty slice (no element)."""
    inner = F.regexp_extract(slice_, rf"(?s)^<{tag}(?:\s[^>]*?)?>(.*)</{tag}\s*>$", 1)
    text = F.regexp_replace(F.regexp_replace(inner, r"<[^>]*>?", ""), "<", "&lt;")
    rebuilt = F.concat(F.lit(f"<{tag}>"), text, F.lit(f"</{tag}>"))
    return F.when(slice_ == "", F.lit("")).when(X.is_well_formed(slice_), slice_).otherwise(rebuilt)


def _joined_elements(text: Column, tag: str, rebuild) -> Column:
    return F.array_join(F.transform(X.element_slices(text, tag), rebuild), "")


def salvaged_record(piece: Column) -> Column:
    """A well-formed article record holding what can be read from a broken one.

    Every field element the ingest reads is taken on its own: the first of each
    scalar field, every ``article_type``, ``kw`` and ``au`` (each author's name parts,
    id and affiliation again one by one) and the first ``ft_body``. A broken element
    keeps its text; one that cannot be found at all is lost.
    """
    scalars = [_lenient_element(X.first_element(piece, t), t) for t in _SCALAR_TAGS]
    types = F.array_join(
        F.filter(X.element_slices(piece, "article_type"), lambda s: X.is_well_formed(s)), ""
    )
    kws = _joined_elements(piece, "kw", lambda s: _lenient_element(s, "kw"))
    authors = _joined_elements(
        piece, "au",
        lambda s: F.concat(F.lit("<au>"), *[_lenient_element(X.first_element(s, t), t) for t in _AUTHOR_TAGS],
                           F.lit("</au>")),
    )
    body = F.when(
        F.instr(piece, "<fulltext") > 0,
        F.concat(F.lit("<fulltext>"), _lenient_element(X.first_element(piece, "ft_body"), "ft_body"),
                 F.lit("</fulltext>")),
    ).otherwise(F.lit(""))
    return F.concat(
        F.lit("<article_rec>"), *scalars, types,
        F.lit("<keywords>"), kws, F.lit("</keywords>"),
        F.lit("<authors>"), authors, F.lit("</authors>"),
        body, F.lit("</article_rec>"),
    )


def recover_broken(files: DataFrame, kind: str) -> DataFrame:
    """Articles salvaged from the records that are not well-formed after repair.

    A broken slice is cut where another record starts inside it (a record that lost
    its end tag swallows the next), and each piece is rebuilt by ``salvaged_record``
    and read by the usual field rules with the file's header. Key: (source_file,
    article_pos of the broken slice, piece_pos within it, 0 for the broken record).
    Only broken slices are touched, so the cost is proportional to them.
    """
    headed = with_header(files.select("path", "content"), kind)
    checked = checked_records(records(headed, keep=("__header",)))
    broken = keep_rows(checked.select("source_file", "article_pos", "__header", "record", "valid"), ~F.col("valid"))
    pieces = broken.select(
        "source_file", "article_pos", "__header",
        F.posexplode(F.split(F.col("record"), _RECORD_START, -1)).alias("piece_pos", "piece"),
    ).where(F.col("piece") != "")
    rebuilt = pieces.select(
        "source_file", "article_pos", F.col("piece_pos").cast("int").alias("piece_pos"), "__header",
        salvaged_record(F.col("piece")).alias("record"),
    )
    articles = article_fields(parsed_records(checked_records(rebuilt)))
    return _typed_columns(articles, keys=("source_file", "article_pos", "piece_pos"))


def recovered_of_deliveries(deliveries: DataFrame) -> DataFrame:
    proceedings, periodicals = both_archives(deliveries)
    return recover_broken(proceedings, PROCEEDINGS).unionByName(recover_broken(periodicals, PERIODICALS))
