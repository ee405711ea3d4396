"""Saved search requests: validation and batch execution.

A request names a source (the flat legacy table, or a landing folder to ingest), an
optional keyword list, an optional year range and at most one venue list. Requests are
small; the article tables they search are not, so execution is organised around scans
of the article tables, not around requests:

- all requests over the same source are answered from one scan of its texts, which finds once a
  row how it scores in each named keyword list, and whether its venue is in each named venue list;
- each row then gives an id and a score for every plain request that it meets, and these are
  summed by request;
- for id-based requests (``by_id``) the last matching row's score is kept by article id and keyword
  list, and joined back to the rows, texts left out.

Lists and requests are constants of the plan, so the plan is the same for any number.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litsearch.functions.text import leading_int
from litsearch.operators.joins import join_keys, materialise
from litsearch.operators.keywords import TermHits, flat_fields
from litsearch.operators.venues import is_conference, is_journal
from litsearch.sources.terms import read_terms

#: The source that is the stored flat table; any other is a landing folder.
LEGACY_SOURCE = "legacy"
LIST_COLUMNS = ["keyword_list", "conference_list", "journal_list"]
REQUEST_FIELDS = [
    "source", "keyword_list", "year_from", "year_to", "conference_list", "journal_list", "by_id", "carry_forward",
]

OK = "ok"
MISSING_LIST = "missing_list"
CONFLICT = "conflict"

RESULT_SCHEMA = "request_id bigint, status string, row_count bigint, score_sum double"


def request_problems(requests: DataFrame, term_files: DataFrame) -> DataFrame:
    """Per request, its problems in order: missing_list, conflicting_venue_lists,
    reversed_years, repeat (an earlier request with equal settings, NULL equal NULL).

    Missing lists are found with an anti-join of the named paths against the list
    table; repeats with a window over the settings, which groups NULLs together.
    """
    named = requests.select(
        "request_id", F.explode(F.array_compact(F.array(*[F.col(c) for c in LIST_COLUMNS]))).alias("path")
    )
    missing = (
        named.join(term_files.select("path"), "path", "left_anti")
        .select("request_id").distinct().withColumn("__missing", F.lit(True))
    )
    earliest = F.min("requested_at").over(Window.partitionBy(*REQUEST_FIELDS))
    flagged = requests.join(missing, "request_id", "left").withColumn("__earliest", earliest)
    problems = F.array_compact(
        F.array(
            F.when(F.col("__missing"), F.lit("missing_list")),
            F.when(F.col("conference_list").isNotNull() & F.col("journal_list").isNotNull(),
                   F.lit("conflicting_venue_lists")),
            F.when(F.col("year_from") > F.col("year_to"), F.lit("reversed_years")),
            F.when(F.col("__earliest") < F.col("requested_at"), F.lit("repeat")),
        )
    )
    return flagged.select("request_id", problems.alias("problems"))


def held_back(requests: DataFrame, term_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into (valid, held back): a request with any problem from
    ``request_problems`` is held back, with its problems listed."""
    probs = request_problems(requests, term_files)
    bad = probs.where(F.size("problems") > 0)
    return requests.join(bad.select("request_id"), "request_id", "left_anti"), requests.join(bad, "request_id")


def request_status(requests: DataFrame, term_files: DataFrame) -> DataFrame:
    """Per request: 'missing_list' if a named list is absent, else 'conflict' if both
    venue lists are set, else 'ok'; plus the request's settings."""
    probs = request_problems(requests, term_files)
    status = (
        F.when(F.array_contains("problems", "missing_list"), F.lit(MISSING_LIST))
        .when(F.array_contains("problems", "conflicting_venue_lists"), F.lit(CONFLICT))
        .otherwise(F.lit(OK))
    )
    return requests.join(probs.select("request_id", status.alias("status")), "request_id")


@dataclass(frozen=True)
class Request:
    request_id: int
    source: str
    keywords: tuple[str, ...] | None
    years: tuple[int | None, int | None] | None
    conferences: tuple[str, ...] | None
    journals: tuple[str, ...] | None
    by_id: bool
    carry_forward: bool


def load_requests(status: DataFrame, term_files: DataFrame) -> list[Request]:
    """The runnable requests with their lists resolved to terms.

    Requests and term lists are small control data (tens of rows); they are brought to
    the Spark driver to build one plan per source.
    """
    ok = status.where(F.col("status") == OK).orderBy("request_id").collect()
    paths = {r[c] for r in ok for c in LIST_COLUMNS if r[c] is not None}
    lists: dict[str, list[str]] = {p: [] for p in paths}
    if paths:
        rows = read_terms(term_files.where(F.col("path").isin(*paths))).orderBy("path", "term_pos").collect()
        for r in rows:
            lists[r.path].append(r.term)

    def terms(path: str | None) -> tuple[str, ...] | None:
        return tuple(lists[path]) if path is not None else None

    out = []
    for r in ok:
        years = None if r.year_from is None and r.year_to is None else (r.year_from, r.year_to)
        out.append(
            Request(r.request_id, r.source, terms(r.keyword_list), years, terms(r.conference_list),
                    terms(r.journal_list), bool(r.by_id), bool(r.carry_forward))
        )
    return out


def _distinct(lists: Iterable[tuple[str, ...] | None]) -> list[tuple[str, ...]]:
    """The lists that are set, each once, in first-seen order."""
    return [*dict.fromkeys(entries for entries in lists if entries is not None)]


def _constant(value: object, kind: str) -> Column:
    """``value`` as one constant of the plan, which thus stays the same for lists of any length."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), kind)


_REQUEST = "array<struct<request_id:bigint,keywords:int,year_from:int,year_to:int,conferences:int,journals:int>>"


def _as_constant(reqs: Sequence[Request], group: Sequence[Request]) -> Column:
    """``reqs`` with their lists given by place among the distinct lists of ``group`` (see ``_read_once``)."""
    places = {field: {entries: i for i, entries in enumerate(_distinct(getattr(r, field) for r in group))}
              for field in ("keywords", "conferences", "journals")}
    return _constant([{
        "request_id": r.request_id, "year_from": r.years and r.years[0], "year_to": r.years and r.years[1],
        **{field: at.get(getattr(r, field)) for field, at in places.items()}} for r in reqs], _REQUEST)


def _read_once(table: DataFrame, group: Sequence[Request], keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` of each row and ``found``, all that the requests of ``group`` ask of it: its year,
    its score in each distinct keyword list, and whether it is of each distinct venue list."""
    keywords = _distinct(r.keywords for r in group)
    vocabulary = [*dict.fromkeys(term for terms in keywords for term in terms)]
    index = {term: i for i, term in enumerate(vocabulary)}
    hits = TermHits(table, vocabulary, flat_fields(table))

    def in_list(lists: Iterable[tuple[str, ...] | None], test: Callable[[Column, Column], Column], venue: str) -> Column:
        return F.transform(_constant(_distinct(lists), "array<array<string>>"), lambda names: F.coalesce(
            F.exists(names, lambda name: test(F.col(venue), name)), F.lit(False)))

    found = F.struct(
        leading_int(F.col("publication_year")).alias("year"),
        F.transform(_constant([sorted({index[t] for t in terms}) for terms in keywords], "array<array<int>>"),
                    hits.score).alias("scores"),
        in_list((r.conferences for r in group), is_conference, "publication_acronym").alias("conferences"),
        in_list((r.journals for r in group), is_journal, "publication_venue").alias("journals"))
    # A generator computes its column once a row; inlined, it would be computed for each request.
    return hits.frame.select(*keep, F.explode(F.array(found)).alias("found"))


def _meets_venue_and_year(request: Column) -> Column:
    """The criteria of ``search.venue_year_condition`` for a request held as a value."""
    found = F.col("found")
    return (
        (request["year_from"].isNull() | (found["year"] >= request["year_from"]))
        & (request["year_to"].isNull() | (found["year"] <= request["year_to"]))
        & (request["conferences"].isNull() | F.get(found["conferences"], request["conferences"]))
        & (request["journals"].isNull() | F.get(found["journals"], request["journals"]))
    )


def _met(rows: DataFrame, requests: Column, score: Callable[[Column], Column], selected: Callable[[Column, Column], Column]) -> DataFrame:
    """(request_id, score) for each of ``requests`` that a row meets and by its score is ``selected`` for."""
    def judged(request: Column) -> Column:
        own = score(request)
        return F.when(_meets_venue_and_year(request) & selected(request, own),
                      F.struct(request["request_id"].alias("request_id"), own.alias("score")))

    return rows.select(F.inline(F.array_compact(F.transform(requests, judged))))


def _plain_matches(rows: DataFrame, requests: Column) -> DataFrame:
    """(request_id, score) for each row that a plain request returns; without keywords it has no score."""
    return _met(rows, requests, lambda request: F.get(F.col("found.scores"), request["keywords"]),
                lambda request, score: request["keywords"].isNull() | (score > 0))


def _by_id_matches(rows: DataFrame, requests: Column, order_col: str, id_col: str) -> DataFrame:
    """(request_id, score) for each row that an id-based request returns.

    A request selects every row whose id some matching row bears, scores it with the
    last matching row of that id (by ``order_col``), then applies its venue and year
    criteria. The last score is kept by id and keyword list (in each task first, so a heavily
    repeated id is reduced before the shuffle). The scores of an id, at most one a list, are then
    joined back to the rows; they are written once and broadcast when within the byte bound.
    """
    each = rows.select(id_col, order_col, F.posexplode("found.scores").alias("list", "score")).where("score > 0")
    last = each.groupBy(id_col, "list").agg(F.max_by("score", order_col).alias("score"))
    per_id = materialise(last.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("list", "score"))).alias("last_scores")))
    return _met(join_keys(rows.select(id_col, "found"), per_id, id_col, "inner"), requests,
                lambda request: F.try_element_at("last_scores", request["keywords"]), lambda request, score: score.isNotNull())


def _matches(table: DataFrame, reqs: Sequence[Request], order_col: str = "stored_order", id_col: str = "article_ids") -> DataFrame:
    """(request_id, score) for each row of ``table`` that one of the requests returns.

    With id-based requests, what the scan finds is written once, since several steps read it.
    """
    # Without keywords, selecting by id changes nothing: such requests are plain.
    by_id = [r for r in reqs if r.by_id and r.keywords is not None]
    plain = [r for r in reqs if r not in by_id]
    if not by_id:
        return _plain_matches(_read_once(table.drop(order_col), reqs), _as_constant(plain, reqs))
    rows = materialise(_read_once(table, reqs, (id_col, order_col)))
    found = _by_id_matches(rows, _as_constant(by_id, reqs), order_col, id_col)
    return found.union(_plain_matches(rows, _as_constant(plain, reqs))) if plain else found


def run_requests(
    requests: DataFrame,
    term_files: DataFrame,
    source_table: Callable[[str, bool, bool], DataFrame],
) -> DataFrame:
    """Per request: status, row_count and score_sum.

    ``source_table(source, carry_forward, reused)`` gives the flat table a request
    searches, with a ``stored_order`` column for id-based selection; ``reused`` says
    that both carry-forward readings of the source are searched, so a costly source
    (an ingest) should be materialised once rather than recomputed. The stored flat table
    (``LEGACY_SOURCE``) has one reading only.
    """
    status = request_status(requests, term_files)
    groups: dict[tuple[str, bool], list[Request]] = {}
    for r in load_requests(status, term_files):
        groups.setdefault((r.source, r.carry_forward and r.source != LEGACY_SOURCE), []).append(r)
    readings = Counter(source for source, _ in groups)

    out = status.select(F.col("request_id").cast("bigint"), "status")
    none = F.lit(None).cast("bigint")
    if not groups:
        return out.select("*", none.alias("row_count"), none.cast("double").alias("score_sum"))
    matches = reduce(DataFrame.union, [
        _matches(source_table(source, carry, readings[source] > 1), reqs) for (source, carry), reqs in sorted(groups.items())])
    totals = matches.groupBy("request_id").agg(F.count("*").alias("row_count"), F.sum("score").alias("score_sum"))
    count = F.when(F.col("status") == OK, F.coalesce("row_count", F.lit(0).cast("bigint")))
    return out.join(totals, "request_id", "left").select("request_id", "status", count.alias("row_count"), "score_sum")
