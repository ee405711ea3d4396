"""Keyword matching: which listed terms occur in which searched fields of an article.

A term hits a field when the lower-cased term is a substring of the lower-cased field
(full Unicode case mapping, no tokenising or normalising), so 'Impression' hits
'misimpression' and the empty term hits everything. NULL fields count as ''.

The term list travels in the plan as one constant. Each field is lower-cased once and each
(term, field) test is one JVM ``contains``; the score, the matched terms and the
provenance are all derived from that one list of hits, and no article leaves Spark. Of a long
list only the terms that an index finds likely are tested.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litsearch.operators.joins import materialise
from litsearch.operators.term_index import with_candidates
from litsearch.schema import FIELD_LABELS, FIELD_WEIGHTS, FLAT_SEARCH_FIELDS

_LOWER = "__lowered"
_HITS = "__hits"
_LIKELY = "__likely"

#: From this length on, a list is looked up by an index (``term_index``) instead of term by term.
LONG_LIST = 400


def flat_fields(df: DataFrame) -> dict[str, Column]:
    """Searched fields of the flat table, by label."""
    return {label: F.col(col) for label, col in FLAT_SEARCH_FIELDS.items()}


def typed_fields(df: DataFrame) -> dict[str, Column]:
    """Searched fields of the typed table; keywords are joined with '; '."""
    return {
        "title": F.col("title"),
        "full_text": F.col("full_text"),
        "abstract": F.col("abstract"),
        "keywords": F.array_join(F.col("keywords"), "; "),
    }


class TermHits:
    """The terms of one list that hit each row of one DataFrame.

    ``frame`` is the input plus ``__hits``: an array with an entry for each term that hits a
    field, in list order, holding its place in the list, the term, and a flag for each field. It
    is computed once per row, and the annotations read it. The list is a single constant of the
    plan, so the plan does not grow with the number of terms.
    """

    def __init__(self, df: DataFrame, terms: Sequence[str], fields: Mapping[str, Column]):
        self.terms = list(terms)
        self.labels = [label for label in FIELD_LABELS if label in fields]
        self.columns = df.columns
        # A generator keeps the lower-casing out of the function below, which runs for each term.
        texts = F.struct(*[F.lower(F.coalesce(fields[label], F.lit(""))).alias(label) for label in self.labels])
        lowered = df.select(*df.columns, F.explode(F.array(texts)).alias(_LOWER))
        text = F.lit(json.dumps(self.terms, ensure_ascii=False))
        listed, lower = F.from_json(text, "array<string>"), F.from_json(F.lower(text), "array<string>")

        def test(place: Column, term: Column, lower_term: Column) -> Column:
            found = [F.contains(F.col(_LOWER)[label], lower_term).alias(label) for label in self.labels]
            return F.struct(place.cast("int").alias("term_pos"), term.alias("term"), *found)

        if len(self.terms) < LONG_LIST:
            both = F.arrays_zip(listed.alias("term"), lower.alias("lower"))
            tested = F.transform(both, lambda entry, place: test(place, entry["term"], entry["lower"]))
        else:
            terms_lower = df.sparkSession.range(1).select(lower).first()[0]
            every = F.concat_ws("\n", *[F.col(_LOWER)[label] for label in self.labels])
            lowered = with_candidates(lowered, every, terms_lower, _LIKELY)
            tested = F.transform(_LIKELY, lambda place: test(place, F.get(listed, place), F.get(lower, place)))
        hits = F.filter(tested, lambda h: _any([h[label] for label in self.labels]))
        self.frame = lowered.select(*df.columns, hits.alias(_HITS))

    def field_hit(self, label: str, places: Column | None = None) -> Column:
        """At least one term, or one of those at ``places`` in the list, hits field ``label``."""
        if places is None:
            return F.exists(_HITS, lambda h: h[label])
        return F.exists(_HITS, lambda h: h[label] & F.array_contains(places, h["term_pos"]))

    def any_hit(self) -> Column:
        return F.size(_HITS) > 0

    def score(self, places: Column | None = None) -> Column:
        """title 2, full text 1.5, abstract 1, keywords 0.5; each field counts once."""
        parts = [F.when(self.field_hit(label, places), FIELD_WEIGHTS[label]).otherwise(0.0) for label in self.labels]
        return sum(parts, F.lit(0.0))

    def matched_terms(self) -> Column:
        """Terms hitting any field, as listed, in list order; repeats kept."""
        return F.transform(_HITS, lambda h: h["term"])

    def _per_field(self, entry: Callable[[Column, str], Column]) -> Column:
        """One entry per hit, ordered by term, then field."""
        return F.flatten(F.transform(_HITS, lambda h: F.array_compact(
            F.array(*[F.when(h[label], entry(h, label)) for label in self.labels]))))

    def provenance(self) -> Column:
        """One (term, field) entry per hit, ordered by term, then field."""
        return self._per_field(lambda h, label: F.struct(h["term"].alias("term"), F.lit(label).alias("field")))

    def hit_rows(self) -> Column:
        """(term_pos, term, field) per hit, for exploding into the long form."""
        return self._per_field(lambda h, label: F.struct(
            h["term_pos"].alias("term_pos"), h["term"].alias("term"), F.lit(label).alias("field")))

    def matches(self) -> DataFrame:
        """Input rows hit by any term, with ``__hits`` still attached.

        Rows are kept by exploding a one-element array only where a term hits, rather
        than by a filter: Catalyst would push a filter below the hit matrix and
        evaluate the substring tests twice.
        """
        keep = F.explode(F.when(self.any_hit(), F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
        return self.frame.select(*self.columns, _HITS, keep.alias("__keep")).drop("__keep")


def _any(conds: list[Column]) -> Column:
    if not conds:
        return F.lit(False)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def empty_fields(abstract: Column, full_text: Column, keywords: Column) -> Column:
    """'abstract' if under 5 code points, 'full text' if under 5, 'keywords' if under 2.

    NULL counts as ''. The list is empty when nothing is flagged.
    """
    def short(c: Column, n: int) -> Column:
        return F.length(F.coalesce(c, F.lit(""))) < n

    return F.array_compact(
        F.array(
            F.when(short(abstract, 5), F.lit("abstract")),
            F.when(short(full_text, 5), F.lit("full text")),
            F.when(short(keywords, 2), F.lit("keywords")),
        )
    )


def flat_empty_fields() -> Column:
    return empty_fields(F.col("abstracts"), F.col("full_text"), F.col("keywords"))


def keyword_filter(df: DataFrame, terms: Sequence[str], fields: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows in which at least one term hits at least one field; columns unchanged."""
    hits = TermHits(df, terms, fields if fields is not None else flat_fields(df))
    return hits.matches().select(*df.columns)


def annotate(df: DataFrame, terms: Sequence[str], fields: Mapping[str, Column] | None = None,
             empty: Column | None = None) -> DataFrame:
    """Matching rows plus score, included_keywords, fields_with_key and empty_fields."""
    hits = TermHits(df, terms, fields if fields is not None else flat_fields(df))
    return hits.matches().select(
        *df.columns,
        hits.score().alias("score"),
        hits.matched_terms().alias("included_keywords"),
        hits.provenance().alias("fields_with_key"),
        (empty if empty is not None else flat_empty_fields()).alias("empty_fields"),
    )


def term_hits(df: DataFrame, terms: Sequence[str], keep: Sequence[str] = ("article_ids",),
              fields: Mapping[str, Column] | None = None) -> DataFrame:
    """Long form: one row per (input row, term, field) hit with term_pos and term."""
    hits = TermHits(df, terms, fields if fields is not None else flat_fields(df))
    return hits.matches().select(*keep, F.inline(hits.hit_rows()))


def _listed_terms(spark: SparkSession, terms: Sequence[str]) -> DataFrame:
    """(term_pos, term) of a list."""
    listed = F.from_json(F.lit(json.dumps(list(terms), ensure_ascii=False)), "array<string>")
    return spark.range(1).select(F.posexplode(listed).alias("term_pos", "term"))


def term_pairs(df: DataFrame, terms: Sequence[str], fields: Mapping[str, Column] | None = None) -> DataFrame:
    """Pairs of list entries that hit the same rows: term_pos_a < term_pos_b, term_a, term_b,
    rows_both, rows_a and rows_b (rows that both hit, and that each hits).

    Pairs are formed within a row, of the terms that hit it, and counted in each task before the
    shuffle. A term is also paired with itself, which gives the rows that it hits in the same pass.
    """
    hits = TermHits(df, terms, fields if fields is not None else flat_fields(df))
    places = hits.frame.select(F.transform(_HITS, lambda h: h["term_pos"]).alias("places"))
    firsts = places.select("places", F.posexplode("places").alias("i", "a"))
    pairs = firsts.select("a", F.explode(F.slice("places", F.col("i") + 1, F.size("places"))).alias("b"))
    counted = materialise(pairs.groupBy("a", "b").agg(F.count("*").alias("rows_both")))
    single = counted.where("a = b").join(_listed_terms(df.sparkSession, terms), F.col("a") == F.col("term_pos"))
    out = counted.where("a < b")
    for side in ("a", "b"):
        own = single.select(F.col("a").alias(side), F.col("term").alias(f"term_{side}"), F.col("rows_both").alias(f"rows_{side}"))
        out = out.join(own, side)
    return out.select(F.col("a").alias("term_pos_a"), F.col("b").alias("term_pos_b"), "term_a", "term_b", "rows_both", "rows_a", "rows_b")


def term_hit_summary(df: DataFrame, terms: Sequence[str], fields: Mapping[str, Column] | None = None) -> DataFrame:
    """Per list entry: rows hit in any field and in each field, zeros included.

    Each hit term of a row becomes a narrow row of flags, which are summed per term: within
    each task first, so article text is not shuffled.
    """
    hits = TermHits(df, terms, fields if fields is not None else flat_fields(df))
    found = hits.frame.select(F.inline(_HITS)).groupBy("term_pos").agg(
        F.count("*").alias("rows_hit"),
        *[F.count_if(F.col(label)).alias(f"{label}_rows") for label in hits.labels])
    every = _listed_terms(df.sparkSession, hits.terms)
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return every.join(found, "term_pos", "left").select(
        "term_pos", "term", count("rows_hit"),
        *[count(f"{label}_rows") if label in hits.labels else F.lit(0).cast("bigint").alias(f"{label}_rows") for label in FIELD_LABELS])
