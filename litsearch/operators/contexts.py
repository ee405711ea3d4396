"""Keyword hits shown within their surrounding text.

A hit is found in the lower-cased field, but shown as the field spells it. The positions come from
cutting the lower-cased field at the term: each occurrence begins where the pieces before it end.
Everything happens on the row that holds the text, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsearch.operators.keywords import TermHits, flat_fields

# The one letter whose lower case has two characters, in every other text positions agree.
_TWO_FOLD = "İ"
_RUN = 256


def _bound(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with column ``name``, computed once a row also where lambda functions read it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_piece_ends(df: DataFrame, sizes: str, name: str) -> DataFrame:
    """Add the running sums of the array column ``sizes``.

    Sums are built up within runs of bounded length and then moved by what the runs before hold,
    so the cost stays near the length of the array.
    """
    def sums(values: Column) -> Column:
        grown = F.aggregate(values, F.array(F.lit(0)), lambda found, x: F.concat(found, F.array(F.element_at(found, -1) + x)))
        return F.slice(grown, 2, F.size(grown))

    count = F.floor((F.size(sizes) + (_RUN - 1)) / _RUN).cast("int")
    runs = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice(F.col(sizes), i * _RUN + 1, _RUN))
    df = _bound(df, "_runs", F.transform(runs, sums))
    df = _bound(df, "_before", F.concat(F.array(F.lit(0)), sums(F.transform("_runs", lambda run: F.element_at(run, -1)))))
    moved = F.flatten(F.transform("_runs", lambda run, i: F.transform(run, lambda x: x + F.get("_before", i))))
    return _bound(df, name, moved).drop("_runs", "_before")


def _stored_place(text: Column, lowered_size: Column, place: Column) -> Column:
    """The 0-based position in ``text`` of the character that fills ``place`` in lower case."""
    doubled = F.replace(text, F.lit(_TWO_FOLD), F.lit(_TWO_FOLD * 2)).substr(F.lit(1), place + 1)
    halves = F.length(doubled) - F.length(F.replace(doubled, F.lit(_TWO_FOLD), F.lit("")))
    return F.when(lowered_size == F.length(text), place).otherwise(place - F.floor(halves / 2).cast("int"))


def match_contexts(df: DataFrame, terms: Sequence[str], width: int = 60, keep: Sequence[str] = ("article_ids",),
                   fields: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per row of ``df``, term, field and occurrence: ``keep``, term_pos, term, field,
    occurrence, before, hit and after.

    Occurrences are counted from 0, from the left and without overlap. ``hit`` is the shortest part
    of the field that holds the occurrence, ``before`` and ``after`` are up to ``width`` characters on
    either side; joined they are a part of the field as it is stored. Empty terms give no rows.
    """
    fields = fields if fields is not None else flat_fields(df)
    hits = TermHits(df, terms, fields)
    found = hits.matches().select(*df.columns, F.inline(F.filter(hits.hit_rows(), lambda hit: hit["term"] != "")).alias(
        "_term_pos", "_term", "_field"))
    text = F.coalesce(*[F.when(F.col("_field") == label, fields[label]) for label in hits.labels])
    found = found.select(*keep, F.col("_term_pos").alias("term_pos"), F.col("_term").alias("term"),
                         F.col("_field").alias("field"), text.alias("_text"))

    found = _bound(found, "_lowered", F.struct(F.lower("_text").alias("text"), F.lower("term").alias("term")))
    literal = F.concat(F.lit("\\Q"), F.replace(F.col("_lowered.term"), F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    pieces = _bound(found, "_sizes", F.transform(F.split(F.col("_lowered.text"), literal, -1), F.length))
    pieces = with_piece_ends(pieces, "_sizes", "_ends").select(
        *keep, "term_pos", "term", "field", "_text", F.length("_lowered.text").alias("_size"), F.length("_lowered.term").alias("_long"),
        F.posexplode(F.slice("_ends", 1, F.size("_ends") - 1)).alias("occurrence", "_end"))
    start = F.col("_end") + F.col("occurrence") * F.col("_long")
    placed = pieces.withColumns({
        "_first": _stored_place(F.col("_text"), F.col("_size"), start),
        "_last": _stored_place(F.col("_text"), F.col("_size"), start + F.col("_long") - 1)})
    text, first, last = F.col("_text"), F.col("_first"), F.col("_last")
    left = F.least(first, F.lit(width))
    return placed.select(
        *keep, "term_pos", "term", "field", "occurrence", text.substr(first - left + 1, left).alias("before"),
        text.substr(first + 1, last - first + 1).alias("hit"), text.substr(last + 2, F.lit(width)).alias("after"))
