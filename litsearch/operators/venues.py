"""Venue and year predicates.

Conference acronyms are matched by prefix with a short suffix, so 'HFX' selects
"HFX '25" but not "HFX EA '25" (extended abstracts) or "HFXMIT '25" (another venue).
Journal names are matched by containment in a strictly longer venue. Both are
case-sensitive and never match NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsearch.functions.text import leading_int


def _any(conds: list[Column]) -> Column:
    out = conds[0] if conds else F.lit(False)
    for c in conds[1:]:
        out = out | c
    return out


def _pushable(test: Column, exact: Column) -> Column:
    """``test AND exact``, never NULL.

    ``test`` is a plain disjunction of string predicates that every match passes; as a
    conjunct of its own it reaches the Parquet scan as a pushed filter, so row groups
    whose statistics rule out every name are skipped. A NULL ``test`` (NULL column)
    meets a FALSE ``exact``, so the result is FALSE, not NULL.
    """
    return test & F.coalesce(exact, F.lit(False))


def is_conference(acronym: Column, name: Column) -> Column:
    """The acronym is ``name``, a space or an apostrophe, and at most three more characters."""
    size = F.length(name)
    return acronym.startswith(name) & acronym.substr(size + 1, F.lit(1)).isin(" ", "'") & (F.length(acronym) <= size + 4)


def is_journal(venue: Column, name: Column) -> Column:
    """The venue contains ``name`` and has more characters than it."""
    return venue.contains(name) & (F.length(venue) > F.length(name))


def conference_match(acronym: Column, names: Sequence[str]) -> Column:
    """The acronym starts with a listed name, the next character is a space or an
    apostrophe, and the part after the name has 1 to 4 characters."""
    if not names:
        return F.lit(False)
    conds = [is_conference(acronym, F.lit(n)) for n in names]
    return _pushable(_any([acronym.startswith(F.lit(n)) for n in names]), _any(conds))


def journal_match(venue: Column, names: Sequence[str]) -> Column:
    """The venue contains a listed name and has more characters than it."""
    if not names:
        return F.lit(False)
    conds = [is_journal(venue, F.lit(n)) for n in names]
    return _pushable(_any([venue.contains(F.lit(n)) for n in names]), _any(conds))


def year_in_range(year: Column, start: int | None, end: int | None) -> Column:
    """Inclusive range; a missing bound is open. A reversed range selects nothing."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (year >= F.lit(start))
    if end is not None:
        cond = cond & (year <= F.lit(end))
    return cond


def conference_filter(df: DataFrame, names: Sequence[str], acronym_col: str = "publication_acronym") -> DataFrame:
    return df.where(conference_match(F.col(acronym_col), names))


def journal_filter(df: DataFrame, names: Sequence[str], venue_col: str = "publication_venue") -> DataFrame:
    return df.where(journal_match(F.col(venue_col), names))


def year_range(df: DataFrame, start: int | None, end: int | None, year_text_col: str = "publication_year") -> DataFrame:
    """Rows whose year text, read as its leading integer (else 0), lies in the range."""
    return df.where(year_in_range(leading_int(F.col(year_text_col)), start, end))
