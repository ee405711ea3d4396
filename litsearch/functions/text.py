"""Text rules: white-space stripping, leading-integer years, markup stripping, word counts."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() accepts: Unicode White_Space plus the four
# information separators U+001C-U+001F. Derived from the running interpreter's Unicode
# tables so that stripping here agrees with str.strip().
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def strip(col: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does.

    Spark's one-argument ``trim`` removes only spaces; the two-argument form removes
    any character of the given set, which keeps this a plain JVM string operation.
    """
    return F.trim(col, F.lit(WHITESPACE))


def leading_int(col: Column) -> Column:
    """The leading integer of a text (optional spaces and sign, then digits), else 0.

    ``'2019-2020'`` gives 2019; ``'c2019'``, ``'N/A'``, ``''`` and NULL give 0.
    """
    digits = F.regexp_extract(F.coalesce(col, F.lit("")), r"^\s*([+-]?[0-9]+)", 1)
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def strict_int(col: Column) -> Column:
    """The integer a text holds, allowing surrounding white space and a sign; else NULL.

    Roman numerals, fractions and text with anything else give NULL. Decimal(38, 0)
    keeps long digit strings exact.
    """
    s = strip(col)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("decimal(38,0)"))


def strip_markup(col: Column) -> Column:
    """Delete tag-like spans within a line, then every newline and double quote.

    A span starts at '<' and ends at the next '>' without crossing a newline; entities
    are left encoded. ``'<p>a "b"</p>\\nc'`` gives ``'a bc'``.
    """
    return F.translate(F.regexp_replace(col, r"<[^>\n]*>", ""), '\n"', "")


def counted(words: Column) -> Column:
    """Each distinct text in the array ``words``, none of them NULL, with how often it occurs there."""
    @F.arrow_udf("array<struct<word:string,count:bigint>>")
    def count(lists: pa.Array) -> pa.Array:
        table = pa.table({"row": pc.list_parent_indices(lists), "word": pc.list_flatten(lists)})
        found = table.group_by(["row", "word"], use_threads=False).aggregate([([], "count_all")]).sort_by("row")
        ends = np.cumsum(np.bincount(found["row"].to_numpy(), minlength=len(lists)))
        word, n = (pa.concat_arrays(found[name].chunks or [pa.array([], kind)]) for name, kind in (("word", pa.string()), ("count_all", pa.int64())))
        return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.StructArray.from_arrays([word, n], ["word", "count"]))

    return count(words)
