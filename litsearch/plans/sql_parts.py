"""Shared pieces of the DuckDB SQL twins of the search jobs."""

from __future__ import annotations

from litsearch.functions.text import WHITESPACE
from litsearch.schema import FLAT_COLUMNS

# RE2 character class of the characters Python's str.strip() removes.
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"

FLAT = ", ".join(FLAT_COLUMNS)
FLAT_A = ", ".join(f"a.{c}" for c in FLAT_COLUMNS)

TERMS_CTE = f"""terms AS (
  SELECT path, term_pos, regexp_replace(piece, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS term
  FROM (
    SELECT path, unnest(generate_series(0, len(parts) - 1)) AS term_pos, unnest(parts) AS piece
    FROM (SELECT path, string_split(content, ',') AS parts FROM term_files)
  )
)"""

ARTS_CTE = f"arts AS (SELECT row_number() OVER () AS rid, {FLAT} FROM legacy_articles)"


def hits_cte(list_path: str) -> str:
    """One row per (article row, term) with a hit flag per field."""
    return f"""hits AS (
  SELECT a.rid, t.term_pos, t.term,
    contains(lower(coalesce(a.title, '')), lower(t.term)) AS h_title,
    contains(lower(coalesce(a.full_text, '')), lower(t.term)) AS h_full_text,
    contains(lower(coalesce(a.abstracts, '')), lower(t.term)) AS h_abstract,
    contains(lower(coalesce(a.keywords, '')), lower(t.term)) AS h_keywords
  FROM arts a CROSS JOIN terms t WHERE t.path = '{list_path}'
)"""


def annotations_cte() -> str:
    """Per matching article row: score, included_keywords, fields_with_key, empty_fields."""
    return """ann AS (
  SELECT h.rid,
    (CASE WHEN bool_or(h_title) THEN 2.0 ELSE 0.0 END + CASE WHEN bool_or(h_full_text) THEN 1.5 ELSE 0.0 END
     + CASE WHEN bool_or(h_abstract) THEN 1.0 ELSE 0.0 END + CASE WHEN bool_or(h_keywords) THEN 0.5 ELSE 0.0 END
    )::DOUBLE AS score,
    list(term ORDER BY term_pos) FILTER (WHERE h_title OR h_full_text OR h_abstract OR h_keywords) AS included_keywords,
    flatten(list([x FOR x IN [
        CASE WHEN h_title THEN {'term': term, 'field': 'title'} END,
        CASE WHEN h_full_text THEN {'term': term, 'field': 'full_text'} END,
        CASE WHEN h_abstract THEN {'term': term, 'field': 'abstract'} END,
        CASE WHEN h_keywords THEN {'term': term, 'field': 'keywords'} END] IF x IS NOT NULL]
      ORDER BY term_pos)) AS fields_with_key
  FROM hits h GROUP BY h.rid
  HAVING bool_or(h_title OR h_full_text OR h_abstract OR h_keywords)
)"""


EMPTY_FIELDS = """[x FOR x IN [
    CASE WHEN length(coalesce(a.abstracts, '')) < 5 THEN 'abstract' END,
    CASE WHEN length(coalesce(a.full_text, '')) < 5 THEN 'full text' END,
    CASE WHEN length(coalesce(a.keywords, '')) < 2 THEN 'keywords' END] IF x IS NOT NULL]"""

YEAR = "coalesce(try_cast(regexp_extract(coalesce(a.publication_year, ''), '^\\s*([+-]?[0-9]+)', 1) AS INTEGER), 0)"


def conference_cond(list_path: str) -> str:
    return f"""EXISTS (SELECT 1 FROM terms c WHERE c.path = '{list_path}'
      AND starts_with(a.publication_acronym, c.term)
      AND substring(a.publication_acronym, length(c.term) + 1, 1) IN (' ', '''')
      AND length(a.publication_acronym) <= length(c.term) + 4)"""


def journal_cond(list_path: str) -> str:
    return f"""EXISTS (SELECT 1 FROM terms j WHERE j.path = '{list_path}'
      AND contains(a.publication_venue, j.term) AND length(a.publication_venue) > length(j.term))"""
