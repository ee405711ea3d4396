"""Column layouts of the typed and flat article tables and the search annotations."""

from __future__ import annotations

from pyspark.sql import types as T

AUTHOR = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("person_id", T.StringType()),
        T.StructField("affiliation", T.StringType()),
    ]
)

# Typed article table: one row per article record, NULL for missing values.
TYPED_COLUMNS = [
    "source_file", "article_pos", "article_id", "title", "doi", "url", "year_text", "year",
    "acronym", "venue", "article_type", "keywords", "abstract", "authors", "page_count",
    "page_start", "page_end", "full_text", "publisher", "sponsor",
]

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("article_pos", T.IntegerType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("doi", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("year_text", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("acronym", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("article_type", T.StringType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("abstract", T.StringType()),
        T.StructField("authors", T.ArrayType(AUTHOR)),
        T.StructField("page_count", T.StringType()),
        T.StructField("page_start", T.StringType()),
        T.StructField("page_end", T.StringType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("sponsor", T.StringType()),
    ]
)

# Flat article table of the older single-machine tool: nineteen text columns, in this
# order, with the misspelt 'author_instituions' kept as it is stored.
FLAT_COLUMNS = [
    "article_ids", "title", "dois", "urls", "publication_year", "publication_acronym",
    "publication_venue", "article_type", "keywords", "abstracts", "authors",
    "author_instituions", "author_ids", "page_nums", "page_starts", "page_ends",
    "full_text", "publishers", "sponsors",
]

ANNOTATION_COLUMNS = ["score", "included_keywords", "fields_with_key", "empty_fields"]

PROVENANCE = T.ArrayType(
    T.StructType([T.StructField("term", T.StringType()), T.StructField("field", T.StringType())])
)

# Searched fields: (label used in provenance, weight added to the score when any term hits).
FIELD_LABELS = ["title", "full_text", "abstract", "keywords"]
FIELD_WEIGHTS = {"title": 2.0, "full_text": 1.5, "abstract": 1.0, "keywords": 0.5}

# Which flat column carries each searched field.
FLAT_SEARCH_FIELDS = {"title": "title", "full_text": "full_text", "abstract": "abstracts", "keywords": "keywords"}
