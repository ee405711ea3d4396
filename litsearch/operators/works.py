"""One study under several ids: rows of a corpus linked by DOI or title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsearch.functions.text import strip
from litsearch.operators.components import connected_components
from litsearch.operators.joins import join_keys, materialise


def _link_key(kind: str, value: Column, normal: Column) -> Column:
    """A digest of the normalised value, or null if the value identifies nothing."""
    said = (strip(value) != "") & (value != "N/A") & (normal != "")
    return F.when(said, F.sha2(F.concat(F.lit(kind), normal), 256))


def same_work_groups(corpus: DataFrame) -> DataFrame:
    """The rows of ``corpus`` (flat columns) that may be one work with another row, with work_id
    and articles, the number of the work's rows.

    Rows are linked by an equal DOI, ignoring case and white space at the ends, or an equal title,
    of which only letters, marks and digits count, in lower case. Links chain. Null, blank and
    'N/A' values link nothing.

    The graph's nodes are DOIs and titles, not rows: a row with both is an edge between them. A
    title that very many rows bear is thus one node, and one that a single row bears is left out.
    """
    title = F.regexp_replace(F.lower("title"), r"[^\p{L}\p{M}\p{Nd}]", "")
    rows = materialise(corpus.select(
        "*", _link_key("doi ", F.col("dois"), F.lower(strip(F.col("dois")))).alias("by_doi"),
        _link_key("title ", F.col("title"), title).alias("by_title")))

    each = rows.select(F.explode(F.array("by_doi", "by_title")).alias("node")).where("node is not null")
    shared = materialise(each.groupBy("node").count().where("count > 1").select("node"))
    edges = rows.where("by_doi is not null and by_title is not null").select(F.col("by_doi").alias("a"), F.col("by_title").alias("b"))
    for end in ("a", "b"):
        edges = join_keys(edges, shared.withColumnRenamed("node", end), end, "left_semi")
    works = materialise(shared.join(connected_components(edges), "node", "left")
                        .select("node", F.coalesce("component", "node").alias("work")))

    for key in ("by_doi", "by_title"):
        rows = join_keys(rows, works.select(F.col("node").alias(key), F.col("work").alias(f"work_{key}")), key, "left")
    found = materialise(rows.withColumn("work_id", F.coalesce("work_by_doi", "work_by_title")).where("work_id is not null"))
    sizes = materialise(found.groupBy("work_id").agg(F.count("*").alias("articles")))
    return join_keys(found, sizes, "work_id", "inner").select("work_id", "articles", *corpus.columns)
