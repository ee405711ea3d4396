"""Full text that articles of the flat table took over from an earlier article of their volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsearch.functions.text import strip
from litsearch.operators.joins import join_keys, materialise
from litsearch.schema import FLAT_COLUMNS


def without_inherited_text(flat: DataFrame) -> DataFrame:
    """The flat columns, with full_text 'N/A' where it is another article's, and inherited_from, the
    id of the article that owns it (null elsewhere).

    ``flat`` holds the flat columns and stored_order. Of the rows of one venue and year with the
    same full text, the first in stored order owns it; rows with its id are copies and keep it. A
    null, blank or 'N/A' text belongs to nobody. Nulls equal nulls.

    Texts are compared by digest, so only ids and places are shuffled, and the rows to mend are
    found by place. The result is stable: a mended table stays as it is.
    """
    text = F.col("full_text")
    volume = F.to_json(F.struct("full_text", "publication_venue", "publication_year"))
    digests = materialise(flat.where((strip(text) != "") & (text != "N/A")).select(
        F.sha2(volume, 256).alias("digest"), "stored_order", "article_ids"))
    owners = digests.groupBy("digest").agg(
        F.min_by("article_ids", "stored_order").alias("owner"), F.count("*").alias("rows")).where("rows > 1")
    taken = digests.join(owners, "digest").where("not (article_ids <=> owner)").select(
        "stored_order.*", F.col("owner").alias("inherited_from"), F.lit(True).alias("inherited"))
    marked = join_keys(flat.select(*FLAT_COLUMNS, "stored_order.*"), materialise(taken), ["file", "row"], "left")
    mended = F.when(F.col("inherited"), "N/A").otherwise(text).alias("full_text")
    return marked.select(*[mended if c == "full_text" else c for c in FLAT_COLUMNS], "inherited_from")
