"""Articles that a term list misses although their wording resembles those that it finds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsearch.functions.text import counted
from litsearch.operators.joins import join_keys, materialise
from litsearch.operators.keywords import TermHits, typed_fields

KEY = ["source_file", "article_pos"]


def missed_articles(articles: DataFrame, terms: Sequence[str]) -> DataFrame:
    """The typed ``articles`` that no term hits: source_file, article_pos, article_id, title and
    similarity, the cosine between the article's word profile and the topic's.

    Words are runs of letters and digits in the four searched fields, in lower case. A profile
    weighs each word by its count times ln(articles / articles with the word) and has length 1; the
    topic's profile is the sum of those of the matching articles. Without words that tell articles
    apart, or without matches, similarity is 0. Empty and repeated terms are ignored.

    Each text is read once, and its words are counted where it lies. The counts stay with their
    article and are joined to one row per word; sums per article are formed before a shuffle.
    """
    terms = sorted({term for term in terms if term})
    hits = TermHits(articles.select(*KEY, "article_id", "title", "full_text", "abstract", "keywords"), terms, typed_fields(articles))
    text = F.concat_ws("\n", *typed_fields(articles).values())
    words = F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)
    read = materialise(hits.frame.select(
        F.monotonically_increasing_id().alias("record"), *KEY, "article_id", "title", hits.any_hit().alias("matches"),
        counted(words).alias("words")))

    counts = read.select("record", "matches", F.inline("words").alias("word", "count"))
    rarity = materialise(counts.groupBy("word").agg(F.log(F.lit(float(read.count())) / F.count("*")).alias("rarity")))
    weight = (F.col("count") * F.col("rarity")).alias("weight")
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")

    found = materialise(join_keys(counts.where("matches"), rarity, "word", "inner").select("record", "word", weight))
    lengths = materialise(found.groupBy("record").agg(length).where("length > 0"))
    topic = materialise(join_keys(found, lengths, "record", "inner").groupBy("word").agg(F.sum(F.col("weight") / F.col("length")).alias("topic")))
    topic_length = topic.select(F.sqrt(F.sum(F.col("topic") * F.col("topic")))).first()[0] or 0.0

    known = materialise(rarity.join(topic, "word", "left"))
    others = join_keys(counts.where("not matches"), known, "word", "inner").select("record", weight, "topic")
    products = others.groupBy("record").agg(F.sum(F.col("weight") * F.col("topic")).alias("product"), length)
    both = F.col("length") * F.lit(topic_length)
    cosine = F.coalesce(F.when(both > 0, F.col("product") / both), F.lit(0.0))
    return read.where("not matches").join(products, "record", "left").select(*KEY, "article_id", "title", cosine.alias("similarity"))
