"""What a review's lists leave out: keywords typical of its matches, and gaps in what is stored."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsearch.functions.text import leading_int, strip
from litsearch.operators.joins import materialise
from litsearch.operators.keywords import TermHits, flat_empty_fields, typed_fields
from litsearch.operators.venues import conference_match


def suggest_terms(articles: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Author keywords that articles matching ``terms`` bear: keyword, matching_articles,
    other_articles and lift.

    Keywords are stripped and lower-cased; those that contain a listed term are left out, since the
    list finds them already. lift is the keyword's share among matching articles over that among
    all. Empty terms are ignored. An article counts once for each of its keywords, and one row
    without a keyword for each article gives the totals in the same pass.
    """
    terms = sorted({term for term in terms if term})
    hits = TermHits(articles.select("title", "full_text", "abstract", "keywords"), terms, typed_fields(articles))
    cleaned = F.array_distinct(F.transform("keywords", lambda k: F.lower(strip(k))))
    borne = F.coalesce(F.filter(cleaned, lambda k: k != ""), F.array().cast("array<string>"))
    each = hits.frame.select(hits.any_hit().alias("matches"), F.explode(F.concat(borne, F.array(F.lit(None).cast("string")))).alias("keyword"))
    counted = materialise(each.groupBy("keyword").agg(
        F.count_if("matches").alias("matching_articles"), F.count_if(~F.col("matches")).alias("other_articles")))
    total = counted.where("keyword is null").first()
    matching, every = (total.matching_articles, total.matching_articles + total.other_articles) if total else (0, 0)
    listed = F.from_json(F.lower(F.lit(json.dumps(terms, ensure_ascii=False))), "array<string>")
    fresh = counted.where("keyword is not null and matching_articles > 0").where(
        ~F.exists(listed, lambda term: F.contains("keyword", term)))
    among_all = (F.col("matching_articles") + F.col("other_articles")) / F.lit(every)
    return fresh.withColumn("lift", F.col("matching_articles") / F.lit(matching) / among_all)


def conference_coverage(flat: DataFrame, conferences: Sequence[str], years: tuple[int, int]) -> DataFrame:
    """One row per listed conference and year, stored or not: conference, year, articles,
    without_abstract and without_full_text.

    Articles are distinct ids; one lacks a text when all its rows for that conference and year do.
    Texts are reduced to two flags before the shuffle.
    """
    names = sorted({name for name in conferences if name})
    acronym, year = F.col("publication_acronym"), leading_int(F.col("publication_year"))
    grid = flat.sparkSession.range(years[0], years[1] + 1).select(
        F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("conference"), F.col("id").cast("int").alias("year"))
    of = F.array_compact(F.array(*[F.when(conference_match(acronym, [name]), F.lit(name)) for name in names]).cast("array<string>"))
    rows = flat.where(conference_match(acronym, names) & year.between(*years)).select(
        F.explode(of).alias("conference"), year.alias("year"), "article_ids", flat_empty_fields().alias("empty"))
    per_article = rows.groupBy("conference", "year", "article_ids").agg(
        F.every(F.array_contains("empty", "abstract")).alias("no_abstract"), F.every(F.array_contains("empty", "full text")).alias("no_text"))
    found = per_article.groupBy("conference", "year").agg(
        F.count("*").alias("articles"), F.count_if("no_abstract").alias("without_abstract"), F.count_if("no_text").alias("without_full_text"))
    return grid.join(found, ["conference", "year"], "left").fillna(0, ["articles", "without_abstract", "without_full_text"])
