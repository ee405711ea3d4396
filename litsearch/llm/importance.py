"""Resampling of documents towards a target distribution, by the importance of hashed n-grams.

Features are single words and pairs of neighbouring words, hashed to buckets. A bucket's gain is
the logarithm of how much more often it occurs in the target texts than in the documents. The mean
gain of a document's features, plus random noise, orders the documents; the first ones are drawn.

Many lines stand in many documents. So texts are cut at their line breaks, and each distinct line is
hashed once: its buckets count as often as the line occurs, and the sum of their gains serves every
document that holds it. Pairs of words across a line break are added document by document.

Everything is DataFrame operations. Frequent lines are counted in each task before the shuffle.
"""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litsearch.llm.storage import stored

NO_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
LINE = ("line_a", "line_b")


def word_lines(text: Column) -> Column:
    """The lines of a text that hold words, each as its words with a space between them. Words are
    runs of ASCII letters, digits and all characters beyond ASCII, with A to Z in lower case."""
    lines = F.split(F.translate(text, ascii_uppercase, ascii_lowercase), "\n")
    cleaned = F.transform(lines, lambda line: F.trim(F.regexp_replace(line, NO_WORD, " ")))
    return F.coalesce(F.filter(cleaned, lambda line: line != ""), F.array().cast("array<string>"))


def _pairs(items: Column, joined) -> Column:
    """``joined`` of each item and the next one."""
    later = F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0)))
    return F.array_compact(F.zip_with(items, later, joined))


def _line_key(line: Column) -> list[Column]:
    """128 bits that stand for a line in joins."""
    return [F.xxhash64(line).alias(LINE[0]), F.xxhash64(F.lit(1), line).alias(LINE[1])]


class LineFeatures:
    """The features of one table of texts, held by distinct line.

    ``texts`` has a row for each text: row (a number), doc_id, n_words, lines (keys) and across (the
    buckets of word pairs over line breaks). ``lines`` has the key, number of occurrences and buckets
    of each distinct line.
    """

    def __init__(self, texts: DataFrame, buckets: int):
        self.buckets = buckets
        split = texts.select("doc_id", word_lines(F.col("text")).alias("lines"))
        across = _pairs(F.col("lines"), lambda a, b: self._bucket(
            F.concat(F.substring_index(a, " ", -1), F.lit(" "), F.substring_index(b, " ", 1))))
        words = F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + F.regexp_count(line, F.lit(" ")) + 1)
        self.texts = stored(split.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("n_words"), across.alias("across"),
            F.transform("lines", lambda line: F.struct(*_line_key(line))).alias("lines")), "text-lines")

        distinct = split.select(F.explode("lines").alias("line")).groupBy("line").agg(F.count("*").alias("occurrences"))
        of_line = distinct.select("line", "occurrences", F.split("line", " ").alias("words"))
        pairs = _pairs(F.col("words"), lambda a, b: self._bucket(F.concat(a, F.lit(" "), b)))
        self.lines = stored(of_line.select(
            *_line_key(F.col("line")), "occurrences",
            F.concat(F.transform("words", self._bucket), pairs).alias("buckets")), "distinct-lines")

    def _bucket(self, feature: Column) -> Column:
        return (F.crc32(feature.cast("binary")) % self.buckets).cast("short")

    def counts(self) -> dict[int, int]:
        """How many features of all texts fall into each bucket."""
        inside = self.lines.select(F.explode("buckets").alias("bucket"), "occurrences")
        across = self.texts.select(F.explode("across").alias("bucket"), F.lit(1).cast("long").alias("occurrences"))
        found = inside.groupBy("bucket").agg(F.sum("occurrences").alias("n")).union(
            across.groupBy("bucket").agg(F.sum("occurrences").alias("n")))
        return {r.bucket: r.n for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(spark, own: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """1000 times the logarithm of each bucket's frequency in the target over that in the texts,
    rounded down; one feature is added to every bucket."""
    all_own, all_target = float(sum(own.values()) + buckets), float(sum(target.values()) + buckets)
    rows = [(b, float(own.get(b, 0) + 1), float(target.get(b, 0) + 1)) for b in range(buckets)]
    table = spark.createDataFrame(rows, "bucket int, s double, t double")
    gain = F.floor(1000 * F.ln(F.col("t") * F.lit(all_own) / (F.col("s") * F.lit(all_target))))
    return [r.gain for r in table.select("bucket", gain.alias("gain")).orderBy("bucket").collect()]


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(share)))


def _ranked(scored: DataFrame, least_words: int, percent: int) -> DataFrame:
    """``scored`` with the rank of the drawn rows.

    Scores are whole numbers within a few ten thousand, whatever the number of documents. So their
    counts tell where each score's ranks begin, and only rows of equal score are sorted together.
    """
    long_enough = F.col("n_words") >= least_words
    counts = scored.where(long_enough).groupBy("score").count().orderBy(F.desc("score")).collect()
    wanted, before, begins = percent * sum(r["count"] for r in counts) // 100, 0, []
    for r in counts:
        if before < wanted:
            begins.append((r.score, before))
        before += r["count"]
    table = scored.sparkSession.createDataFrame(begins, "score long, before long")
    lowest = begins[-1][0] if begins else None
    near = F.coalesce(long_enough & (F.col("score") >= F.lit(lowest).cast("long")), F.lit(False))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    drawn = scored.where(near).join(F.broadcast(table), "score").withColumn("place", place)
    drawn = drawn.withColumn("rank", F.when(F.col("place") <= wanted, F.col("place"))).select(*scored.columns, "rank")
    return drawn.union(scored.where(~near).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10000,
             seed: int = 7) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_features, weight, score and rank.

    ``target`` (text) has the wanted distribution. weight is the rounded-down mean gain of the
    features, 0 without any; score adds the noise of ``seed`` and doc_id. Of the documents with
    ``least_words`` words or more, the ``percent`` % with the highest scores are drawn and ranked from
    1, ties to the smaller doc_id, null ids last; rank is null for the others. Null texts count as
    empty. Rows that repeat a doc_id are documents of their own. Other columns are not read.
    """
    own = LineFeatures(docs, buckets)
    wanted = LineFeatures(target.select(F.lit(None).alias("doc_id"), "text"), buckets)
    gains = F.from_json(F.lit(json.dumps(bucket_gains(docs.sparkSession, own.counts(), wanted.counts(), buckets))), "array<bigint>")

    def total(found: str) -> Column:
        return F.aggregate(found, F.lit(0).cast("long"), lambda sum_, bucket: sum_ + F.get(gains, bucket.cast("int")))

    of_line = own.lines.select(*LINE, total("buckets").alias("gain"))
    held = own.texts.select("row", F.inline("lines")).join(of_line, list(LINE)).groupBy("row").agg(F.sum("gain").alias("inside"))
    n_features = F.greatest(2 * F.col("n_words") - 1, F.lit(0))
    summed = own.texts.select("row", "doc_id", "n_words", n_features.alias("n_features"), total("across").alias("over")).join(
        held, "row", "left").withColumn("gain", F.coalesce("inside", F.lit(0)) + F.col("over"))
    weight = F.when(F.col("n_features") > 0, F.expr("(gain - pmod(gain, n_features)) div n_features")).otherwise(0)
    scored = stored(summed.select("doc_id", "n_words", "n_features", weight.cast("long").alias("weight")).withColumn(
        "score", F.col("weight") + _noise(F.col("doc_id"), seed)), "importance-scores")
    return _ranked(scored, least_words, percent).select("doc_id", "n_features", "weight", "score", "rank")
