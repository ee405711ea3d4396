"""Quality rules that compare a text with what is usual in its language.

For each language, all documents together give two reference distributions: of characters by
class, and of common words. A text whose own distributions lie too far from them, by
Jensen-Shannon distance, is rejected. How far is too far depends on the language and on the
length, since the shares of few words are partly chance: the limits follow from how the distances
of all texts of about that length are spread. Texts of a few words are judged by neither.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litsearch.llm import hashing
from litsearch.llm.measures import character_classes, text_counts
from litsearch.llm.storage import stored
from litsearch.operators.joins import join_keys

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in that is was it for on with as be at by this from or an are "
    "der die das und ist von zu den mit ein eine nicht im auf für sich des dem "
    "le la les et est que un une du dans pour au en ce sur pas "
    "el los las que y es una del se por con para su lo no de"
).split()

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_profile(text: Column) -> Column:
    """Base counts, character classes and common words of a text; a null text has zeros."""
    vocabulary = sorted(set(COMMON_WORDS))

    @F.arrow_udf(f"struct<{COUNTS.replace(' long', ': long')}, classes: array<long>, common: array<long>>")
    def run(texts: pa.Array) -> pa.Array:
        block = next(hashing.blocks(pa.array([" ".join(vocabulary)])))
        order = np.argsort(block.hashes)
        known = block.hashes[order]
        names, parts = [], []
        for block in hashing.blocks(texts, lower=True):
            at = np.minimum(np.searchsorted(known, block.hashes), len(known) - 1)
            hit = known[at] == block.hashes
            cell = block.row_of_word() * (len(known) + 1) + np.where(hit, order[at], len(known))
            common = np.bincount(cell, minlength=len(block) * (len(known) + 1)).reshape(len(block), -1)
            parts.append([common])
        for i, block in enumerate(hashing.blocks(texts)):
            counts = text_counts(block)
            names = list(counts)
            parts[i] = [*counts.values(), character_classes(block), *parts[i]]
        columns = [np.concatenate(column) for column in zip(*parts)]
        rows = np.arange(len(texts) + 1, dtype=np.int32)
        lists = [pa.ListArray.from_arrays(rows * c.shape[1], pa.array(c.ravel(), pa.int64())) for c in columns[-2:]]
        return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-2]), *lists],
                                          names=[*names, "classes", "common"])

    return run(text)


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.coalesce(F.try_divide(x, total), F.lit(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance (base 2, 0 to 1) of two distributions held as arrays."""
    def term(x: Column, mean: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: term(x, (x + y) / 2) + term(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def distance_limits(measured: DataFrame, least_texts: int = 30, spreads: float = 6.0,
                    least_spread: float = 0.005) -> DataFrame:
    """(kind, most): the largest usual distances for each ``kind`` (lang, size) of ``measured``.

    A limit lies ``spreads`` times as far above the median as the lower quartile lies below it; on
    a normal distribution, 6 are four standard deviations. Odd texts lie above the median, so they
    hardly move it. Texts with the same measures count once, so copies do not narrow the spread, and
    it counts as ``least_spread`` at least, so tiny differences between texts much alike are usual.
    A kind of fewer than ``least_texts`` has the limits of the next shorter size of its language
    that has enough, else of the next longer one, else those of its size in all languages.
    """
    names = ["class_distance", "word_distance"]
    texts = measured.select("kind", "n_words", "word_chars", *names).distinct()

    def limit(name: str) -> Column:
        # Rounded, so that the state of the percentile is bounded.
        low, middle = (F.percentile(F.round(name, 3), F.lit(share)) for share in (0.25, 0.5))
        return (middle + spreads * F.greatest(middle - low, F.lit(least_spread))).alias(name)

    def nearest(*language: str) -> Column:
        sizes = Window.partitionBy(*language).orderBy("size")
        enough = F.when(F.col("texts") >= least_texts, F.col("most"))
        longer = sizes.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        return F.coalesce(F.last(enough, True).over(sizes), F.first(enough, True).over(longer))

    found = [F.count("*").alias("texts"), F.struct(*map(limit, names)).alias("most")]
    own = texts.groupBy("kind").agg(*found).select("*", "kind.*").withColumn("own", nearest("lang"))
    every = texts.groupBy(F.col("kind.size").alias("size")).agg(*found)
    every = every.select("size", F.coalesce(nearest(), "most").alias("every"))
    return own.join(every, "size").select("kind", F.coalesce("own", "every").alias("most"))


def with_divergence(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, class_distance,
    word_distance, usual) for each row of ``docs`` (doc_id, text, lang).

    usual is false where a text of ``least_words`` words or more exceeds one of the
    ``distance_limits`` of its language and size, which doubles from one to the next. Shorter, empty
    and null texts are usual. A null language is one of its own. References weigh every text alike,
    whatever its length, and cover all rows.
    """
    profile = docs.select("doc_id", "lang", text_profile(F.col("text")).alias("p"))
    shares = {"classes": _shares(F.col("classes")), "common": _shares(F.col("common"))}
    texts = stored(profile.select("doc_id", F.struct("lang").alias("language"), "p.*").withColumns(shares), "text-profiles")
    sizes = {"classes": 9, "common": len(set(COMMON_WORDS)) + 1}
    usual = texts.where("n_words > 0").groupBy("language").agg(*[
        F.array(*[F.avg(F.col(name)[i]) for i in range(size)]).alias(f"usual_{name}") for name, size in sizes.items()])
    joined = join_keys(texts, stored(usual, "language-profiles"), "language", "left")
    size = F.when(F.col("n_words") >= least_words, F.floor(F.log2("n_words")).cast("int"))
    measured = stored(joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.when(F.col("n_words") > 0, jensen_shannon(F.col("classes"), F.col("usual_classes"))).alias("class_distance"),
        F.when(F.col("n_words") > 0, jensen_shannon(F.col("common"), F.col("usual_common"))).alias("word_distance"),
        F.struct("language.lang", size.alias("size")).alias("kind")), "text-distances")
    limits = stored(distance_limits(measured.where("kind.size is not null")), "distance-limits")
    odd = (F.col("class_distance") > F.col("most.class_distance")) | (F.col("word_distance") > F.col("most.word_distance"))
    return join_keys(measured, limits, "kind", "left").select(
        *[c for c in measured.columns if c != "kind"], F.coalesce(~odd, F.lit(True)).alias("usual"))
