"""A training mix whose sources follow weight schedules over the course of training.

Each source gets a share of all words by its weight, and hands them out along a ramp: its weight
starts at (1 - ramp) times the mean and ends at (1 + ramp) times it. The integral of that ramp is
the share of its words that the source has given by a point of training. Inverting it turns a
document's place in its source's word count into a training position, and sorting by position
gives the order of training.

Everything is DataFrame operations. Per source and size class there are at most ``SLICES``
subtotals; documents find their place from those, so no source is ever sorted or summed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litsearch.llm.storage import stored
from litsearch.operators.joins import within_bound

WORD = "[^\\x20\\x09-\\x0D]+"
SLICES = 1024


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space. A null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                   ramps: tuple[float, ...] = (0.5, 0.0, -0.5)) -> DataFrame:
    """(source, weight, ramp): the sources in code-point order, null last, take the given weights
    and ramps in turn. By default the heavier a source, the later most of it is used."""
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.select("source").distinct().select(
        "source",
        F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).alias("weight"),
        F.element_at(F.array(*map(F.lit, ramps)), (turn % len(ramps) + 1).cast("int")).alias("ramp"))


def word_targets(sizes: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """(source, source_size, ramp, target) from (source, source_size) and (source, weight, ramp).

    The targets share out the sum of all sizes by weight. None exceeds ``most`` times the source's
    size; what is over goes to the others by weight until none is above. In order of
    size / weight, the sources at their limit come first. The common level of the rest is the
    highest one that any number of limited sources gives, so no repeated passes are needed.
    """
    limit = F.col("source_size") * F.lit(most)
    other = weights.withColumnRenamed("source", "_other")
    joined = sizes.join(other, F.col("source").eqNullSafe(F.col("_other"))).drop("_other")
    order = Window.orderBy(F.try_divide(limit, F.col("weight")), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = joined.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    target = F.least(limit, F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", "ramp", target.alias("target"))


def ramp_position(share: Column, ramp: Column) -> Column:
    """The point of training, 0 to 1, by which a ramped source has given ``share`` of its words:
    the inverse of (1 - ramp) * t + ramp * t ** 2."""
    start = 1 - ramp
    return 2 * share / (start + F.sqrt(start * start + 4 * ramp * share))


def training_positions(docs: DataFrame, weights: DataFrame | None = None, most: int = 3) -> DataFrame:
    """``docs`` with size, source_size, target, taken and positions, one row per row of ``docs``.

    positions has one entry for each time the mix uses the document, at most ``most``; taken is
    the words of all uses. A document's place in its source comes from a hash of its id and text,
    so reruns agree and equal rows are used alike. Documents that hold over about a 32nd of their
    source's words stand first in it, longest first, so that the last uses are short ones: taken
    words differ from the target by about a 64th of the source at most, and far less in a large one.
    Null and empty texts have size 0 and take nothing; null sources are a source of their own.
    Columns of ``docs`` with the names of new ones are replaced.
    """
    given = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken", "positions")]
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**40)) / F.lit(2.0**40)
    sized = docs.select(*given, word_count(F.col("text")).alias("size"), (place * SLICES).alias("_place"))
    sized = sized.withColumns({"_slice": F.floor("_place").cast("int"), "_class": F.floor(F.log2(F.col("size") + 1)).cast("int")})

    cells = stored(sized.groupBy("source", "_class", "_slice").agg(
        F.sum("size").alias("_words"), F.count("*").alias("_rows")), "source-slices")
    sizes = cells.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = word_targets(sizes, cycled_weights(sizes) if weights is None else weights, float(most))
    targets = targets.withColumnRenamed("source", "_other")
    table = cells.join(targets, F.col("source").eqNullSafe(F.col("_other"))).drop("_other")
    long = F.when(F.pow(F.lit(2), F.col("_class")) * 32 > F.col("source_size"), -F.col("_class")).otherwise(0)
    order = Window.partitionBy("source").orderBy(long, "_slice", "_class").rowsBetween(Window.unboundedPreceding, -1)
    table = stored(table.select(
        F.struct("source", "_class", "_slice").alias("_cell"), "_words", "_rows", "source_size", "ramp", "target",
        F.coalesce(F.sum("_words").over(order), F.lit(0)).alias("_before")), "source-places")

    within = F.when(F.col("_rows") == 1, 0.5).otherwise(F.col("_place") - F.col("_slice"))
    offset = F.col("_before") + within * F.col("_words")
    passes = F.ceil(F.try_divide(F.col("target") - offset, F.col("source_size")))
    uses = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(most), passes)))
    uses = F.coalesce(uses, F.lit(0)).cast("int")
    turns = F.filter(F.array(*[F.lit(k) for k in range(most)]), lambda k: k < uses)

    def position(k: Column) -> Column:
        share = F.try_divide(k * F.col("source_size") + offset, F.col("target"))
        return ramp_position(F.least(F.lit(1.0), share), F.col("ramp"))

    side = F.broadcast(table) if within_bound(table) else table
    return sized.join(side, F.struct("source", "_class", "_slice").eqNullSafe(F.col("_cell"))).select(
        *given, "size", "source_size", "target", (F.col("size") * uses).alias("taken"),
        F.transform(turns, position).alias("positions"))


def in_training_order(placed: DataFrame) -> DataFrame:
    """One row for each use of a document, range-sorted by its ``position``."""
    uses = placed.select(*[c for c in placed.columns if c not in ("positions", "position")],
                         F.explode("positions").alias("position"))
    return uses.orderBy("position", "doc_id")
