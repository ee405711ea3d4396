"""The archive over time: every version of each article, and searches as of an earlier day.

A file's deliveries are its states, in the order they were received. An article's version lasts from
the state that brought it until a state that changes or drops it. Which states to read, and where
versions begin and end, is decided on narrow rows: ids, times and digests. Texts are parsed once for
each state that differs from the one before, and stay where they are.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litsearch.operators.ingest import ingest_each
from litsearch.operators.joins import join_keys, materialise
from litsearch.schema import TYPED_COLUMNS
from litsearch.sources.deliveries import PERIODICALS_ROOT, PROCEEDINGS_ROOT, in_flat_layout, in_nested_layout

KEY = ["source_file", "article_pos"]
HISTORY_COLUMNS = [*KEY, "valid_from", "valid_to", *TYPED_COLUMNS[2:]]


def archived(deliveries: DataFrame) -> DataFrame:
    """The deliveries whose path is in the layout of either archive."""
    path = F.col("path")
    return deliveries.where(in_nested_layout(path, PROCEEDINGS_ROOT) | in_flat_layout(path, PERIODICALS_ROOT))


def file_states(deliveries: DataFrame) -> DataFrame:
    """The successive contents of each path: delivery_id, state (1, 2, ...), received_at and
    replaced_at, when the next state came (null for the current one).

    Of several deliveries of a path at one time only that with the greatest id counts. A delivery
    with the bytes of the one before is no new state.
    """
    narrow = deliveries.select("path", "received_at", F.struct("delivery_id", F.sha2("content", 256).alias("digest")).alias("own"))
    last = narrow.groupBy("path", "received_at").agg(F.max("own").alias("own")).select("path", "received_at", "own.*")
    order = Window.partitionBy("path").orderBy("received_at")
    changed = last.withColumn("before", F.lag("digest").over(order)).where("before is null or digest <> before")
    return changed.select("delivery_id", F.row_number().over(order).alias("state"), "received_at",
                          F.lead("received_at").over(order).alias("replaced_at"))


def article_versions(deliveries: DataFrame) -> DataFrame:
    """Every version of every archived article, with valid_from and valid_to (null while current).

    Neighbouring states in which an article has equal typed columns (null equals null) are one
    version. An article that returns after it was dropped begins a new one.
    """
    times = ("state", "received_at", "replaced_at")
    files = archived(deliveries)
    parsed = ingest_each(join_keys(files.drop("received_at"), materialise(file_states(files)), "delivery_id", "inner"), times)
    # The names of the columns that are present keep a missing value apart from an empty one.
    digest = F.sha2(F.to_json(F.struct(*TYPED_COLUMNS[2:])), 256)
    parsed = materialise(parsed.withColumn("digest", digest))

    own = Window.partitionBy(*KEY).orderBy("state")
    goes_on = (F.lag("state").over(own) == F.col("state") - 1) & (F.lag("digest").over(own) == F.col("digest"))
    marked = parsed.select(*KEY, *times, F.coalesce(~goes_on, F.lit(True)).alias("begins"))
    numbered = marked.withColumn("version", F.count_if("begins").over(own))
    spans = numbered.groupBy(*KEY, "version").agg(
        F.min("state").alias("state"), F.min("received_at").alias("valid_from"), F.max_by("replaced_at", "state").alias("valid_to"))
    return join_keys(parsed, materialise(spans.drop("version")), [*KEY, "state"], "inner").select(*HISTORY_COLUMNS)


def valid_at(moment: datetime.datetime | Column) -> Column:
    """Whether a version was current at ``moment``."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    return (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))


def articles_now_and_then(deliveries: DataFrame, moment: Column) -> DataFrame:
    """Typed articles of the archives as they are and as they were at ``moment``, with the flags
    ``now`` and ``then``. A file that did not change in between is parsed once and has both."""
    files = archived(deliveries)
    newest = F.max(F.struct("received_at", "delivery_id"))["delivery_id"]
    keys = files.select("path", "delivery_id", "received_at")
    now = keys.groupBy("path").agg(newest.alias("delivery_id")).select("delivery_id", F.lit(True).alias("now"))
    then = keys.where(F.col("received_at") <= moment).groupBy("path").agg(newest.alias("delivery_id")).select(
        "delivery_id", F.lit(True).alias("then"))
    wanted = now.join(then, "delivery_id", "full_outer").fillna(False)
    return ingest_each(join_keys(files, materialise(wanted), "delivery_id", "inner"), ("now", "then"))


def new_matches(matches: DataFrame) -> DataFrame:
    """Current matches whose article_id no earlier match bears, from (article_id, now, then, ...).

    Ids compare as exact text. A null or blank id identifies nothing, so such matches always stay.
    """
    known = matches.where(F.col("then") & F.col("article_id").rlike("[^\\s]")).select("article_id").distinct()
    return join_keys(matches.where("now"), materialise(known), "article_id", "left_anti").drop("now", "then")
