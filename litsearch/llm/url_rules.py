"""URL filter rules applied by a sort-merge range join.

A rule names a host and the beginning of a path; it fits that host and all its subdomains. Written
with its labels in reverse (``net.example.``), a host is a prefix of exactly its subdomains. So each
rule covers one interval of the sorted hosts, and the intervals of two rules are nested or apart.

Urls are sorted by host in ranges of about equal size; a host with very many urls takes several
ranges. Each rule goes to the ranges that its interval touches. There a sweep in sorted order keeps
a stack of the rules whose interval is open, the innermost on top, and judges each url by them.
Memory holds that stack and one Arrow batch, however many urls or rules there are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsearch.llm.storage import stored

BLOCK, ALLOW = "block", "allow"
JUDGED = pa.schema([("page_id", pa.int64()), ("host", pa.string()), ("path", pa.string()),
                    ("rule", pa.string()), ("verdict", pa.string())])


def lower_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash or the end; A to Z in
    lower case. Empty for a null url or one without ``://``."""
    return lower_host(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


class _Host:
    """The open rules of one host, by the beginning of the path."""

    def __init__(self, key: str):
        self.key = key
        self.rules: dict[str, tuple[str, str]] = {}
        self.sizes: set[int] = set()

    def add(self, path: str, rule: str, verdict: str) -> None:
        self.rules[path] = rule, verdict
        self.sizes.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        return (self.rules[path[:size]] for size in self.sizes if path[:size] in self.rules)


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Judge urls that arrive sorted by (part, key), the rules of a key before its urls."""
    part, stack = None, []
    for batch in batches:
        found = []
        names = ("part", "key", "path", "rule", "verdict")
        for own, key, path, rule, verdict in zip(*(batch.column(name).to_pylist() for name in names)):
            if own != part:
                part, stack = own, []
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                fitting = [best for host in reversed(stack) for best in host.fitting(path)]
                found.append(max(fitting, key=lambda fit: len(fit[0]), default=(None, default)))
                continue
            if not stack or stack[-1].key != key:
                stack.append(_Host(key))
            stack[-1].add(path, rule, verdict)
        urls = batch.filter(batch.column("verdict").is_null())
        columns = [urls.column(name) for name in ("page_id", "host", "path")]
        yield pa.RecordBatch.from_arrays(
            [c.cast(field.type) for c, field in zip(columns, JUDGED)]
            + [pa.array([fit[i] for fit in found], pa.string()) for i in (0, 1)], schema=JUDGED)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule and verdict.

    ``rules`` holds host, path and verdict. A rule fits a url whose host is the rule's or ends in a
    dot and the rule's, and whose path begins with the rule's. The one with the longest text (host
    and path) decides, of equally long ones that with the longer host. Without a fitting rule, rule
    is null and verdict is ``default``. A rule's null path counts as empty; rules without a host or
    verdict are left out, and of equal rules the last verdict by alphabet holds, so block beats allow.
    A null url has an empty host and path. Repeated pages give repeated rows; other columns are not read.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path")).withColumn("key", host_key(F.col("host")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = urls.repartitionByRange(parts, "key", F.xxhash64("page_id", "path"))
    urls = stored(ranged.withColumn("part", F.spark_partition_id()), "url-ranges")
    ranges = urls.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("part").collect()
    numbers, firsts, lasts = ([r[name] for r in ranges] for name in ("part", "first", "last"))

    @F.arrow_udf("array<int>")
    def touched(keys: pa.Array) -> pa.Array:
        """The ranges that hold keys beginning with each of ``keys``, or may do so."""
        return pa.array([numbers[bisect_left(lasts, key):bisect_right(firsts, key, key=lambda first: first[:len(key)])]
                         for key in keys.to_pylist()], pa.list_(pa.int32()))

    usable = rules.select(lower_host(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    usable = usable.where("host is not null and verdict is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    opened = usable.withColumn("key", host_key(F.col("host"))).select(
        "key", "path", F.concat("host", "path").alias("rule"), "verdict", F.explode(touched("key")).alias("part"))
    events = urls.unionByName(opened, allowMissingColumns=True).withColumn("is_url", F.col("verdict").isNull())
    dealt = events.repartitionById(max(numbers, default=0) + 1, "part").sortWithinPartitions("part", "key", "is_url")
    return dealt.mapInArrow(lambda batches: _sweep(batches, default),
                            "page_id long, host string, path string, rule string, verdict string")
