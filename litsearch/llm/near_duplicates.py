"""Near-duplicate documents: minhash tables keyed by pairs of small hash collections.

Ordinary banding needs new minhashes for each table. Here a document gets two sides of
``collections`` small collections of ``rows`` minhashes each, and every pair of a left and a
right collection keys one table. So collections ** 2 tables cost only
2 * collections * rows minhashes.

1. Each text becomes its set of word shingles, a digest of that set, and its two sides.
   Documents with equal sets are one node from here on, however many copies there are.
2. A collection that no other node shares cannot complete a shared key. Only shared ones are
   combined into table keys, so most nodes send no key at all.
3. Nodes that share a key form a candidate group (connected components of key -> smallest node).
4. Candidates are confirmed on full shingle sets read from the texts. First some hubs of each
   group are compared with all its members. What stays outside the group's largest component
   is then compared with all members. Both work on blocks of bounded size, so a huge group is
   many tasks, and a block returns its local components, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litsearch.llm import hashing
from litsearch.llm.storage import stored
from litsearch.operators.components import connected_components
from litsearch.operators.joins import join_keys

SIGNATURES = "doc_id long, text_hash long, n_shingles long, node long, left array<long>, right array<long>"


def _set_digest(distinct: np.ndarray) -> int:
    """One signed 64-bit number for a set of shingle hashes."""
    total = np.add.reduce(hashing.mix(distinct, 7), keepdims=True)
    return int(hashing.mix(total, len(distinct)).view(np.int64)[0])


def _collections(values: np.ndarray, edges: np.ndarray, first: int, count: int, rows: int) -> np.ndarray:
    """(texts, count): a hash of each small collection of ``rows`` minhashes."""
    scrambled = np.full(len(values) + 1, 2**64 - 1, np.uint64)
    out = np.zeros((len(edges) - 1, count), np.uint64)
    for i in range(count):
        for j in range(rows):
            seeds = hashing.mix(np.array([first + i * rows + j, 1], np.uint64)) | np.uint64(1)
            scrambled[:-1] = (values ^ seeds[0]) * seeds[1]
            least = np.minimum.reduceat(scrambled, edges[:-1])
            out[:, i] = hashing.mix(out[:, i] + least, i + 1)
    return out.view(np.int64)


def signatures(docs: DataFrame, words: int = 5, collections: int = 12, rows: int = 3) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles, node (digest of its shingle set, null without
    words) and the two sides of its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()),
                            ("left", pa.list_(pa.int64())), ("right", pa.list_(pa.int64()))])
        for batch in batches:
            for block in hashing.blocks(batch.column("text"), lower=True):
                values, edges = hashing.shingles(block, words)
                sets = [np.unique(values[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                count = np.array([len(s) for s in sets], np.int64)
                nodes = pa.array([_set_digest(s) for s in sets], pa.int64(), mask=count == 0)
                sides = [
                    pa.ListArray.from_arrays(
                        np.arange(len(block) + 1, dtype=np.int32) * collections,
                        _collections(values, edges, side * collections * rows, collections, rows).ravel())
                    for side in (0, 1)
                ]
                keys = [batch.column(name).slice(block.first, len(block)).cast(pa.int64()) for name in ("doc_id", "text_hash")]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(count), nodes, *sides], schema=schema)

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, SIGNATURES)


def candidate_groups(nodes: DataFrame) -> DataFrame:
    """(node, component): groups of nodes linked by shared table keys, from (node, left, right)."""
    halves = nodes.select("node", F.posexplode(F.concat("left", "right")).alias("slot", "value"))
    shared = halves.groupBy("slot", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    kept = halves.join(shared, ["slot", "value"]).groupBy("node").agg(F.collect_list(F.struct("slot", "value")).alias("s"))
    sides = kept.join(nodes.select("node", F.size("left").alias("side")), "node").select(
        "node", F.filter("s", lambda x: x.slot < F.col("side")).alias("left"),
        F.filter("s", lambda x: x.slot >= F.col("side")).alias("right"))
    keys = sides.select("node", "right", F.explode("left").alias("l")).select("node", "l", F.explode("right").alias("r"))
    keys = stored(keys.select("node", F.xxhash64("l.slot", "l.value", "r.slot", "r.value").alias("key")), "table-keys")
    least = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("m")).where("b <> m").drop("m")
    return connected_components(keys.join(least, "key").select(F.col("node").alias("a"), "b").distinct())


def _local_links(rows: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """Edges that connect what is similar within one block: rows of side 0 against side 1."""
    sets, nodes, sides, seen = [], [], [], set()
    for block in hashing.blocks(pa.array(rows["text"], pa.large_string()), lower=True):
        values, edges = hashing.shingles(block, words)
        for i in range(len(block)):
            node, side = int(rows["node"].iat[block.first + i]), int(rows["side"].iat[block.first + i])
            own = np.unique(values[edges[i]:edges[i + 1]])
            if (node, side) not in seen and len(own) and _set_digest(own) == node:
                seen.add((node, side))
                sets.append(own)
                nodes.append(node)
                sides.append(side)
    links: list[tuple[int, int]] = []
    sides_, nodes_ = np.array(sides, np.int64), np.array(nodes, np.int64)
    right = np.flatnonzero(sides_ == 1)
    if len(right) and (sides_ == 0).any():
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        edges = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        sizes = np.diff(edges)
        of_right = np.concatenate([codes[edges[i]:edges[i + 1]] for i in right])
        starts = np.concatenate([[0], np.cumsum(sizes[right])])[:-1]
        root = dict.fromkeys(nodes, None)

        def top(x: int) -> int:
            while root[x] is not None:
                x = root[x]
            return x

        mark = np.zeros(codes.max() + 1, np.int32)
        for i in np.flatnonzero(sides_ == 0):
            own = codes[edges[i]:edges[i + 1]]
            mark[own] = 1
            both = np.add.reduceat(mark[of_right], starts)
            mark[own] = 0
            similar = 100 * both >= percent * (sizes[i] + sizes[right] - both)
            for other in nodes_[right[similar]].tolist():
                a, b = top(nodes[i]), top(other)
                if a != b:
                    root[a] = b
                    links.append((nodes[i], other))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _compare(left: DataFrame, members: DataFrame, texts: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """Confirmed edges between nodes of ``left`` and all ``members`` of the same group, both
    (component, node). Every block of one side meets every block of the other."""
    sizes = [side.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias(name))
             for side, name in ((left, "n_left"), (members, "n_right"))]
    grid = sizes[0].join(sizes[1], "component")
    own = F.pmod(F.xxhash64("node"), F.lit(2**31))
    rows = [
        side.join(grid, "component").select(
            "component", "node", F.lit(number).alias("side"), (own % F.col(mine)).cast("int").alias(f"at_{number}"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"at_{1 - number}"))
        for number, side, mine, other in ((0, left, "n_left", "n_right"), (1, members, "n_right", "n_left"))
    ]
    return (rows[0].unionByName(rows[1]).join(texts, "node").groupBy("component", "at_0", "at_1")
            .applyInPandas(lambda p: _local_links(p, words, percent), "a long, b long"))


def _candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """(node, text): one text of each node of ``candidates`` (doc_id, text_hash, node).

    One document of a node stands for all, that with the smallest id, or one without an id if none
    has any. It is found again by its id and the hash of its text, so repeated and missing ids do
    not mix up texts.
    """
    place = [F.coalesce("doc_id", F.lit(0)).cast("long").alias("place"), "text_hash"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash"))
    one = candidates.groupBy("node").agg(first.alias("first")).select("node", "first.*").select("node", *place)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").select(*place, "text")
    found = join_keys(texts, stored(one, "candidates"), ["place", "text_hash"], "inner")
    return found.groupBy("node").agg(F.any_value("text").alias("text"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, collections: int = 12, rows: int = 3,
                    hubs: int = 64, block: int = 256) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two documents are linked when 100 * |A and B| >= percent * |A or B| for their sets of distinct
    ``words``-word shingles, with A to Z in lower case. A shorter text is one shingle; a null or
    wordless text has an empty set, is linked with nothing and keeps its own id. component_id is
    the smallest doc_id that links reach, and the document with that id is kept. Other columns of
    ``docs`` are not read.

    Rows that repeat a doc_id stay separate rows and are kept alike. Rows without one are compared
    like others; a group in which no row has an id has a null component_id, and all its rows are
    kept. To choose one row even then, pass a unique row number as doc_id.

    A pair at the similarity of 0.8 shares a key with a probability of 0.9996 with the given
    defaults, a more similar one with a higher one; unlike pairs never pass the full comparison.
    """
    signed = stored(signatures(docs, words, collections, rows), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.first("left").alias("left"), F.first("right").alias("right"))
    groups = stored(candidate_groups(nodes), "candidate-groups")
    texts = stored(_candidate_texts(docs, signed.select("doc_id", "text_hash", "node").join(groups, "node")), "candidate-texts")

    # The members of each group with the smallest hashes. A first pass over parts of the groups
    # leaves few rows, so no task sorts a whole group.
    by_hash = groups.withColumn("order", F.xxhash64("node")).withColumn("part", F.pmod("order", F.lit(1024)))
    for keys in (["component", "part"], ["component"]):
        rank = F.row_number().over(Window.partitionBy(keys).orderBy("order"))
        by_hash = by_hash.withColumn("rank", rank).where(F.col("rank") <= hubs)
    near = stored(by_hash.select("component", "node"), "hubs")
    first = stored(_compare(near, groups, texts, words, percent, block), "hub-links")

    found = groups.join(connected_components(first).withColumnRenamed("component", "part"), "node", "left")
    found = found.withColumn("part", F.coalesce("part", "node"))
    largest = found.groupBy("component", "part").count().groupBy("component").agg(
        F.max_by("part", F.struct("count", "part")).alias("largest"))
    outside = found.join(largest, "component").where("part <> largest").select("component", "node")
    outside = stored(outside.join(near.select("node"), "node", "left_anti").select("component", "node"), "outside-hubs")
    second = _compare(outside, groups, texts, words, percent, block)

    linked = connected_components(first.union(second))
    labelled = stored(signed.select("doc_id", "n_shingles", "node").join(linked, "node", "left")
                      .withColumn("component", F.coalesce("component", "node")), "linked-documents")
    least = labelled.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    joined = labelled.join(least, "component", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))

