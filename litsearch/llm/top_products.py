"""Exact top-k search by inner product, reading sorted lists without random access.

The vectors are dealt into blocks. In a block every dimension is a list sorted by value. A query reads
each list in sequence from the end that serves it best, and adds what it reads to a partial score of
each vector. What a vector has not shown yet lies between the last value read and the list's far end,
which gives a lower and an upper bound of its score. Once few vectors can still reach the k-th
lower bound, the query stops reading and only the scores of those few are resolved.

A block of queries shares each reading; queries that are done drop out of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litsearch.llm.storage import stored

#: Shares of the lists after whose reading the bounds are compared.
DEPTHS = (0.0625, 0.125, 0.25, 0.5, 0.75, 0.9)


def _best(known: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest value of each row; -inf where there are fewer."""
    if known.shape[1] < k:
        return np.full(len(known), -np.inf)
    return np.partition(known, known.shape[1] - k, axis=1)[:, known.shape[1] - k]


def _scores(vectors: np.ndarray, query: np.ndarray, exact: bool) -> np.ndarray:
    if exact:
        return (vectors @ query).astype(np.int64)
    whole = [sum(int(a) * int(b) for a, b in zip(row, query)) for row in vectors]
    return np.array([min(max(x, -2**63), 2**63 - 1) for x in whole], np.int64)


def _distinct(vectors: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows sorted by id, each pair of id and vector once."""
    order = np.lexsort((*vectors.T, ids))
    vectors, ids = vectors[order], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
    return vectors[new], ids[new]


def candidates(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(vectors, queries): what may be among the k best of each query, and the share of the lists
    that each query has read. ``own`` marks what is no answer to a query."""
    count, dimensions = vectors.shape
    # Whole numbers are exact in the narrower type as long as no sum can pass 2 ** 24.
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * dimensions
    kind = np.float32 if largest < 2**24 else np.float64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    lists = np.argsort(-vectors, axis=0, kind="stable")
    ordered = np.take_along_axis(vectors, lists, axis=0)
    # Positive components of a query read their list from the top, negative ones from the bottom.
    ends = [np.maximum(queries, 0).T, np.minimum(queries, 0).T]
    unread = [np.ones((count, dimensions), kind) for _ in ends]
    maybe, share = ~own, np.zeros(len(queries))
    live, score, read = np.arange(len(queries)), np.zeros((count, len(queries)), kind), 0
    for depth in DEPTHS:
        until = int(count * depth)
        if until <= max(read, k):
            continue
        for rows, weights, new in ((slice(read, until), ends[0], unread[0]), (slice(count - until, count - read), ends[1], unread[1])):
            for dimension in range(dimensions):
                shown = lists[rows, dimension]
                score[shown] += ordered[rows, dimension, None] * weights[dimension]
                new[shown, dimension] = 0
        read, share[live] = until, depth
        last, far = (ordered[read - 1], ordered[count - read]), (ordered[-1], ordered[0])
        upper, lower = (score + sum(left @ (weights * value[:, None]) for left, weights, value in zip(unread, ends, values))
                        for values in (last, far))
        lower[own[:, live]] = -np.inf
        maybe[:, live] &= upper >= _best(lower.T, k)
        going = maybe[:, live].sum(axis=0) > 4 * k
        # compress() keeps the scores of a vector side by side, as reading needs them.
        live, score, ends = live[going], score.compress(going, axis=1), [weights.compress(going, axis=1) for weights in ends]
        if not len(live):
            break
    return maybe, share


def block_top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray,
              k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, vector ids, scores) of the k best of one block for each query, ties to smaller ids.

    Values are whole numbers held as floats, so sums are exact below 2 ** 53. Beyond that nothing
    is ruled out by bounds, scores are summed as integers, and held within 64 bits.
    """
    (queries, query_ids), (vectors, vector_ids) = _distinct(queries, query_ids), _distinct(vectors, vector_ids)
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1] < 2**53
    own = vector_ids[:, None] == query_ids[None, :]
    maybe = candidates(queries, vectors, own, k)[0] if exact else ~own
    found = []
    for i, query in enumerate(queries):
        at = np.flatnonzero(maybe[:, i])
        scores = _scores(vectors[at], query, exact)
        best = np.lexsort((at, -scores.astype(np.float64) if exact else [-int(x) for x in scores]))[:k]
        found.append((np.full(len(best), query_ids[i]), vector_ids[at[best]], scores[best]))
    return found


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(table), -1)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, query_block: int = 512, vector_block: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products for each query.

    Both tables hold vec_id (long) and embedding (whole numbers as array<double>). Vectors with the
    query's own id are no candidates; ties go to the smaller vec_id. Null and empty vectors, and
    those with null or non-finite values, take no part, and only vectors of equal length are
    compared. Rows that repeat both id and vector count once. Different vectors under one id are ranked
    each on its own, and as queries they share one ranking. Other columns are not read. Every block of queries meets every block of vectors, so
    a task holds one of each, however many rows there are.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sides = [side.select("vec_id", "embedding").where((F.size("embedding") > 0) & usable & F.col("vec_id").isNotNull())
             for side in (queries, vectors)]
    numbers = [max(1, -(-side.count() // size)) for side, size in zip(sides, (query_block, vector_block))]
    rows = []
    for i, side in enumerate(sides):
        own = F.pmod(F.xxhash64("vec_id"), F.lit(numbers[i])).cast("int").alias(f"block_{i}")
        other = F.explode(F.sequence(F.lit(0), F.lit(numbers[1 - i] - 1))).alias(f"block_{1 - i}")
        rows.append(side.select("vec_id", "embedding", F.size("embedding").alias("length"), F.lit(i).alias("side"), own, other))

    def run(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        own = [table.filter(pa.array(side == i)) for i in (0, 1)]
        empty = [(np.zeros(0, np.int64),) * 3]
        found = empty if not all(map(len, own)) else block_top(
            _matrix(own[0]), own[0]["vec_id"].to_numpy(), _matrix(own[1]), own[1]["vec_id"].to_numpy(), k)
        return pa.table([np.concatenate(column) for column in zip(*found)], names=["query_id", "vec_id", "score"])

    best = rows[0].unionByName(rows[1]).groupBy("length", "block_0", "block_1").applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = stored(best, "block-winners").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
