"""k-means on whole-number vectors, with distances read from scalar lookup tables.

Quantised vectors hold few different values in each dimension. In each round a table lists, for a
dimension, every occurring value and every centroid, their squared difference. The distances of a
block of vectors are then sums of table rows, gathered with NumPy, without a multiplication a vector.

A task sends only the sums of its vectors by cluster, so a cluster that holds most vectors costs no
more than others. The driver holds the centroids alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsearch.llm.storage import stored

LARGEST = 2**63 - 1
CLUSTERED = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """(vectors, centroids): exact squared distances.

    Values so large that 64 bits could overflow are worked on as Python integers.
    """
    ends = [int(end) for side in (vectors, centroids) for end in (side.min(initial=0), side.max(initial=0))]
    fits = max(map(abs, ends)) <= isqrt(LARGEST // vectors.shape[1]) // 2
    vectors, centroids = (side.astype(np.int64 if fits else object) for side in (vectors, centroids))
    total = np.zeros((len(vectors), len(centroids)), vectors.dtype)
    for dimension in range(vectors.shape[1]):
        occurring, place = np.unique(vectors[:, dimension], return_inverse=True)
        table = (occurring[:, None] - centroids[:, dimension]) ** 2
        total += table[place]
    return total


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(cluster, n, dimension, total): sums over the vectors nearest to each centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch, centroids.shape[1])
            nearest = distances(values, centroids).argmin(axis=1)
            own = [(int(c), values[nearest == c].astype(object)) for c in np.unique(nearest)]
            totals = [[Decimal(x) for x in members.sum(axis=0)] for _, members in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c for c, _ in own], pa.int32()), pa.array([len(m) for _, m in own], pa.int64()),
                 pa.array(totals, pa.list_(pa.decimal128(38, 0)))], names=["cluster", "n", "totals"])

    partial = vectors.select("embedding").mapInArrow(run, "cluster int, n long, totals array<decimal(38,0)>")
    each = partial.select("cluster", "n", F.posexplode("totals").alias("dimension", "total"))
    return each.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance): the nearest centroid of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = distances(_matrix(batch, centroids.shape[1]), centroids)
            nearest = every.argmin(axis=1)
            least = np.minimum(every[np.arange(len(every)), nearest], LARGEST).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(least)], names=["vec_id", "cluster", "distance"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """One row per vector that takes part: vec_id, cluster, distance, cluster_inertia, inertia and
    centroid_sha256.

    ``vectors`` holds vec_id (long) and embedding (array<long>). Null vectors, those with a null
    component and those of another length than ``dimensions`` take no part. The first centroids are
    the ``clusters`` vectors with the smallest SHA-256 of "seed:vec_id", all where there are fewer.
    Each round replaces a centroid by the floor of its vectors' mean; one without vectors stays. Ties
    go to the smaller cluster number. distance is squared; inertia is its sum, over the cluster and
    over all. Figures beyond 64 bits are held at the largest. centroid_sha256 is the hash of the
    centroid's components, joined by commas. Rows that repeat a vec_id are vectors of their own; a
    null id counts as empty text in the hash. No vectors give no rows. Other columns are not read.
    """
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: x.isNotNull())
    vectors = stored(vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), "usable-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "embedding").limit(clusters).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], CLUSTERED)
    centroids = np.array([r.embedding for r in first], np.int64)
    for _ in range(rounds):
        for r in _sums(vectors, centroids).collect():
            centroids[r.cluster, r.dimension] = int(r.total) // r.n

    placed = stored(_assigned(vectors, centroids), "nearest-centroids")
    sums = {r.cluster: int(r.total) for r in placed.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    inertia = min(sum(sums.values()), LARGEST)
    digests = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = placed.sparkSession.createDataFrame(
        [(c, min(total, LARGEST), inertia, digests[c]) for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
