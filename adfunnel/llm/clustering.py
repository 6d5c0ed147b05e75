"""Clustering vectors around centroids, exactly, with little work for each round.

Components become integers, so no result depends on the order of sums. The dot
products of a vector with all centroids are kept beside it. When a centroid
moves, only its changed components are multiplied again and added to them. The
nearest centroid follows from the dot products and the centroids' own lengths.

Vectors of another length, and those with a missing or infinite component, are
left out. Components beyond ``LARGEST`` count as that. Repeated rows each count,
and a row without an id starts a cluster only where others are too few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.batches import map_batches, saved

LENGTH, SCALE = 64, 64
CLUSTERS, ROUNDS, SEED = 16, 3, 1
LARGEST = 2**26  # keeps squared distances within 64 bits
STATE = "vec_id long, vector array<long>, dots array<long>, cluster int, distance long"


def whole_vectors(vectors: DataFrame, length: int = LENGTH, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``scale`` as integers."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), scale * x.cast("double"))))
    kept = vectors.where(F.coalesce(F.size("embedding") == length, F.lit(False)) & F.forall("embedding", usable))
    return kept.select("vec_id", F.transform("embedding", whole).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, a row each; equal ids by content."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    chosen = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([r.vector for r in chosen], np.int64)


def assign(state: DataFrame, before: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """``state`` with dot products, nearest centroids and squared distances after the centroids have moved."""
    change = centroids - before
    moved = [(k, np.flatnonzero(c), c[c != 0]) for k, c in enumerate(change) if c.any()]
    lengths = (centroids**2).sum(axis=1)

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            vectors, dots = (batch.column(i).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) for i in (1, 2))
            dots = dots.copy()
            for k, places, by in moved:
                dots[:, k] += vectors[:, places] @ by
            distances = (vectors**2).sum(axis=1)[:, None] - 2 * dots + lengths
            nearest = distances.argmin(axis=1)  # the first of equally near ones
            lists = pa.ListArray.from_arrays(np.arange(0, dots.size + 1, dots.shape[1], np.int32), dots.ravel())
            columns = [batch.column(0), batch.column(1), lists, pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(dots)), nearest])]
            return pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "dots", "cluster", "distance"])

        return step

    return map_batches(state.select("vec_id", "vector", "dots"), start, STATE)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of every cluster's vectors; a centroid without vectors stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"c{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, n, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [t // n for t in total]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, length: int = LENGTH, scale: int = SCALE
) -> tuple[DataFrame, DataFrame]:
    """The clusters of ``vectors``, rows of ``vec_id`` and ``embedding``.

    Gives each vector's ``vec_id``, ``cluster`` and squared ``distance``, and for
    each cluster that has vectors its ``centroid`` and ``inertia``, the sum of its
    distances (null beyond 64 bits).
    """
    spark = vectors.sparkSession
    rows = saved(spark, whole_vectors(vectors, length, scale), "vectors")
    centroids = first_centroids(rows, clusters, seed)
    if not len(centroids):
        empty = spark.createDataFrame([], f"{STATE}, centroid array<long>, inertia long")
        return empty.select("vec_id", "cluster", "distance"), empty.select("cluster", "centroid", "inertia")
    state = rows.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    state = saved(spark, assign(state, np.zeros_like(centroids), centroids), "cluster-state")
    for _ in range(rounds):
        before, centroids = centroids, means(state, centroids)
        state = saved(spark, assign(state, before, centroids), "cluster-state")
    inertia = state.groupBy("cluster").agg(F.try_sum("distance").alias("inertia"))
    places = spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    return state.select("vec_id", "cluster", "distance"), inertia.join(F.broadcast(places), "cluster").select("cluster", "centroid", "inertia")
