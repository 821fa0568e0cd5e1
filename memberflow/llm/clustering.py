"""Exact clustering of integer vectors around moving centroids.

Every vector keeps its inner product with each centroid.  When a centroid moves, only the components
that changed are multiplied and added to the product, so a round costs less the less it moves.  The
nearest centroid follows from the products alone: |x - c|^2 = |x|^2 - 2 x.c + |c|^2.  All numbers are
integers, so the products never drift and every run gives the same clusters.

A round is one pass over the vectors and one small sum per cluster and component.  The products lie
in Spark's cache; those of a lost executor are computed again from the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.storage import stored
from memberflow.llm.vectors import lists, matrix

STATE = "vec_id long, vector array<long>, products array<long>, cluster int, distance long"
SUMS = "cluster int, component int, total long, members long"
FOUND = "cluster int, vec_id long, distance long, cluster_inertia long, inertia long, centroid array<long>"


def _moved(before: np.ndarray, after: np.ndarray):
    """Bring the products up to date with the centroids' changes, and assign every vector to its nearest centroid."""
    change, size = after - before, (after * after).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, products = matrix(batch["vector"], after.shape[1]), matrix(batch["products"], len(after))
            for c, row in enumerate(change):
                at = np.flatnonzero(row)
                products[:, c] += vectors[:, at] @ row[at]
            far = size - 2 * products
            nearest = far.argmin(axis=1)  # the first of equals
            distance = far[np.arange(len(far)), nearest] + (vectors * vectors).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], lists(products), pa.array(nearest, pa.int32()),
                                              pa.array(distance)], ["vec_id", "vector", "products", "cluster", "distance"])
    return run


def _cluster_sums(clusters: int, width: int):
    """A task's sum of each component of each cluster, and its number of members."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((clusters, width), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            cluster = batch["cluster"].to_numpy()
            members += np.bincount(cluster, minlength=clusters)
            vectors = matrix(batch["vector"], width)
            for c in np.unique(cluster):
                total[c] += vectors[cluster == c].sum(axis=0)
        full = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(full, width), pa.int32()), pa.array(np.tile(np.arange(width), len(full)), pa.int32()),
             pa.array(total[full].ravel()), pa.array(np.repeat(members[full], width))], ["cluster", "component", "total", "members"])
    return run


def cluster_vectors(vectors: DataFrame, centroids: Sequence[Sequence[int]], rounds: int = 10) -> DataFrame:
    """Assign vectors to the nearest centroid and move each centroid to the floor of its members' mean, ``rounds`` times.

    ``vectors`` has vec_id (long) and vector (array of long, all as long as the centroids).  Ties go to the
    centroid with the smaller number; one without members stays.  After the last round the vectors
    are assigned once more.  Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (the distance summed over the cluster and over all), and centroid (its components).

    Rows with a null vector are left out.  A row with a null vec_id and repeated rows count like any
    other.  Without vectors or centroids the result is empty.  Sums are exact while they fit a long.
    """
    spark = vectors.sparkSession
    if not len(centroids):
        return spark.createDataFrame([], FOUND)
    now = np.array(centroids, dtype=np.int64)
    state = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"),
                           F.array().cast("array<long>").alias("products")).where("vector is not null")
    before, kept = np.zeros_like(now), None
    for _ in range(rounds):
        state = state.mapInArrow(_moved(before, now), STATE).persist(StorageLevel.MEMORY_AND_DISK)
        sums = (state.mapInArrow(_cluster_sums(*now.shape), SUMS).groupBy("cluster", "component")
                .agg(F.sum("total").alias("total"), F.sum("members").alias("members")))
        before, now = now, now.copy()
        for row in sums.collect():  # one number per centroid and component
            now[row.cluster, row.component] = row.total // row.members
        if kept:
            kept.unpersist()
        kept = state
        if (before == now).all():  # further rounds would change nothing
            break
    found = stored(state.mapInArrow(_moved(before, now), STATE).select("vec_id", "cluster", "distance"), "clusters")
    if kept:
        kept.unpersist()
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, total, sum(inertia.values()), now[c].tolist()) for c, total in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster")  # one row per centroid
