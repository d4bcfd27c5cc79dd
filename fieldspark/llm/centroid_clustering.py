"""K-means over embeddings, the nearest centroid found by the threshold algorithm.

Vectors are turned into whole numbers, so that every sum and distance is exact
and reruns agree.  To find a vector's nearest centroid, each dimension holds
the centroids sorted by their value there.  All lists are walked outward from
the vector's own value, one centroid a step; a centroid met for the first time
is measured exactly.  A centroid not met yet is at least as far away in every
dimension as the frontier there, so the walk ends once the squared frontier
distances add up to strictly more than the best exact distance: equal
distances are still met, and the smaller centroid number wins.

Only sums per centroid leave the tasks, never vectors, so a centroid that draws
a third of all rows costs no more than any other.

Defined results: vectors that are null, of another length, or hold a null, NaN
or infinite component are left out; equal rows are clustered alike and count
each; with fewer vectors than centroids every vector starts one; a centroid
without vectors stays where it is; an empty table gives no rows; other columns
are ignored.  Components beyond ``LARGEST`` fail the job, as their squared
distances would not fit a long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm.storage import stored, table

DIMENSIONS = 64
CENTROIDS = 40
ROUNDS = 5
SEED = 2
STEPS_PER_UNIT = 256
#: Largest whole-number component: 64 squared differences of twice this fit a long.
LARGEST = 1 << 27
BLOCK = 2048


class NearestCentroid:
    """The threshold algorithm over one set of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        k, d = centroids.shape
        low, high = np.full((1, d), -LARGEST * 4), np.full((1, d), LARGEST * 4)  # beyond both ends of every list
        self.lists = np.vstack([low, np.take_along_axis(centroids, self.order, 0), high]).astype(np.int64)

    def find(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and its squared distance."""
        n, (k, d) = len(vectors), self.centroids.shape
        best, cluster = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
        met = np.zeros((n, k), bool)
        right = np.stack([np.searchsorted(self.lists[1:-1, j], vectors[:, j]) for j in range(d)], axis=1) + 1
        left, columns, walking = right - 1, np.arange(d), np.arange(n)
        while len(walking):
            x, lo, hi = vectors[walking], left[walking], right[walking]
            below, above = x - self.lists[lo, columns], self.lists[hi, columns] - x
            down = below <= above
            frontier = np.where(down, below, above)
            seen = np.zeros((len(walking), k), bool)
            seen[np.arange(len(walking))[:, None], self.order[np.where(down, lo, hi) - 1, columns]] = True
            left[walking], right[walking] = lo - down, hi + ~down
            seen &= ~met[walking]
            met[walking] |= seen
            for c in np.flatnonzero(seen.any(axis=0)):
                rows = walking[seen[:, c]]
                distance = ((vectors[rows] - self.centroids[c]) ** 2).sum(axis=1)
                closer = (distance < best[rows]) | ((distance == best[rows]) & (c < cluster[rows]))
                best[rows[closer]], cluster[rows[closer]] = distance[closer], c
            over = ((frontier ** 2).sum(axis=1) > best[walking]) | met[walking].all(axis=1)
            walking = walking[~over]
        return cluster, best


def whole_vectors(rows: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """(vec_id, v) of the complete vectors, each component as floor(256 * x)."""
    def unusable(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    def whole(x: Column) -> Column:
        value = F.floor(x * STEPS_PER_UNIT)
        return F.when(F.abs(x * STEPS_PER_UNIT) < LARGEST, value).otherwise(
            F.raise_error(F.lit("vector component too large for exact distances"))).cast("int")

    vector = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    return vector.where((F.size("v") == dimensions) & ~F.exists("v", unusable)).select("vec_id", F.transform("v", whole).alias("v"))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def first_centroids(vectors: DataFrame, centroids: int, seed: int) -> np.ndarray:
    """The vectors whose seeded id hashes lowest, as a top-k."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.v for r in vectors.orderBy(drawn, "vec_id", "v").limit(centroids).collect()], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    k, d = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, total, count = NearestCentroid(centroids), np.zeros((k, d), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for part in range(0, batch.num_rows, BLOCK):
                x = matrix(batch.column("v").slice(part, BLOCK), d)
                cluster, _ = nearest.find(x)
                count += np.bincount(cluster, minlength=k)
                for c in np.unique(cluster):
                    total[c] += x[cluster == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))],
                                         ["cluster", "n", "total"])

    parts = vectors.select("v").mapInArrow(sums, "cluster long, n long, total array<long>")
    added = parts.select("cluster", "n", F.posexplode("total").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum("n").alias("n"), F.sum("part").alias("total")).where("n > 0").collect()
    moved = centroids.copy()
    for r in added:
        moved[r.cluster, r.place] = r.total // r.n
    return moved


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every vector, by squared distance."""
    d = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestCentroid(centroids)
        for batch in batches:
            for part in range(0, batch.num_rows, BLOCK):
                piece = batch.slice(part, BLOCK)
                cluster, distance = nearest.find(matrix(piece.column("v"), d))
                yield pa.RecordBatch.from_arrays([piece.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    return vectors.select("vec_id", "v").mapInArrow(run, "vec_id long, cluster int, distance long")


def clustered(rows: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
              seed: int = SEED) -> DataFrame:
    """Cluster the vectors of (vec_id, embedding).

    Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid): the
    inertia is the distance summed over a cluster and over all.
    """
    spark = rows.sparkSession
    vectors = stored(whole_vectors(rows, dimensions), "vectors")
    places = first_centroids(vectors, centroids, seed)
    if not len(places):
        return vectors.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia",
                                  "cast(v as array<long>) as centroid")
    for _ in range(rounds):
        places = moved_centroids(vectors, places)
    found = stored(assigned(vectors, places), "assigned")
    spread = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(c, spread.get(c, 0), sum(spread.values()), [int(x) for x in place]) for c, place in enumerate(places)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters of the ``embeddings`` table, each centroid as a digest."""
    return clustered(table(spark, sf_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
