"""Clusters against a plain k-means over all distances."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from fieldspark.llm.centroid_clustering import NearestCentroid, clustered, embedding_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def plain_clusters(rows: list[tuple], dimensions: int, centroids: int, rounds: int) -> tuple[dict, list]:
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r))
    places = [v for _, v in kept[:centroids]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(places))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        places = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else p for c, p in enumerate(places)]
    return {i: nearest(v)[::-1] for i, v in kept}, places


def made_up_vectors(n: int = 300, dimensions: int = 6) -> list[tuple]:
    """Vectors made up for the test: groups, ties, equal rows and unusable ones."""
    rng = np.random.default_rng(3)
    near = rng.normal(size=(8, dimensions))
    v = np.round(near[rng.integers(8, size=n)] + rng.normal(scale=0.2, size=(n, dimensions)), 2).astype(np.float32)
    rows = [(i, [float(x) for x in v[i]], "c", "d") for i in range(n)]
    rows += [(n + i, rows[5][1], "c", "d") for i in range(90)] + [(n + 100, [0.0] * dimensions, "c", "d")] * 2
    odd = [None, [], [1.0], [1.0] * (dimensions - 1) + [None], [float("nan")] * dimensions, [float("inf")] * dimensions]
    return rows + [(n + 200 + i, v, "c", "d") for i, v in enumerate(odd)]


def test_walk_finds_the_nearest_with_ties():
    rng = np.random.default_rng(1)
    for k, d in ((1, 1), (7, 2), (40, 5), (40, 64)):
        places = rng.integers(-6, 6, (k, d))
        x = rng.integers(-9, 9, (500, d))
        distances = ((x[:, None] - places[None]) ** 2).sum(axis=2)
        cluster, distance = NearestCentroid(places).find(x)
        assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_clusters_match_plain_version(spark):
    rows = made_up_vectors()
    want, places = plain_clusters(rows, 6, 12, 4)
    got = clustered(spark.createDataFrame(rows, SCHEMA).repartition(5), 12, 4, 6).collect()
    assert len(got) == 392
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
    assert {r.cluster: r.centroid for r in got} == {c: places[c] for c, _ in want.values()}
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    assert all(r.cluster_inertia == sum(o.distance for o in got if o.cluster == r.cluster) for r in got[:20])


def test_few_and_no_vectors(spark):
    rows = made_up_vectors(9)[:3]
    assert sorted(r.distance for r in clustered(spark.createDataFrame(rows, SCHEMA), 12, 2, 6).collect()) == [0, 0, 0]
    empty = clustered(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and empty.columns[:2] == ["vec_id", "cluster"]


def test_table_job_returns_digests(spark, scratch):
    rows = made_up_vectors(60, 64)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    want, places = plain_clusters(rows, 64, 40, 5)
    got = embedding_clusters(spark, scratch).collect()
    assert {(r.vec_id, r.cluster, r.distance) for r in got} == {(i, *v) for i, v in want.items()}
    for r in got:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, places[r.cluster])).encode()).hexdigest()
