"""Clusters against a plain k-means in whole numbers."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from barsmith.llm import clustering, queries


def plain_kmeans(vectors, centroids, rounds):
    """Every distance computed, in Python's unbounded integers."""
    def nearest(v):
        every = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
        return every.index(min(every)), min(every)

    for _ in range(rounds):
        found = [nearest(v)[0] for v in vectors]
        for i in range(len(centroids)):
            own = [v for v, at in zip(vectors, found) if at == i]
            if own:
                centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    return [nearest(v) for v in vectors], centroids


def test_whole_table_equals_plain_kmeans(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect()
    usable = {r.vec_id: [int(np.floor(float(x) * 64)) for x in r.embedding] for r in rows
              if r.embedding is not None and len(r.embedding) == 64
              and all(x is not None and np.isfinite(x) for x in r.embedding)}
    order = sorted(usable, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    expected, centroids = plain_kmeans(list(usable.values()), [usable[i] for i in order[:16]], 3)
    result = {r.vec_id: r for r in queries.vector_clusters(spark, f"{data_dir}/odd").collect()}
    assert {i: (r.cluster, r.distance) for i, r in result.items()} == dict(zip(usable, expected))
    for r in result.values():
        assert r.inertia == sum(d for _, d in expected)
        assert r.cluster_inertia == sum(d for c, d in expected if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(
            ",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_many_rounds_with_ties_copies_and_empty_clusters(spark):
    draw = np.random.default_rng(3)
    data = draw.integers(-4, 5, (400, 3)).tolist() + [[0, 0, 0]] * 200 + [[100, 0, 0]]
    start = [[0, 0, 0], [0, 0, 0], [3, 3, 3], [-3, 2, 0], [500, 500, 500], [4, -4, 1]]
    expected, centroids = plain_kmeans(data, [list(c) for c in start], 6)
    frame = spark.createDataFrame(list(enumerate(data)), "vec_id long, vector array<int>")
    rows, described = clustering.cluster_vectors(frame, np.array(start), 6)
    found = {r.vec_id: (r.cluster, r.distance) for r in rows.collect()}
    assert found == dict(enumerate(expected))
    assert [c for c, _ in described] == centroids


def test_loosening_covers_every_point_and_stays_below_the_drift():
    draw = np.random.default_rng(5)
    tighter = 0
    for _ in range(300):
        old = draw.integers(-50, 50, (3, 4))
        new = old + draw.integers(-20, 20, (3, 4))
        radius = draw.uniform(0, 30, 3)
        loss = clustering.loosening(old, new, radius)
        for i in range(3):
            step = draw.normal(size=(200, 4))
            points = old[i] + step / np.linalg.norm(step, axis=1)[:, None] * radius[i]
            for j in {0, 1, 2} - {i}:
                nearer = np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
                assert nearer.max() <= loss[i]
            drift = max(np.linalg.norm(new[j] - old[j]) for j in {0, 1, 2} - {i})
            assert loss[i] <= drift * (1 + 1e-6) + 1e-6
            tighter += loss[i] < 0.9 * drift
    assert tighter > 300


def test_bounds_spare_most_comparisons():
    """Vectors far from any border keep their cluster without a scan."""
    draw = np.random.default_rng(7)
    old = np.array([[0, 0], [1000, 0]])
    vectors = draw.integers(-50, 50, (500, 2)) + old[draw.integers(0, 2, 500)]
    cluster, distance, bound = clustering.reassign(
        vectors, np.zeros(500, int), np.zeros(500), old, np.full(2, np.inf))
    new = old + [[5, 0], [0, 5]]
    loss = clustering.loosening(old, new, np.array([71.0, 71.0]))
    assert (np.sqrt(((vectors - new[cluster]) ** 2).sum(axis=1)) < bound - loss[cluster]).all()


def test_unusable_vectors_and_empty_tables(spark):
    """Made-up vectors with null, NaN, infinite, missing and very large components."""
    rows = [(1, [1.0, 2.0], "x"), (2, [None, 1.0], "x"), (3, [float("nan"), 1.0], "x"),
            (4, [float("inf"), 1.0], "x"), (5, None, "x"), (6, [1.0], "x"), (7, [3e30, 0.0], "x"),
            (None, [-0.5, 0.26], "x"), (1, [1.0, 2.0], "x")]
    frame = spark.createDataFrame(rows, "id long, v array<double>, `a.b` string")
    vectors = clustering.integer_vectors(frame, "id", "v", 2, 4)
    assert sorted(map(tuple, (r.vector for r in vectors.collect()))) == [(-2, 1), (4, 8), (4, 8)]
    centroids = clustering.first_centroids(vectors, 5, F.col("vec_id").cast("string"))
    found, described = clustering.cluster_vectors(vectors, centroids, 2)
    assert len(described) == 3 and found.count() == 3
    nothing = vectors.limit(0)
    found, described = clustering.cluster_vectors(
        nothing, clustering.first_centroids(nothing, 5, F.lit("a")), 2)
    assert found.count() == 0 and described == []
