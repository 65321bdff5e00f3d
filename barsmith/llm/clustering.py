"""K-means over integer vectors that skips most distance computations and stays exact.

Each vector keeps its cluster, its distance to that centroid and a lower bound on
the distance to every other one.  When centroids move, the bound has to give way,
but by less than the full length of the largest move: all vectors of a cluster lie
in a sphere around its old centroid, and in the plane through that centroid and
both ends of a move one can see how much nearer the move can bring any point of
the sphere.  Only vectors whose bound no longer proves their cluster are compared
with all centroids.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import StepTable

# Components beyond it could make a squared distance of 64 components exceed 64 bits.
LARGEST = 1 << 27
# Room for rounding when bounds, which are floating-point numbers, are compared.
SLACK = 1e-9


def integer_vectors(rows: DataFrame, id_column: str, vector_column: str, size: int,
                    scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors of another size, with null, NaN or infinite components, or with
    components of 2 ** 27 or more after scaling are left out.
    """
    given = F.col(f"`{vector_column}`")
    usable = (F.size(given) == size) & F.forall(
        given, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / scale))
    return rows.where(usable).select(
        F.col(f"`{id_column}`").alias("vec_id"),
        F.transform(given, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, draw: Column) -> np.ndarray:
    """The ``clusters`` vectors that come first in the order of ``draw``; fewer if there are no more."""
    chosen = vectors.select("vector", draw.alias("_draw")).orderBy(
        F.col("_draw").asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in chosen], dtype=np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much the moves ``old`` to ``new`` can shorten distances from each cluster's sphere.

    Cluster i lies within ``radius[i]`` of ``old[i]``; the result bounds, for all
    its points, the loss of distance to any other centroid.  Points that a move
    brings nearer by v lie in a cone around the direction of the move, with its tip
    halfway and a half angle whose cosine is v over the length of the move.  So the
    smallest angle between that direction and the sphere gives the bound.
    """
    if len(old) < 2:
        return np.zeros(len(old))
    moves = (new - old).astype(float)
    length = np.linalg.norm(moves, axis=1)
    to_centre = old[:, None, :] - (old + new)[None, :, :] / 2
    away = np.linalg.norm(to_centre, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((to_centre * moves).sum(axis=2) / (away * length), -1, 1))
        spread = np.arcsin(np.clip(radius[:, None] * (1 + SLACK) / away, 0, 1))
    nearest = np.clip(np.nan_to_num(angle - spread), 0, np.pi / 2)
    nearest[away <= radius[:, None] * (1 + SLACK)] = 0
    loss = length * np.cos(nearest)
    np.fill_diagonal(loss, 0)
    return loss.max(axis=1) + SLACK * (1 + length.max())


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def reassign(vectors: np.ndarray, cluster: np.ndarray, bound: np.ndarray, centroids: np.ndarray,
             loss: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid, squared distance to it and lower bound for the others, of each vector.

    ``bound`` held before the centroids moved.  Of equally near centroids the first counts.
    """
    cluster, bound = cluster.copy(), bound - loss[cluster]
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    unsure = np.flatnonzero(np.sqrt(distance) * (1 + SLACK) + SLACK >= bound)
    if len(unsure):
        every = squared_distances(vectors[unsure], centroids)
        cluster[unsure] = every.argmin(axis=1)
        distance[unsure] = every.min(axis=1)
        bound[unsure] = (np.sqrt(np.partition(every, 1, axis=1)[:, 1]) if len(centroids) > 1
                         else np.inf)
    return cluster, distance, bound


def _assigned(rows: DataFrame, centroids: np.ndarray, loss: np.ndarray) -> DataFrame:
    kind = dict(rows.dtypes)["vec_id"]

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy().astype(np.int64) \
                    .reshape(batch.num_rows, -1)
                new = reassign(vectors, batch.column("cluster").to_numpy(),
                               batch.column("bound").to_numpy(), centroids, loss)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), *map(pa.array, new)],
                    ["vec_id", "vector", "cluster", "distance", "bound"])

    return rows.select("vec_id", "vector", "cluster", "bound").mapInArrow(
        run, f"vec_id {kind}, vector array<int>, cluster int, distance long, bound double")


def _cluster_totals(rows: DataFrame, size: int) -> dict:
    """Rows, farthest member, summed distance and component sums of each cluster that has rows."""
    sums = [F.sum(F.col("vector")[i]).alias(f"sum_{i}") for i in range(size)]
    found = rows.groupBy("cluster").agg(
        F.count("*").alias("rows"), F.max("distance").alias("farthest"),
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia"), *sums)
    return {r["cluster"]: r for r in found.collect()}


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, list]:
    """Cluster ``vectors`` (``vec_id``, ``vector``), starting from ``centroids``.

    Each of ``rounds`` rounds assigns every vector to the nearest centroid and moves
    each centroid to the mean of its vectors, rounded down; one without vectors
    stays.  Then vectors are assigned once more.  Returns the rows with ``cluster``
    and ``distance`` (squared), and per centroid its components and the sum of its
    vectors' distances.  Repeated rows count as often as they occur.
    """
    size = centroids.shape[1] if len(centroids) else 0
    table = StepTable(vectors.sparkSession)
    rows = vectors.withColumns({"cluster": F.lit(0), "bound": F.lit(0.0)})
    if not size:
        return rows.select("vec_id", "cluster", F.lit(0).cast("long").alias("distance")).limit(0), []
    loss = np.full(len(centroids), np.inf)  # nothing is proven yet
    for turn in range(rounds + 1):
        rows = table.replace(_assigned(rows, centroids, loss))
        totals = _cluster_totals(rows, size)
        if turn < rounds:
            moved = centroids.copy()
            for at, r in totals.items():
                moved[at] = [r[f"sum_{i}"] // r["rows"] for i in range(size)]
            radius = np.array([np.sqrt(totals[i]["farthest"]) if i in totals else 0.0
                               for i in range(len(centroids))])
            loss, centroids = loosening(centroids, moved, radius), moved
    described = [(c.tolist(), int(totals[i]["inertia"]) if i in totals else 0)
                 for i, c in enumerate(centroids)]
    return rows.select("vec_id", "cluster", "distance"), described


def centroid_digest(components: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
