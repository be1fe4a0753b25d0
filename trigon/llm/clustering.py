"""Clusters of vectors around moving centroids, with bounds that spare most distances.

Every vector keeps a lower bound on its distance to all centroids but its own. When the
centroids move, the bound has to be loosened by as much as any of them may have come closer.
The plain way takes the longest move. Here, each cluster is a sphere around its old centroid,
and planar geometry tells how much closer a moved centroid can be to any point of the sphere:
little if it moved sideways, less than nothing if it moved away. A vector that is closer to its
own centroid than its bound stays; only the others are compared with all centroids.

Vectors are kept in blocks of rows, with their clusters and bounds beside them, and each
round writes a new table of blocks. Tasks add up their own sums per cluster, so that a few
numbers per cluster and task are all that has to be moved. All distances that decide
are whole numbers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.storage import RoundTable

CLUSTERS = 40
ROUNDS = 5
SEED = 2

BLOCKS = "ids binary, vectors binary, clusters binary, bounds binary, distances binary"
SUMS = "cluster int, n long, sums array<long>, radius double, inertia long"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors (rows) to centroids (columns)."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = float if 4.0 * float(largest) ** 2 * vectors.shape[1] < 2**52 else np.int64  # floats are exact so far, and faster
    x, c = vectors.astype(kind), centroids.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """By how much centroid j may get closer to any point of cluster i's sphere, when centroids move from old to new.

    For a point x, the gain |x - old| - |x - new| is the difference of the squares over the
    sum of both distances. In the plane through the sphere's centre and the two places of the
    centroid, the difference of the squares grows evenly along the move, so the sphere's radius
    limits it; the radius limits the sum as well. The gain is never above the length of the move.
    """
    apart = lambda a, b: np.sqrt(((a[:, None].astype(float) - b[None].astype(float)) ** 2).sum(axis=2))
    moved = np.sqrt(((new.astype(float) - old.astype(float)) ** 2).sum(axis=1))
    before, after, radius = apart(old, old), apart(old, new), radii[:, None]
    squares = before**2 - after**2 + 2 * moved * radius
    nearest = np.maximum(np.maximum(before - radius, 0) + np.maximum(after - radius, 0), moved)
    total = np.where(squares > 0, nearest, before + after + 2 * radius)
    return np.minimum(np.divide(squares, total, out=np.zeros_like(squares), where=(moved > 0) & (total > 0)), moved)


@dataclass(frozen=True)
class Centroids:
    """Places of the centroids, and how much the bounds of each cluster's vectors have to be loosened first."""

    places: np.ndarray
    loosened: np.ndarray

    def moved(self, new: np.ndarray, radii: np.ndarray) -> Centroids:
        closer = loosening(self.places, new, radii)
        np.fill_diagonal(closer, -math.inf)
        most = closer.max(axis=1)
        return Centroids(new, np.where(np.isfinite(most), most + 1e-9 * (1 + np.abs(most)), 0.0))

    def assign(self, vectors: np.ndarray, clusters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """New clusters, bounds and squared distances of vectors, and how many were compared with all centroids.

        The nearest centroid wins, and the lower number among equally near ones.
        """
        bounds = bounds - self.loosened[clusters]
        away = vectors.astype(np.int64) - self.places[clusters]
        distances = (away * away).sum(axis=1)
        unsure = np.flatnonzero(np.sqrt(distances) * (1 + 1e-9) + 1e-6 >= bounds)
        if len(unsure):
            every = squared_distances(vectors[unsure], self.places)
            best = every.argmin(axis=1)
            rows = np.arange(len(unsure))
            clusters, distances = clusters.copy(), distances.copy()
            clusters[unsure], distances[unsure] = best, every[rows, best]
            others = every.astype(float)
            others[rows, best] = math.inf
            bounds[unsure] = np.sqrt(others.min(axis=1)) * (1 - 1e-9)
        return clusters, bounds, distances, len(unsure)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (id, vector) as blocks: one row of packed numbers for each batch."""
    for batch in batches:
        if batch.num_rows:
            ids = batch["id"].to_numpy()
            flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
            small = np.abs(flat).max(initial=0) < 2**15
            blank = np.zeros(len(ids), np.int16), np.full(len(ids), -math.inf), np.zeros(len(ids), np.int64)
            yield _block(ids.astype(np.int64), flat.astype(np.int16 if small else np.int64), *blank)


def _block(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(c).tobytes()], pa.binary()) for c in columns], [f.split()[0] for f in BLOCKS.split(", ")])


def _round(centroids: Centroids) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assigns the vectors of each block; a task's last rows are its sums per cluster."""
    count, width = centroids.places.shape
    block_names, sum_names = ([f.split()[0] for f in s.split(", ")] for s in (BLOCKS, SUMS))
    sum_types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.float64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, inertia = np.zeros(count, np.int64), np.zeros(count, np.int64)
        sums, farthest = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                size = len(row["vectors"]) // (len(ids) * width)
                vectors = np.frombuffer(row["vectors"], f"i{size}").reshape(-1, width)
                clusters, bounds, distances, _ = centroids.assign(vectors, np.frombuffer(row["clusters"], np.int16), np.frombuffer(row["bounds"]))
                np.add.at(sums, clusters, vectors)
                np.add.at(n, clusters, 1)
                np.add.at(inertia, clusters, distances)
                np.maximum.at(farthest, clusters, distances)
                made = _block(ids, vectors, clusters.astype(np.int16), bounds, distances)
                yield pa.RecordBatch.from_arrays([*made.columns, *(pa.nulls(1, t) for t in sum_types)], block_names + sum_names)
        used = np.flatnonzero(n)
        values = [used, n[used], list(sums[used]), np.sqrt(farthest[used]), inertia[used]]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(used), pa.binary()) for _ in block_names] + [pa.array(v, t) for v, t in zip(values, sum_types)], block_names + sum_names
        )

    return run


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            kinds = {"ids": np.int64, "clusters": np.int16, "distances": np.int64}
            ids, clusters, distances = (np.frombuffer(row[c], k) for c, k in kinds.items())
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(clusters.astype(np.int32)), pa.array(distances)], ["id", "cluster", "distance"])


def _totals(state: DataFrame, count: int, width: int) -> tuple[np.ndarray, list[list[int]], np.ndarray, list[int]]:
    """Size, sums, radius and inertia of every cluster; ``count * width`` numbers."""
    rows = state.where("cluster IS NOT NULL")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    sizes, radii, inertia = [0] * count, np.zeros(count), [0] * count
    for r in rows.groupBy("cluster").agg(F.sum("n").alias("n"), F.max("radius").alias("radius"), exact("inertia").alias("inertia")).collect():
        sizes[r.cluster], radii[r.cluster], inertia[r.cluster] = r.n, r.radius, int(r.inertia)
    sums = [[0] * width for _ in range(count)]
    for r in rows.select("cluster", F.posexplode("sums").alias("at", "x")).groupBy("cluster", "at").agg(exact("x").alias("x")).collect():
        sums[r.cluster][r["at"]] = int(r.x)
    return np.array(sizes), sums, radii, inertia


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the lowest hashes, one for each cluster as far as there are any."""
    hashed = vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("hash"), "vector")
    return np.array([r.vector for r in hashed.orderBy("hash", "vector").limit(clusters).collect()], np.int64)


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Clusters ``vectors`` (id: long, vector: array of long, all of one length) by k-means.

    Starts from ``first_centroids``. Each round assigns every vector to the nearest centroid (ties:
    the lower number) and moves centroids to the floor of their vectors' mean; those without vectors stay.
    Vectors are then assigned once more. Returns id, cluster, distance (squared), cluster_inertia
    and inertia (distances summed over the cluster and over all) and centroid_sha256, a hash of the
    centroid's numbers joined by commas. Rows with a null id or vector take no part; repeated
    rows count each. Squared distances must fit a long. No vectors: no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("id IS NOT NULL AND vector IS NOT NULL").select(F.col("id").cast("long"), "vector")
    result = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    places = first_centroids(vectors, clusters, seed)
    if not len(places):
        return spark.createDataFrame([], result)
    table = RoundTable(spark)
    state = vectors.mapInArrow(_pack, BLOCKS)
    centroids = Centroids(places, np.zeros(len(places)))
    for i in range(rounds + 1):
        state = table.save(state.mapInArrow(_round(centroids), f"{BLOCKS}, {SUMS}"))
        sizes, sums, radii, inertia = _totals(state, *places.shape)
        if i < rounds:
            places = np.array([[x // n for x in s] if n else list(old) for s, n, old in zip(sums, sizes.tolist(), places)], np.int64)
            centroids = centroids.moved(places, radii)
            state = state.where("ids IS NOT NULL").select(*[f.split()[0] for f in BLOCKS.split(", ")])
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in places.tolist()]
    of_cluster = spark.createDataFrame(
        [(i, inertia[i], sum(inertia), digests[i]) for i in range(len(places))], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    each = state.where("ids IS NOT NULL").select("ids", "clusters", "distances").mapInArrow(_unpack, "id long, cluster int, distance long")
    return each.join(F.broadcast(of_cluster), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
