"""Cluster vectors around centroids, in integers and hence exactly.

Two centroids are told apart by the plane halfway between them: a vector's
nearer one is the sign of one product with the plane's normal, less a threshold.
A vector's centroids meet in a tournament, in which each test eliminates one, so
only the winner's distance is computed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table, written
from .vectors import group_means, matrix, whole_vectors

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64
SEED = 3


class Tournament:
    """The planes between all pairs of ``centroids``, one centroid per row."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = c = centroids.astype(np.int64)
        squares = (c * c).sum(axis=1)
        self.normals = 2 * (c[None, :] - c[:, None])            # from the first centroid to the second
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; of
        equally near ones, the smaller number."""
        vectors = vectors.astype(np.int64)
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        away = vectors - self.centroids[best]
        return best, np.einsum("ij,ij->i", away, away)


def cluster(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, seed: int = SEED,
) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all), ``centroid`` (its final components) and ``centroid_sha256``.

    Components x of ``embedding`` become floor(1024 * x).  Vectors that are NULL,
    broken or not of ``components`` components are left out.  The centroids start
    as the vectors whose ids come first by SHA-256 of ``seed:vec_id``; with fewer
    vectors there are fewer clusters.  In each round a centroid moves to the floor
    of its vectors' mean; one without vectors stays.  Repeated rows count each
    time and get equal results; NULL ids come last.
    """
    packed = written(whole_vectors(vectors, components).drop("label"), "vectors")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = packed.orderBy(first.asc_nulls_last(), "packed").limit(clusters).select("packed").toArrow()["packed"].combine_chunks()
    centroids = matrix(start, components).astype(np.int64)

    def totals(planes: Tournament) -> dict[int, tuple[list[int], int]]:
        def assign(block: np.ndarray):
            best, distance = planes.nearest(block)
            yield best, block, distance

        return group_means(packed, components, components, assign)

    for _ in range(rounds):
        for number, (mean, _) in totals(Tournament(centroids)).items():
            centroids[number] = mean
    planes = Tournament(centroids)
    inertia = {number: distance for number, (_, distance) in totals(planes).items()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def run(batches):
        for batch in batches:
            best, distance = planes.nearest(matrix(batch["packed"], components))
            numbers = best.tolist()
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"], pa.array(best, pa.int32()), pa.array(distance), pa.array([inertia[b] for b in numbers], pa.int64()),
                pa.array([sum(inertia.values())] * len(best), pa.int64()),
                pa.array([planes.centroids[b] for b in numbers], pa.list_(pa.int64())), pa.array([digests[b] for b in numbers], pa.string()),
            ], names)

    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>, centroid_sha256 string"
    names = [field.split()[0] for field in schema.split(", ")]
    return packed.mapInArrow(run, schema)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster(table(spark, tables_dir, "embeddings")).drop("centroid")
