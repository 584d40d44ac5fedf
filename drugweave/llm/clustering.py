"""Cluster embeddings with k-means, to balance or inspect a corpus by topic.

The nearest-centroid search uses n-simplex projection (Connor et al.). A few pivots span a base simplex, and a point's
distances to them determine its apex over that base: a projection onto the pivots' hyperplane plus an altitude. The
distance between two apexes is a lower bound on the true distance if they are on the same side of the base, and an upper
bound if they are on opposite sides. These bounds prune most centroids, and only the remaining candidates are compared
with the vector itself, in exact integer arithmetic.

Each vector's pivot distances are computed once, stored alongside it and reused in every iteration.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit, sha2, size, struct

from drugweave.llm.vectors import (
    QUANTIZATION_SCALE,
    quantize_embeddings,
    filter_finite_vectors,
    in_steps,
    run_lloyd_iterations,
    to_matrix,
    squared_distances,
    squared_norms,
    materialize_vectors,
)

N_PIVOTS = 16

# Sample size for pivot selection. The pivots affect how much is pruned, but never the clustering result.
PIVOT_SAMPLE_ROWS = 256

# Error tolerance for an apex, relative to its distance from the first pivot. An altitude near zero is the square root
# of a difference and loses half of its significant digits, so its error is about 1e-7.
APEX_SLACK = 1e-5


class Simplex:
    """The base simplex spanned by affinely independent integer pivots."""

    def __init__(self, pivots: np.ndarray):
        edges = pivots[1:] - pivots[0]
        self.pivots = pivots
        self.squared_edges = squared_norms(edges)
        # With the first pivot at the origin, the rows of the Cholesky factor are the coordinates of the other pivots,
        # each using one more dimension than the previous one.
        self.to_foot = np.linalg.inv(np.linalg.cholesky(edges @ edges.T)).T

    def apexes(self, pivot_distances: np.ndarray) -> np.ndarray:
        """Compute apex coordinates, with the altitude last, from each point's squared distances to the pivots."""
        base_coords = (
            (pivot_distances[:, :1] - pivot_distances[:, 1:] + self.squared_edges)
            / 2
            @ self.to_foot
        )
        return np.column_stack(
            [
                base_coords,
                np.sqrt((pivot_distances[:, 0] - squared_norms(base_coords)).clip(0)),
            ]
        )


class Clustering(NamedTuple):
    """The rows with their assigned `cluster`, and the integer `centroids` matrix with one row per cluster."""

    assigned: DataFrame
    centroids: np.ndarray


def choose_pivots(
    sample: np.ndarray, centroids: np.ndarray, n_pivots: int
) -> np.ndarray:
    """Select pivots: the sample mean, plus one point along each direction in which centroids are likely to lie.

    The bounds are tight for centroids near the pivots' hyperplane. Centroids start at the given positions and drift
    towards the principal axes. The directions are orthogonalised, so the simplex is non-degenerate even if all vectors
    are equal.
    """
    n_dims = sample.shape[1]
    sample = sample if len(sample) else np.zeros((1, n_dims))
    mean = sample.mean(axis=0).round()
    principal_axes = np.linalg.svd(sample - mean, full_matrices=False).Vh
    directions = np.linalg.qr(
        np.vstack([centroids - mean, mean, principal_axes])[: n_pivots - 1].T
    ).Q.T
    # Use edges long enough that rounding to integers barely changes the angles between them.
    edge_length = max(np.abs(sample).max(), 4 * n_dims)
    return np.vstack([mean, mean + edge_length * directions]).round().astype(np.int64)


def compute_distance_bounds(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the true distance for each pair of a `left` and a `right` apex."""
    tolerance = APEX_SLACK * (
        np.sqrt(squared_norms(left))[:, None] + np.sqrt(squared_norms(right))
    )
    lower_sq = squared_distances(left, right).clip(0)
    return (
        np.sqrt(lower_sq) - tolerance,
        np.sqrt(lower_sq + 4 * np.outer(left[:, -1], right[:, -1])) + tolerance,
    )


def find_nearest_centroids(
    vectors: np.ndarray,
    pivot_distances: np.ndarray,
    centroids: np.ndarray,
    simplex: Simplex,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid (lowest index on ties), squared distance and exact comparison count."""
    centroid_apexes = simplex.apexes(squared_distances(centroids, simplex.pivots))
    lower, upper = compute_distance_bounds(
        simplex.apexes(pivot_distances), centroid_apexes
    )
    is_candidate = lower <= upper.min(axis=1, keepdims=True)

    # The exact distance to the best candidate gives a tighter upper bound for pruning the rest.
    rows = np.arange(len(vectors))
    best_candidate = np.where(is_candidate, lower + upper, np.inf).argmin(axis=1)
    distances = np.full(lower.shape, np.iinfo(np.int64).max)
    distances[rows, best_candidate] = squared_norms(vectors - centroids[best_candidate])
    is_candidate &= lower <= np.sqrt(distances[rows, best_candidate])[:, None]
    is_candidate[rows, best_candidate] = False
    for cluster, centroid in enumerate(centroids):
        candidate_rows = np.flatnonzero(is_candidate[:, cluster])
        distances[candidate_rows, cluster] = squared_norms(
            vectors[candidate_rows] - centroid
        )
    return (
        distances.argmin(axis=1).astype(np.int32),
        distances.min(axis=1),
        1 + is_candidate.sum(axis=1, dtype=np.int32),
    )


def with_pivot_distances(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    """Return the integer `embedding`, its squared distances `to_pivots`, and the other columns in a `row` struct."""

    @arrow_udf("array<bigint>")
    def compute_pivot_distances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (chunk for batch in batches for chunk in in_steps(batch)):
            distances = squared_distances(to_matrix(chunk), simplex.pivots)
            yield pa.ListArray.from_arrays(
                np.arange(len(chunk) + 1) * len(simplex.pivots), distances.ravel()
            )

    row_struct = struct("*").withField("embedding", lit(False)).alias("row")
    return vectors.select(row_struct, "embedding").withColumn(
        "to_pivots", compute_pivot_distances("embedding")
    )


def with_clusters(
    pivot_distances_df: DataFrame, centroids: np.ndarray, simplex: Simplex
) -> DataFrame:
    """Restore the rows packed by `with_pivot_distances` and add the three outputs of `find_nearest_centroids`."""
    output_columns = ["cluster", "distance", "n_compared"]

    @arrow_udf("struct<cluster: int, distance: bigint, n_compared: int>")
    def find_nearest(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            for points, pivot_distances in zip(*map(in_steps, batch)):
                results = find_nearest_centroids(
                    to_matrix(points), to_matrix(pivot_distances), centroids, simplex
                )
                yield pa.StructArray.from_arrays(results, output_columns)

    row = col("row").withField("embedding", col("embedding"))
    for name in output_columns:
        row = row.withField(name, col("nearest")[name])
    return (
        pivot_distances_df.withColumn("nearest", find_nearest("embedding", "to_pivots"))
        .select(row.alias("row"))
        .select("row.*")
    )


def cluster_vectors(
    embeddings: DataFrame,
    n_dims: int = 64,
    n_clusters: int = 8,
    n_iterations: int = 10,
    seed: int = 3,
    scale: int = QUANTIZATION_SCALE,
    n_pivots: int = N_PIVOTS,
) -> Clustering:
    """Run k-means on all rows (`vec_id`, `embedding`), quantising each component x to floor(scale * x).

    Centroids are initialised to the vectors with the smallest SHA-256 of `seed:vec_id`. Each output row has the
    quantised `embedding`, its `cluster`, the squared `distance` to its centroid, and `n_compared`, the number of
    centroids that were not pruned. Existing columns with those names are overwritten, and all others are preserved.

    - Vectors that are null, do not have `n_dims` components, or contain a null or non-finite component are dropped.
    - Ties go to the lowest cluster index, so a later duplicate of a centroid stays empty and is not updated.
    - Rows are not deduplicated. During initialisation, null ids sort last and duplicate ids are ordered by vector.
    - With fewer vectors than `n_clusters`, there are as many clusters as vectors. Empty input produces no clusters.
    """
    if min(n_dims, n_clusters, n_pivots - 1) < 1:
        raise ValueError("Clustering needs a dimension, a cluster and two pivots.")
    vectors = quantize_embeddings(
        filter_finite_vectors(embeddings).filter(size("embedding") == n_dims),
        n_dims,
        scale,
    )
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample_df = vectors.orderBy(sample_key.asc_nulls_last(), "embedding").limit(
        max(n_clusters, PIVOT_SAMPLE_ROWS)
    )
    sample = np.array(
        sample_df.select("embedding").toArrow()[0].to_pylist(), np.int64
    ).reshape(-1, n_dims)
    initial_centroids = sample[:n_clusters]
    simplex = Simplex(choose_pivots(sample, initial_centroids, n_pivots))
    cached_df = materialize_vectors(with_pivot_distances(vectors, simplex))

    def make_assigner(centroids: np.ndarray) -> Callable:
        def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            points = to_matrix(batch["embedding"])
            return (
                points,
                find_nearest_centroids(
                    points, to_matrix(batch["to_pivots"]), centroids, simplex
                )[0],
            )

        return assign

    centroids = run_lloyd_iterations(
        cached_df.drop("row"), initial_centroids, make_assigner, n_iterations
    )
    return Clustering(with_clusters(cached_df, centroids, simplex), centroids)


def assign_clusters(
    embeddings: DataFrame,
    centroids: np.ndarray,
    scale: int = QUANTIZATION_SCALE,
    n_pivots: int = N_PIVOTS,
) -> DataFrame:
    """Assign new rows to the nearest of the fitted `centroids`, in a single pass with no shuffle.

    Filtering and output columns match `cluster_vectors`, and each row is assigned independently. The pivots span the
    centroids, so with fewer clusters than pivots, almost all but the nearest centroid are pruned. The result is empty
    if there are no centroids.
    """
    n_clusters, n_dims = centroids.shape
    valid_df = filter_finite_vectors(embeddings).filter(
        (size("embedding") == n_dims) & (n_clusters > 0)
    )
    simplex = Simplex(choose_pivots(centroids, centroids, n_pivots))
    return with_clusters(
        with_pivot_distances(quantize_embeddings(valid_df, n_dims, scale), simplex),
        centroids,
        simplex,
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's cluster, the per-cluster and total inertia, and a SHA-256 digest of its centroid."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    assigned_df, centroids = cluster_vectors(embeddings.select("vec_id", "embedding"))
    assigned_df = materialize_vectors(assigned_df.drop("embedding"))

    inertias = dict(assigned_df.groupBy("cluster").agg(F.sum("distance")).collect())
    inertia_lookup = lit(
        [inertias.get(cluster, 0) for cluster in range(len(centroids))]
    ).cast("array<bigint>")
    centroid_strings = lit(
        [",".join(map(str, centroid)) for centroid in centroids.tolist()]
    ).cast("array<string>")
    return assigned_df.select(
        "vec_id",
        "cluster",
        "distance",
        inertia_lookup[col("cluster")].alias("cluster_inertia"),
        lit(sum(inertias.values())).cast("bigint").alias("inertia"),
        sha2(centroid_strings[col("cluster")], 256).alias("centroid_sha256"),
        "n_compared",
    )
