"""Shared utilities for clustering and compression: embedding quantization and Lloyd's algorithm in integer arithmetic.

Integer addition is associative and commutative, so results are deterministic regardless of partitioning or task
retries.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    call_function,
    col,
    floor,
    forall,
    greatest,
    pmod,
    raise_error,
    transform,
    when,
)

from drugweave.sources.folders import make_scratch_path

QUANTIZATION_SCALE = 1024

# Maximum number of vectors a task searches for at a time, regardless of the Arrow batch size.
VECTORS_PER_BATCH = 1 << 13


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the rows whose `embedding` is not null and has only finite components."""
    return embeddings.filter(
        forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    )


def quantize_embeddings(
    embeddings: DataFrame, n_dims: int, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Replace each component x of `embedding` with floor(scale * x).

    The job fails if a component is large enough that a squared distance in `n_dims` dimensions could overflow 64 bits.
    The limit is about 90,000 for 64 dimensions at the default scale.
    """
    limit = isqrt((1 << 61) // n_dims) // 2
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    max_abs = (
        greatest(
            array_max("embedding").cast("double"),
            -array_min("embedding").cast("double"),
        )
        * scale
    )
    overflow_error = raise_error(
        f"A component of an embedding lies beyond {limit / scale:g}; use a smaller scale."
    )
    return embeddings.withColumn(
        "embedding", when(max_abs > limit, overflow_error).otherwise(quantized)
    )


def materialize_vectors(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in shared scratch storage, so each iteration reads only the columns it needs."""
    path = make_scratch_path(rows.sparkSession, "vectors")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_steps(rows: pa.Array | pa.RecordBatch) -> Iterator:
    return (
        rows[start : start + VECTORS_PER_BATCH]
        for start in range(0, len(rows), VECTORS_PER_BATCH)
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances with shape (len(left), len(right)). Exact for integer inputs.

    BLAS only multiplies floating-point matrices. No partial sum of a dot product exceeds the larger squared norm, so
    while the squared norms are below 2^53, doubles represent every intermediate value exactly in any summation order.
    """
    left_norms = squared_norms(left)
    right_norms = squared_norms(right)
    if max(left_norms.max(initial=0), right_norms.max(initial=0)) < 1 << 53:
        dot_products = (left.astype(float) @ right.astype(float).T).astype(
            np.result_type(left, right), copy=False
        )
    else:
        dot_products = left @ right.T
    return left_norms[:, None] - 2 * dot_products + right_norms


def write_centroids(
    spark: SparkSession, centres: np.ndarray, path: str, scale: int = QUANTIZATION_SCALE
) -> None:
    """Write centroids or codebooks to a new Parquet directory, along with the `scale` they were fitted at."""
    model = pa.table(
        {"shape": [centres.shape], "scale": [scale], "components": [centres.ravel()]}
    )
    spark.createDataFrame(model).write.parquet(path)


def read_centroids(spark: SparkSession, path: str) -> tuple[np.ndarray, int]:
    """Read the centroids and scale saved by `write_centroids`, to assign, encode or decode vectors in a later job."""
    (model,) = spark.read.parquet(path).collect()
    return np.array(model.components, np.int64).reshape(model.shape), model.scale


def run_lloyd_iterations(
    rows: DataFrame,
    centres: np.ndarray,
    make_assigner: Callable[
        [np.ndarray], Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    ],
    max_iterations: int,
) -> np.ndarray:
    """Update each centroid to the componentwise floor(sum / count) of its points, up to `max_iterations` times.

    `make_assigner(centres)` returns a function that maps a batch of `rows` to its points and each point's centroid
    index. The centroid of an empty cluster is left unchanged. Iteration stops early once no centroid changes.

    Each task pre-aggregates its points, so it emits at most one row per centroid component regardless of cluster size.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch], centres: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        assign = make_assigner(centres)
        sums = np.zeros_like(centres)
        counts = np.zeros(len(centres), np.int64)
        for points, labels in (
            assign(chunk) for batch in batches for chunk in in_steps(batch)
        ):
            order = np.argsort(labels)
            cluster_ids, starts, sizes = np.unique(
                labels[order], return_index=True, return_counts=True
            )
            sums[cluster_ids] += np.add.reduceat(points[order], starts)
            counts[cluster_ids] += sizes
        counts = counts.repeat(centres.shape[1])
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": flat_indices,
                "total": sums.flat[flat_indices],
                "n_points": counts[flat_indices],
            }
        )

    total = F.sum(col("total").cast("decimal(20, 0)"))
    n_points = F.sum("n_points")
    floored_mean = call_function("div", total - pmod(total, n_points), n_points)
    for _ in range(max_iterations):
        means = (
            rows.mapInArrow(
                partial(compute_partial_sums, centres=centres),
                "cell bigint, total bigint, n_points bigint",
            )
            .groupBy("cell")
            .agg(floored_mean.alias("mean"))
            .toArrow()
        )
        updated_centres = centres.copy()
        updated_centres.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
        if np.array_equal(updated_centres, centres):
            break
        centres = updated_centres
    return centres
