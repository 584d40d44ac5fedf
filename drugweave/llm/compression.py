"""Compress embeddings to a few bytes with product quantisation, encoding each subvector as a codebook index.

The nearest codebook entry is found with a geometric near-neighbour access tree, or GNAT (Brin). Each node has a few
split points, and every other entry is assigned to the subtree of its nearest split point. The node stores the range of
distances between each split point and each subtree. By the triangle inequality, a query's distance to any split point
then gives a lower bound on its distance to each subtree.

A subtree is pruned only if it is strictly farther than the best entry so far, with all square roots rounded
conservatively. The search therefore visits every entry tied for the minimum distance, and ties are resolved in exact
integer arithmetic.
"""

from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    lower,
    size,
    struct,
    when,
)

from drugweave.llm.texts import unflatten_bytes, flatten_bytes
from drugweave.llm.vectors import (
    QUANTIZATION_SCALE,
    quantize_embeddings,
    filter_finite_vectors,
    in_steps,
    run_lloyd_iterations,
    to_matrix,
    squared_distances,
    materialize_vectors,
)
from drugweave.operators.skew import join_totals

SPLITS_PER_NODE = 24

# Safety factors for square roots. The margin far exceeds the floating-point error of a square root or a subtraction.
ROUND_UP, ROUND_DOWN = 1 + 2.0**-40, 1 - 2.0**-40


class Node(NamedTuple):
    """A GNAT node. `indexes` holds the codebook index of each split point, in ascending order."""

    indexes: np.ndarray
    splits: np.ndarray
    subtrees: list["Node"]
    # Distances from split point i to the entries of subtree j lie between `nearest[i, j]` and `farthest[i, j]`.
    nearest: np.ndarray
    farthest: np.ndarray


class CompressionResult(NamedTuple):
    """The rows with their `code`, and the integer `codebooks` indexed by subvector, entry and dimension."""

    encoded: DataFrame
    codebooks: np.ndarray


def build_tree(codebook: np.ndarray, n_splits: int = SPLITS_PER_NODE) -> Node:
    """Build a GNAT for a codebook, keeping only the first of any duplicate entries as ties go to the lowest index."""

    def build_node(indexes: np.ndarray) -> Node:
        pairwise_sq = squared_distances(codebook[indexes], codebook[indexes])
        # Farthest-first traversal: each new split point is the entry farthest from those already selected.
        selected = [0]
        while len(selected) < min(n_splits, len(indexes)):
            selected.append(pairwise_sq[selected].min(axis=0).argmax())
        selected.sort()
        assignments = pairwise_sq[selected].argmin(axis=0)
        assignments[selected] = -1
        groups = [
            np.flatnonzero(assignments == split)
            for split in np.unique(assignments[assignments >= 0])
        ]
        distances = np.sqrt(pairwise_sq[selected])
        return Node(
            indexes[selected],
            codebook[indexes[selected]],
            [build_node(indexes[group]) for group in groups],
            np.array([distances[:, group].min(axis=1) for group in groups]).T
            * ROUND_DOWN,
            np.array([distances[:, group].max(axis=1) for group in groups]).T
            * ROUND_UP,
        )

    return build_node(np.sort(np.unique(codebook, axis=0, return_index=True)[1]))


def nearest_entries(
    tree: Node, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's nearest entry (lowest index on ties), squared distance and number of entries compared.

    Queries traverse the tree as a batch, and each node processes only the queries that have not pruned it.
    """
    best_index = np.zeros(len(queries), np.int64)
    n_compared = np.zeros(len(queries), np.int32)
    best_distance = np.full(len(queries), np.iinfo(np.int64).max)

    def visit(node: Node, rows: np.ndarray) -> None:
        distances_sq = squared_distances(node.splits, queries[rows])
        index = node.indexes[distances_sq.argmin(axis=0)]
        distance = distances_sq.min(axis=0)
        is_better = (distance < best_distance[rows]) | (
            (distance == best_distance[rows]) & (index < best_index[rows])
        )
        best_index[rows[is_better]], best_distance[rows[is_better]] = (
            index[is_better],
            distance[is_better],
        )
        n_compared[rows] += len(node.splits)
        if not node.subtrees:
            return

        lower_bounds = np.full((len(node.subtrees), len(rows)), -np.inf)
        for split_distance, range_min, range_max in zip(
            np.sqrt(distances_sq), node.nearest, node.farthest
        ):
            np.maximum(
                lower_bounds,
                range_min[:, None] - split_distance * ROUND_UP,
                out=lower_bounds,
            )
            np.maximum(
                lower_bounds,
                split_distance * ROUND_DOWN - range_max[:, None],
                out=lower_bounds,
            )

        # Each query visits the subtree with the smallest lower bound first, so more of the others can be pruned.
        is_first_pass = (
            lower_bounds.argmin(axis=0) == np.arange(len(lower_bounds))[:, None]
        )
        for pass_masks in (is_first_pass, ~is_first_pass):
            for subtree, lower_bound, mask in zip(
                node.subtrees, lower_bounds, pass_masks
            ):
                if len(
                    active_rows := rows[
                        mask & (lower_bound <= np.sqrt(best_distance[rows]) * ROUND_UP)
                    ]
                ):
                    visit(subtree, active_rows)

    visit(tree, np.arange(len(queries)))
    return best_index, best_distance, n_compared


def build_encoder(codebooks: np.ndarray) -> Callable[[np.ndarray], list[np.ndarray]]:
    """Build an encoder that maps full vectors to the three outputs of `nearest_entries`, one column per subvector."""
    trees = [build_tree(codebook) for codebook in codebooks if len(codebook)]

    def encode(vectors: np.ndarray) -> list[np.ndarray]:
        part_results = map(nearest_entries, trees, np.hsplit(vectors, len(trees)))
        return [np.column_stack(results) for results in zip(*part_results)]

    return encode


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add `code`, `error` and `n_compared` to rows with a quantised `embedding`, as described in `compress_vectors`."""
    n_parts, n_entries, part_dims = codebooks.shape
    output_columns = ["code", "error", "n_compared"]

    @arrow_udf("struct<code: binary, error: bigint, n_compared: int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = build_encoder(
            codebooks if n_entries else np.zeros((n_parts, 1, part_dims), np.int64)
        )
        for chunk in (chunk for batch in batches for chunk in in_steps(batch)):
            indexes, errors, n_compared = encode(
                to_matrix(chunk.fill_null([0] * n_parts * part_dims))
            )
            codes = unflatten_bytes(
                indexes.astype(np.uint8), np.arange(len(chunk) + 1) * n_parts
            ).cast(pa.binary())
            totals = [
                pa.array(errors.sum(axis=1)),
                pa.array(n_compared.sum(axis=1, dtype=np.int32)),
            ]
            yield pa.StructArray.from_arrays(
                [codes, *totals], output_columns, mask=chunk.is_null()
            )

    row = col("row")
    for name in output_columns:
        row = row.withField(name, col("nearest")[name])
    valid_embedding = when(
        (size("embedding") == n_parts * part_dims) & (n_entries > 0), col("embedding")
    )
    encoded_df = vectors.select(
        struct("*").alias("row"), encode_batches(valid_embedding).alias("nearest")
    )
    return encoded_df.select(row.alias("row")).select("row.*")


def encode_embeddings(
    embeddings: DataFrame, codebooks: np.ndarray, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Encode new rows with fitted `codebooks`, in a single pass with no shuffle.

    Filtering and output columns match `compress_vectors`, and each row is encoded independently. Empty codebooks
    produce null codes.
    """
    n_parts, _, part_dims = codebooks.shape
    return encode_vectors(
        quantize_embeddings(
            filter_finite_vectors(embeddings), n_parts * part_dims, scale
        ),
        codebooks,
    )


def decode_vectors(code: str | Column, codebooks: np.ndarray) -> Column:
    """Reconstruct the integer vector for each code. Null codes decode to null."""
    n_parts, _, part_dims = codebooks.shape

    @arrow_udf("array<bigint>")
    def decode(codes: pa.Array) -> pa.Array:
        indexes, offsets = flatten_bytes(codes)
        vectors = codebooks[np.arange(n_parts), indexes.reshape(-1, n_parts)]
        return pa.ListArray.from_arrays(
            offsets * part_dims, vectors.ravel(), mask=codes.is_null()
        )

    return decode(code)


def compress_vectors(
    embeddings: DataFrame,
    n_parts: int = 4,
    n_entries: int = 256,
    n_iterations: int = 4,
    scale: int = QUANTIZATION_SCALE,
) -> CompressionResult:
    """Fit a codebook for each of `n_parts` equal-length subvectors and encode all rows (`vec_id`, `embedding`).

    Each component x is quantised to floor(scale * x), and the codebooks are initialised from the vectors with the
    lowest ids. Each output row has the quantised `embedding`, a `code` of one byte per subvector, the squared
    reconstruction `error`, and `n_compared`, the number of entries that were not pruned. Existing columns with those
    names are overwritten, and all others are preserved.

    - Vectors that are null or contain a null or non-finite component are dropped.
    - The codebooks are fitted for the most common vector length divisible by `n_parts`, the shorter one on ties. Empty
      vectors and vectors of any other length are excluded from fitting and get null results.
    - Ties go to the lowest entry index, so a later duplicate of an entry stays unused and is not updated.
    - Rows are not deduplicated. During initialisation, null ids sort last and duplicate ids are ordered by vector.
    - With fewer vectors than `n_entries`, there are as many entries as vectors. Empty input produces no entries.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256:
        raise ValueError(
            "A code needs at least one part, and a codebook between 1 and 256 entries."
        )
    finite_df = filter_finite_vectors(embeddings)
    length = col("length")
    length_counts = (
        finite_df.groupBy(size("embedding").alias("length"))
        .count()
        .filter((length > 0) & (length % n_parts == 0))
    )
    n_dims, _ = length_counts.orderBy(desc("count"), length).first() or (n_parts, 0)

    row_struct = struct("*").withField("embedding", lit(False)).alias("row")
    vectors = materialize_vectors(
        quantize_embeddings(finite_df, n_dims, scale).select(row_struct, "embedding")
    )
    training_df = vectors.filter(size("embedding") == n_dims)
    seeds = (
        training_df.orderBy(asc_nulls_last("row.vec_id"), "embedding")
        .limit(n_entries)
        .select("embedding")
        .toArrow()
    )
    shape = n_parts, len(seeds), (part_dims := n_dims // n_parts)
    initial_codebooks = (
        np.array(seeds[0].to_pylist(), np.int64)
        .reshape(-1, n_parts, part_dims)
        .swapaxes(0, 1)
    )

    def make_assigner(entries: np.ndarray) -> Callable:
        encode = build_encoder(entries.reshape(shape))
        part_offsets = np.arange(n_parts) * shape[1]

        def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            points = to_matrix(batch["embedding"])
            return (
                points.reshape(-1, part_dims),
                (part_offsets + encode(points)[0]).ravel(),
            )

        return assign

    codebooks = run_lloyd_iterations(
        training_df.drop("row"),
        initial_codebooks.reshape(-1, part_dims),
        make_assigner,
        n_iterations,
    ).reshape(shape)
    unpacked_df = vectors.select(
        col("row").withField("embedding", col("embedding")).alias("row")
    ).select("row.*")
    return CompressionResult(encode_vectors(unpacked_df, codebooks), codebooks)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's hex code and error, its label's total error, and a SHA-256 digest of the codebooks.

    Null labels are treated as a single group.
    """
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    encoded_df, codebooks = compress_vectors(
        embeddings.select("vec_id", "embedding", "label")
    )
    # Wrap the label in an array to make the join key null-safe in a plain equi-join.
    encoded_df = materialize_vectors(
        encoded_df.drop("embedding").withColumn("label", array("label"))
    )
    label_totals = encoded_df.groupBy("label").agg(
        F.sum("error").alias("label_error"), count("*").alias("n_vectors")
    )
    return join_totals(encoded_df, label_totals, ["label"], "n_vectors").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
        "n_compared",
    )
