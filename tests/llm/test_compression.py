"""Compare product quantization codes with a brute-force search of each subvector's codebook."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from drugweave.llm import compression
from drugweave.operators import skew
from tests.llm.embeddings import (
    EDGE_CASE_ROWS,
    read_quantized_rows,
    run_lloyd_kmeans,
    nearest,
    random_vector,
    read_rows,
    write_embeddings,
)
from tests.support import assert_rows


def brute_force(folder):
    rows = sorted(
        read_quantized_rows(folder),
        key=lambda row: (row[0] is None, row[0] or 0, row[1]),
    )
    subspaces = [
        [vector[len(vector) // 4 * part :][: len(vector) // 4] for _, vector, _ in rows]
        for part in range(4)
    ]
    codebooks = [
        run_lloyd_kmeans(subvectors, subvectors[:256], 4) for subvectors in subspaces
    ]
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for entry in codebook for x in entry
        ).encode()
    ).hexdigest()
    encoded_rows, label_errors = [], Counter()
    for (vec_id, _, label), *subvectors in zip(rows, *subspaces):
        errors, indexes = zip(*map(nearest, subvectors, codebooks))
        encoded_rows.append((vec_id, bytes(indexes).hex(), sum(errors), label))
        label_errors[label] += sum(errors)
    return [(*row, label_errors[label], digest) for *row, label in encoded_rows]


def test_codes_match_brute_force(spark, tmp_path, small_folder):
    rows = [
        *read_rows(small_folder),
        *EDGE_CASE_ROWS,
        *((1000 + n, random_vector("hot"), 1) for n in range(100)),
    ]
    folder = write_embeddings(tmp_path, rows)
    assert_rows(
        compression.embedding_codes(spark, folder).drop("n_compared"),
        brute_force(folder),
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        EDGE_CASE_ROWS[:5],
        EDGE_CASE_ROWS,
        [(n, [0.25] * 8, n % 7) for n in range(300)],
    ],
    ids=["empty", "nothing kept", "fewer than entries", "all equal"],
)
def test_handles_few_distinct_vectors_and_labels_over_broadcast_limit(
    spark, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    folder = write_embeddings(tmp_path, rows)
    result = compression.embedding_codes(spark, folder)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "bigint",
        "string",
        "int",
    ]
    assert_rows(result.drop("n_compared"), brute_force(folder))


@pytest.mark.parametrize("n_splits", [2, compression.SPLITS_PER_NODE])
@pytest.mark.parametrize("direction", [[1], [1, 1], [3 * 10**5 + 1, 7, -(10**5)]])
@pytest.mark.parametrize("n_dims, spread", [(1, 200), (3, 5)])
def test_tree_search_breaks_ties_by_lowest_index(n_splits, direction, n_dims, spread):
    """The triangle inequality is tight for collinear points, so a misrounded square root would prune a tied entry."""
    rng = np.random.default_rng(n_dims)
    codebook = np.kron(rng.integers(-spread, spread, (256, n_dims)) * 2, direction)
    queries = np.kron(rng.integers(-2 * spread, 2 * spread, (4000, n_dims)), direction)
    indexes, min_distances, n_compared = compression.nearest_entries(
        compression.build_tree(codebook, n_splits), queries
    )
    exact_distances = ((queries[:, None] - codebook) ** 2).sum(axis=2)
    assert (indexes == exact_distances.argmin(axis=1)).all() and (
        min_distances == exact_distances.min(axis=1)
    ).all()
    assert n_compared.mean() < len(codebook) / 4


def test_reconstruction_error_matches_reported_error_and_other_columns_are_preserved(
    spark, tmp_path
):
    rows = [(n, random_vector(n, 6), n) for n in range(60)] + [
        (-1, [], 0),
        (-2, [0.5] * 5, 0),
        (-3, [0.5] * 4, 0),
    ]
    embeddings = spark.read.parquet(
        f"{write_embeddings(tmp_path, rows)}/embeddings.parquet"
    )
    encoded, codebooks = compression.compress_vectors(
        embeddings, n_parts=2, n_entries=5
    )
    assert encoded.columns == embeddings.columns and codebooks.shape == (2, 5, 3)
    decoded = encoded.withColumn(
        "decoded", compression.decode_vectors("code", codebooks)
    ).collect()
    assert sorted((row.vec_id, row.row) for row in decoded) == [
        (n, "row") for n in range(-3, 60)
    ]
    for row in decoded:
        if row.vec_id < 0:
            assert (row.code, row.error, row.decoded) == (None, None, None)
        else:
            assert row.error == nearest(row.embedding, [row.decoded])[0] > 0
