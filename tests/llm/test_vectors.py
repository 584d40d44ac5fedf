"""Check that distances are exact and that stored centroids and codebooks match brute force on new vectors."""

import numpy as np
import pytest

from drugweave.llm.clustering import assign_clusters
from drugweave.llm.compression import decode_vectors, encode_embeddings
from drugweave.llm.vectors import read_centroids, squared_distances, write_centroids
from tests.support import assert_rows, get_final_plan

SCALE = 8
VECTORS = np.random.default_rng(5).normal(size=(300, 12)).tolist()
INVALID_VECTORS = [None, [float("nan")] * 12, [None] * 12]


def squared_distance(vector, other):
    return sum((int(a) - int(b)) ** 2 for a, b in zip(vector, other))


def nearest(vector, centres):
    """Return the squared distance and index of the nearest centroid, breaking ties by lowest index."""
    return min(
        (squared_distance(vector, centroid), index)
        for index, centroid in enumerate(centres)
    )


def integers(vectors):
    return np.floor(np.array(vectors) * SCALE).astype(np.int64)


@pytest.fixture
def embeddings(spark):
    """Return embeddings whose last vector is too short, with two extra columns that collide with output names."""
    rows = [
        (vec_id, vector, "old", "old")
        for vec_id, vector in enumerate([*VECTORS, *INVALID_VECTORS, [1.0]])
    ]
    return spark.createDataFrame(
        rows, "vec_id int, embedding array<double>, cluster string, code string"
    ).coalesce(1)


@pytest.mark.parametrize("largest", [3, 1 << 24, (1 << 25) - 1, 1 << 26, 1 << 28])
def test_distances_are_exact_below_and_above_float64_precision_limit(largest):
    rng = np.random.default_rng(largest)
    left, right = rng.integers(largest - 3, largest + 1, (2, 20, 8)) * rng.choice(
        [-1, 1, 1, 1], (2, 20, 8)
    )
    assert squared_distances(left, right).tolist() == [
        [squared_distance(a, b) for b in right] for a in left
    ]


def test_assigns_new_vectors_to_nearest_stored_centroid(spark, tmp_path, embeddings):
    centroids = integers([*VECTORS[:6], VECTORS[0]])
    write_centroids(spark, centroids, f"{tmp_path}/model", SCALE)
    assigned = assign_clusters(embeddings, *read_centroids(spark, f"{tmp_path}/model"))
    expected = [
        (vec_id, *nearest(vector, centroids), "old")
        for vec_id, vector in enumerate(integers(VECTORS))
    ]
    assert_rows(assigned.select("vec_id", "distance", "cluster", "code"), expected)
    assert "Exchange" not in get_final_plan(assigned)
    assert np.mean([row.n_compared for row in assigned.collect()]) < 2


def test_encodes_and_decodes_new_vectors_with_stored_codebooks(
    spark, tmp_path, embeddings
):
    write_centroids(
        spark,
        integers(VECTORS[:60] * 2).reshape(120, 3, 4).swapaxes(0, 1),
        f"{tmp_path}/model",
        SCALE,
    )
    codebooks, scale = read_centroids(spark, f"{tmp_path}/model")
    expected = [(len(VECTORS) + len(INVALID_VECTORS), None, None, None)]
    for vec_id, vector in enumerate(integers(VECTORS)):
        errors, code = zip(*map(nearest, vector.reshape(3, 4), codebooks))
        expected.append(
            (
                vec_id,
                bytes(code),
                sum(errors),
                codebooks[range(3), code].ravel().tolist(),
            )
        )
    assert expected[1][2] == 0
    encoded = encode_embeddings(embeddings, codebooks, scale)
    assert_rows(
        encoded.select("vec_id", "code", "error", decode_vectors("code", codebooks)),
        expected,
    )


def test_empty_models_can_be_stored_and_applied(spark, tmp_path, embeddings):
    write_centroids(spark, np.zeros((3, 0, 4), np.int64), f"{tmp_path}/model")
    encoded = encode_embeddings(embeddings, *read_centroids(spark, f"{tmp_path}/model"))
    assert [row.code for row in encoded.collect()] == [None] * (len(VECTORS) + 1)
    assert assign_clusters(embeddings, np.zeros((0, 12), np.int64)).collect() == []
