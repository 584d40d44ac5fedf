"""Small synthetic embedding tables and a pure-Python reference implementation of k-means (Lloyd's algorithm)."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

# Column names that the operators use internally, added to the input to test for name collisions.
CONFLICTING_COLUMNS = "row nearest to_pivots cell total length count cluster distance code error n_compared".split()


def random_vector(seed, n_dims=64):
    rng = random.Random(seed)
    return [rng.uniform(-0.5, 0.5) for _ in range(n_dims)]


# Invalid vectors that get filtered out, then duplicate rows and IDs, null IDs and labels, and quantization boundaries.
EDGE_CASE_ROWS = [
    (900, None, 1),
    *(
        (901 + n, [*random_vector(n, 63), invalid], 1)
        for n, invalid in enumerate([None, math.nan, math.inf, -math.inf])
    ),
    *[(-910, random_vector("repeated"), None)] * 3,
    (-911, random_vector("first of one id"), 2),
    (-911, random_vector("second of one id"), None),
    (None, random_vector("no id"), 2),
    (912, [-1e-30, 1e-30, -0.0, 1 / 1024] * 16, 3),
    (913, [-20_000.5, 20_000.5] * 32, 3),
]


def write_embeddings(folder, rows):
    """Write (id, vector, label) rows to three Parquet files, with `CONFLICTING_COLUMNS` added."""
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    (folder / "embeddings.parquet").mkdir()
    for part in range(3):
        part_table = table.take(pa.array(range(part, len(table), 3), pa.int64()))
        pq.write_table(
            part_table, folder / "embeddings.parquet" / f"part-{part}.parquet"
        )
    return str(folder)


def read_rows(folder):
    table = pq.read_table(
        f"{folder}/embeddings.parquet", columns=EMBEDDINGS_SCHEMA.names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def read_quantized_rows(folder):
    """Return the rows that have a finite vector, with its components quantized to integers."""
    return [
        (vec_id, [math.floor(1024 * x) for x in vector], label)
        for vec_id, vector, label in read_rows(folder)
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def nearest(point, centres):
    """Return the squared distance to the nearest centre and its index. Ties go to the lowest index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centre)), index)
        for index, centre in enumerate(centres)
    )


def run_lloyd_kmeans(points, centres, n_iterations):
    for _ in range(n_iterations):
        clusters = [[] for _ in centres]
        for point in points:
            clusters[nearest(point, centres)[1]].append(point)
        centres = [
            [sum(values) // len(cluster) for values in zip(*cluster)] or centre
            for cluster, centre in zip(clusters, centres)
        ]
    return centres
