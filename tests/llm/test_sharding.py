"""Compare sharding with a row-by-row hash ring traversal, and check load balance and data movement."""

from bisect import bisect_left
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql.functions import xxhash64

from drugweave.llm.sharding import assign_shards, document_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, read_pairs, write_corpus
from tests.support import assert_rows


def test_rows_get_unique_slots_and_shard_sizes_differ_by_at_most_one(
    spark, tmp_path, small_folder
):
    rows = [
        *read_pairs(small_folder),
        *EDGE_CASE_ROWS,
        *[(7, "a flood of one row")] * 200,
    ]
    result = document_shards(spark, write_corpus(tmp_path, rows))
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(content) + 8, crc32(content), "rows", None)
        for doc_id, content in contents
    ]
    assert_rows(result.drop("shard", "slot"), expected)

    slots_by_shard = defaultdict(list)
    for row in result.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(24))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {len(slots) for slots in slots_by_shard.values()} <= {
        len(rows) // 24,
        len(rows) // 24 + 1,
    }


def test_assigns_rows_to_next_shard_on_ring_with_capacity(spark):
    nodes = spark.createDataFrame(
        [(shard, n) for shard in range(5) for n in range(4)],
        "shard int, replica bigint",
    )
    ring = sorted(nodes.select(xxhash64("shard", "replica"), "shard").collect())
    node_hashes = [node_hash for node_hash, _ in ring]
    keys = spark.range(500).select(xxhash64("id"), "id").collect()
    loads, expected = Counter(), []
    for key_hash, key in sorted(
        keys, key=lambda row: (row[0] <= node_hashes[-1], row[0])
    ):
        ring_index = bisect_left(node_hashes, key_hash)
        shard = next(
            shard for _, shard in ring[ring_index:] + ring if loads[shard] < 100
        )
        expected.append((key, shard, loads[shard]))
        loads[shard] += 1
    assert_rows(assign_shards(spark.range(500), "id", 5, virtual_nodes=4), expected)


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.15), (0.25, 0.06)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        assign_shards(spark.range(20_000), "id", n, slack=slack).drop("slot")
        for n in (24, 25)
    )
    assert before.exceptAll(after).count() < most_moved * 20_000


def test_write_shards_preserves_all_columns(spark, tmp_path):
    documents = spark.read.parquet(
        f"{write_corpus(tmp_path, EDGE_CASE_ROWS[:-1])}/documents.parquet"
    )
    write_shards(
        assign_shards(documents, "doc_id", 2), str(tmp_path / "shards"), rows_per_file=4
    )
    written = spark.read.parquet(str(tmp_path / "shards"))
    expected = documents.drop("shard", "slot")
    assert_rows(
        written.select(expected.columns), [tuple(row) for row in expected.collect()]
    )
    assert_rows(
        written.groupBy("shard", "block").count(),
        [(0, 0, 4), (0, 1, 2), (1, 0, 4), (1, 1, 1)],
    )


def test_existing_block_column_is_not_overwritten(spark, tmp_path):
    write_shards(
        spark.range(3).selectExpr("0 AS shard", "id AS slot", "'own' AS Block"),
        f"{tmp_path}/shards",
        2,
    )
    written = spark.read.parquet(f"{tmp_path}/shards").select("slot", "Block", "block_")
    assert_rows(written, [(0, "own", 0), (1, "own", 0), (2, "own", 1)])


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    result = document_shards(
        spark, write_corpus(tmp_path, [(n, "same") for n in range(n_rows)])
    )
    assert_rows(result.select("shard", "slot"), [(n, 0) for n in range(n_rows)])
