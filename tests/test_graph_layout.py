"""Test that a stored, bucketed graph gives the same results as plain tables while scanning and shuffling far less."""

import datetime as dt
import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    input_file_name,
    lit,
    pmod,
    regexp_extract,
    spark_partition_id,
    when,
)
from drugweave.plans import graph, merges
from drugweave.sources import graphs
from drugweave.sources.graphs import StoredGraph, read_graph
from tests.support import assert_rows, rows_of, run_reference_query, write_tables

SAVED_LINK_COLUMNS = ["link_no", "type", "node_a_id", "node_b_id", "date"]


@pytest.fixture(scope="module")
def merged(spark, odd_folder, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("merged"))
    merges.merge_graph_links(spark, odd_folder, location)
    return location


@pytest.fixture(scope="module")
def expired(spark, merged, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("expired"))
    merges.expire_graph_documents(spark, merged, location, dt.date(2016, 1, 1))
    return location


@pytest.fixture(params=["built", "merged", "expired"])
def location(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark, settings):
    """Simulate a large graph in a new session: disable auto broadcast joins and AQE, and drop the catalog's graph tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    for table in spark.sql("SHOW TABLES LIKE 'drugweave_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")


def write_saved_tables(spark, location, folder):
    nodes_df, links_df = read_graph(spark, location)
    return write_tables(
        folder,
        saved_nodes=rows_of(nodes_df),
        saved_links=rows_of(links_df.select(SAVED_LINK_COLUMNS)),
    )


def test_document_expiry_on_bucketed_links_matches_reference(spark, merged, tmp_path):
    expected = run_reference_query(
        write_saved_tables(spark, merged, tmp_path), "expire_graph_documents"
    )
    assert_rows(merges.expire_graph_documents(spark, merged), expected)


def test_links_are_rebucketed_when_merge_increases_bucket_count(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(graphs, "NODES_PER_BUCKET", 50)
    location = f"{tmp_path}/graph"
    saved_tables = {"saved_nodes": [(0, 4, "drug")]}
    for size in (20, 300):
        publications = [
            (n, None, f"a drug in title {n}", None, "journal") for n in range(size)
        ]
        folder = write_tables(
            tmp_path / str(size), raw_publications=publications, **saved_tables
        )
        merges.merge_graph_links(spark, folder, location)
    stored_graph = StoredGraph(spark, location)
    assert stored_graph.manifest.facts["n_buckets"] == 8
    joined_df = stored_graph.links_by_end.select("node_b_id").join(
        stored_graph.end_nodes, col("node_b_id") == col("id")
    )
    assert joined_df.count() == 2 * 300 + 1
    bucket_id = regexp_extract(input_file_name(), r"_(\d{5})\.c\d+", 1).cast("int")
    for table, bucket_key in graphs.BUCKET_COLUMNS.items():
        for path in stored_graph.manifest.folders[table]:
            assignments = (
                spark.read.parquet(path)
                .select(bucket_id, pmod(F.hash(bucket_key), 8))
                .collect()
            )
            assert assignments and all(
                actual == expected for actual, expected in assignments
            )


def test_link_validation_avoids_partition_skew_on_hub_nodes(spark, as_if_large):
    nodes_df = spark.range(4001).withColumn(
        "type", when(col("id") == 0, 3).otherwise(1)
    )
    links_df = (
        spark.range(1, 4001)
        .select(lit(1), floor(col("id") / 4000), "id")
        .toDF(*SAVED_LINK_COLUMNS[1:4])
    )
    rows = (
        graph.with_link_violations(nodes_df, links_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [(row.node_b_id, row.reason) for row in rows if row.reason] == [
        (4000, "bad_node_a")
    ]
    partition_ids = [row.task for row in rows]
    assert (
        len(partition_ids) == 4000
        and max(map(partition_ids.count, set(partition_ids))) < 1000
    )


def test_large_merge_into_small_graph_bounds_bucket_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graphs, "NODES_PER_BUCKET", 100)
    publications = [(n, None, f"title {n}") for n in range(2000)]
    folder = write_tables(
        tmp_path / "landed", raw_publications=publications, saved_nodes=[(0, 4, "drug")]
    )
    assert_rows(
        merges.merge_graph_nodes(spark, folder, f"{tmp_path}/graph"),
        run_reference_query(folder, "merge_graph_nodes"),
    )
    assert (
        max(
            pq.read_metadata(part_file).num_rows
            for part_file in tmp_path.glob("graph/nodes/**/part-*")
        )
        < 150
    )
