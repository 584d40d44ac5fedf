"""Tests for the physical plan properties that let jobs scale to large and skewed input."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from drugweave import model
from drugweave.operators import skew
from drugweave.plans import graph, mentions, reports, search
from drugweave.plans.cleaning import curated_documents
from tests.support import assert_rows, get_final_plan, run_reference_query


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame with a third of its rows on one hot key, and scale the AQE thresholds down to kilobytes."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(120_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


@pytest.fixture
def odd_graph(spark, odd_folder):
    return [
        spark.read.parquet(f"{odd_folder}/{table}.parquet")
        for table in ("saved_nodes", "saved_links")
    ]


def test_null_safe_join_splits_hot_key_between_aggregations(skewed):
    totals_df = skewed.groupBy(col("key").alias("id")).count()
    joined_df = skewed.join(totals_df, col("key").eqNullSafe(col("id")))
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
    )


def test_checkpointed_totals_enable_skew_join(skewed):
    assert "skew=true" in get_final_plan(
        skewed.join(skewed.groupBy("key").count().checkpoint(), "key")
    )


def test_link_validation_uses_skew_join_for_hub_node(skewed):
    null_date = lit(None).cast("date").alias("date")
    links_df = skewed.select(
        col("value").alias("link_no"),
        lit(model.MENTION_LINK).alias("type"),
        col("key").alias("node_a_id"),
        col("value").alias("node_b_id"),
        null_date,
    )
    drugs_df = skewed.select(
        col("key").alias("id"), lit(model.DRUG_NODE).alias("type"), null_date
    ).distinct()
    nodes_df = drugs_df.union(
        skewed.select("value", lit(model.PUBLICATION_NODE), null_date)
    )
    assert "skew=true" in get_final_plan(
        graph.sound_links(nodes_df, links_df).agg(F.max("link_no"))
    )


def test_duplicate_links_are_partially_aggregated_before_shuffle(odd_graph):
    plan = get_final_plan(graph.sound_links(*odd_graph))
    between_aggregate_and_scan = plan.split("partial_min(link_no")[1].split("FileScan")[
        0
    ]
    assert (
        "Exchange" not in between_aggregate_and_scan
        and "Join" not in between_aggregate_and_scan
    )


def test_deduplication_and_top_k_drop_rows_before_shuffle(spark, small_folder):
    raw_dfs = [
        spark.read.parquet(f"{small_folder}/{table}.parquet")
        for table in ("raw_publications", "raw_trials")
    ]
    assert re.search(
        r"Exchange.*partial_min_by",
        get_final_plan(curated_documents(*raw_dfs)),
        re.DOTALL,
    )
    top_drugs_df = reports.top_drugs_per_journal(spark, small_folder)
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial", get_final_plan(top_drugs_df), re.DOTALL
    )


def test_only_low_parallelism_scans_are_repartitioned(spark, settings, tmp_path):
    settings({"spark.sql.files.openCostInBytes": "1000"})
    n_cores = spark.sparkContext.defaultParallelism
    spark.range(100_000, numPartitions=1).write.parquet(f"{tmp_path}/one_row_group")
    spark.range(100_000, numPartitions=n_cores).write.parquet(f"{tmp_path}/many_files")

    repartitioned_df = skew.repartition_small_scan(
        spark.read.parquet(f"{tmp_path}/one_row_group"), "id"
    )
    assert repartitioned_df.select(spark_partition_id()).distinct().count() == n_cores
    many_files_df = spark.read.parquet(f"{tmp_path}/many_files")
    assert skew.repartition_small_scan(many_files_df, "id") is many_files_df


def test_row_numbering_balances_partitions_and_uses_reliable_checkpoint(skewed):
    numbered_df = skew.with_row_number(skewed, ["key", "value"])
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 120_000 / 16
    )
    assert b"ReliableCheckpointRDD" in numbered_df.rdd.toDebugString()


@pytest.mark.parametrize("bound, is_broadcast", [(1, True), (0, False)])
def test_salted_join_respects_broadcast_row_limit(
    spark, skewed, monkeypatch, bound, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", bound)
    joined_df = skew.salted_join(skewed, spark.range(3).toDF("key"), ["key"])
    assert ("Broadcast" in get_final_plan(joined_df.agg(count("*")))) == is_broadcast


def test_join_totals_does_not_shuffle_hot_key(skewed, monkeypatch, settings):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
    settings({"spark.sql.adaptive.enabled": "false"})
    totals_df = skewed.filter(col("key") % 2 == 0).groupBy("key").count()
    joined_df = skew.join_totals(
        skewed, totals_df, ["key"], "count", keep_unmatched=True
    )
    assert_rows(
        joined_df.groupBy("count").agg(count("*")),
        [(40_000, 40_000), (1, 40_000), (None, 40_000)],
    )
    assert (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        <= 10_000
    )


def test_titles_are_scanned_once_and_unused_columns_are_pruned(
    spark, small_folder, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    assert (
        get_final_plan(mentions.mention_spans(spark, small_folder)).count(
            "contained_names("
        )
        == 1
    )
    plan = get_final_plan(
        mentions.document_mentions(spark, small_folder).select("drug", "row_no")
    )
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert "ReadSchema: struct<row_no:bigint,title:string>" in plan


def test_word_filter_is_pushed_down_to_stored_index(spark, odd_folder):
    query_words = ["étude", "of"]
    matches_df = search.title_word_index(spark, odd_folder).filter(
        col("word").isin(query_words)
    )
    assert "PushedFilters: [In(word" in get_final_plan(matches_df)
    assert_rows(
        matches_df,
        [
            row
            for row in run_reference_query(odd_folder, "title_word_index")
            if row[0] in query_words
        ],
    )
