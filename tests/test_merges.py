"""Tests for the output that merge jobs persist. Their returned rows are compared with reference SQL elsewhere."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from drugweave import cli
from drugweave.plans import graph, merges
from drugweave.sources import folders
from drugweave.sources.folders import Manifest
from drugweave.sources.graphs import StoredGraph
from tests.support import (
    assert_rows,
    rows_of,
    run_reference_query,
    read_table_rows,
    write_tables,
)


def test_manifest_records_one_batch_per_year(spark, odd_folder, tmp_path):
    merges.merge_publication_batches(spark, odd_folder, str(tmp_path))
    manifest = Manifest(spark, str(tmp_path))
    assert list(manifest.facts["applied_batches"]) == [
        "1965",
        "2019",
        "2020",
        "2022",
        "undated",
    ]
    merges.merge_publication_batches(spark, odd_folder, str(tmp_path))
    assert Manifest(spark, str(tmp_path)).commit_id == manifest.commit_id


def test_merge_batch_is_order_independent_and_idempotent(
    spark, odd_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "FOLDERS_PER_TIER", 2)
    raw_df = spark.read.parquet(f"{odd_folder}/raw_publications.parquet")
    output = str(tmp_path)
    for batch_id in (3, 0, 2, 1):
        assert merges.merge_batch(
            raw_df.filter(pmod(F.hash("row_no"), lit(4)) == batch_id),
            str(batch_id),
            output,
        )
        assert len(Manifest(spark, output).folders["publications"]) <= 2
    assert not merges.merge_batch(
        raw_df.filter(pmod(F.hash("row_no"), lit(4)) == 2), "2", output
    )
    with pytest.raises(ValueError, match="'2' has changed"):
        merges.merge_batch(raw_df, "2", output)
    stored_df = spark.read.parquet(*Manifest(spark, output).folders["publications"])
    assert_rows(
        merges.deduplicate_by_title(stored_df),
        run_reference_query(odd_folder, "merge_publication_batches"),
    )


def test_rerun_merges_new_rows_incrementally(spark, tmp_path):
    output = f"{tmp_path}/merged"
    fetched_at = dt.datetime(2020, 5, 1)
    rows = [(0, None, "One", None, None, None, fetched_at)]
    merges.merge_publication_batches(
        spark, write_tables(tmp_path / "first", raw_publications=rows), output
    )
    rows += [
        (1, None, "Two", None, None, None, fetched_at),
        (2, None, "Undated"),
        (3, *rows[0][1:]),
    ]
    merged_df = merges.merge_publication_batches(
        spark, write_tables(tmp_path / "grown", raw_publications=rows), output
    )
    assert_rows(
        merged_df.select("row_no", "title", "n_copies"),
        [(0, "one", 2), (1, "two", 1), (2, "undated", 1)],
    )


def test_reinstated_drug_keeps_its_original_id(spark, tmp_path):
    output = f"{tmp_path}/list"
    current_drugs = [(0, "A", "a"), (1, "B", "b")]
    next_drugs = [(0, "C", "c"), (1, None, "b")]
    folder = write_tables(
        tmp_path / "second", raw_drugs=current_drugs, raw_drugs_next=next_drugs
    )
    assert_rows(
        merges.merge_drug_list(spark, folder, output),
        [
            ("a", 0, "withdrawn", "A", "A"),
            ("b", 1, "recoded", None, "B"),
            ("c", 2, "added", "C", None),
        ],
    )
    version = Manifest(spark, output).version
    merges.merge_drug_list(spark, folder, output)
    assert Manifest(spark, output).version == version

    folder = write_tables(
        tmp_path / "third", raw_drugs_next=[(0, "D", "d"), (1, "A", "a"), (2, "C", "c")]
    )
    merges.merge_drug_list(spark, folder, output)
    assert_rows(
        spark.read.parquet(*Manifest(spark, output).folders["drugs"]),
        [
            ("a", 0, "A", False),
            ("b", 1, None, True),
            ("c", 2, "C", False),
            ("d", 3, "D", False),
        ],
    )


def test_backfill_matches_full_recompute(spark, odd_folder, tmp_path):
    output = f"{tmp_path}/mentions"
    merges.backfill_mentions(spark, odd_folder, output)
    manifest = Manifest(spark, output)
    documents = {
        name: read_table_rows(odd_folder, name)
        for name in ("raw_publications", "raw_trials")
    }
    ref_folder = write_tables(
        tmp_path / "afresh",
        raw_drugs=read_table_rows(odd_folder, "raw_drugs_next"),
        **documents,
    )
    assert_rows(
        spark.read.parquet(*manifest.folders["mentions"]),
        run_reference_query(ref_folder, "document_mentions"),
    )
    assert_rows(
        spark.read.parquet(*manifest.folders["journal_mentions"]),
        run_reference_query(ref_folder, "journal_mentions"),
    )

    assert_rows(merges.backfill_mentions(spark, odd_folder, output), [])
    assert Manifest(spark, output).commit_id == manifest.commit_id


def test_graph_merge_resumes_after_node_stage(spark, odd_folder, tmp_path):
    output = str(tmp_path)
    merges.merge_graph_nodes(spark, odd_folder, output)
    assert_rows(
        merges.merge_graph_links(spark, odd_folder, output),
        run_reference_query(odd_folder, "merge_graph_links"),
    )

    assert_rows(graph.validate_links(spark, output), [])
    nodes = run_reference_query(odd_folder, "merge_graph_nodes")
    manifest = Manifest(spark, output)
    assert_rows(StoredGraph(spark, output).nodes, [node[:-1] for node in nodes])
    assert manifest.facts["id_state"] == max(nodes)[0] + 1

    assert (
        merges.merge_graph_links(spark, odd_folder, output)
        .filter(col("is_new"))
        .isEmpty()
    )
    assert Manifest(spark, output).commit_id == manifest.commit_id


@pytest.mark.parametrize("chunk_rows", [merges.HISTORY_CHUNK_ROWS, 2])
def test_reverting_to_earlier_values_creates_new_version(
    spark, tmp_path, monkeypatch, chunk_rows
):
    monkeypatch.setattr(merges, "HISTORY_CHUNK_ROWS", chunk_rows)
    times = [dt.datetime(2020, 1, day) for day in range(1, 6)]
    fetches = [
        ("7", "A", 4),
        ("7", "A", 0),
        (" 7", "a ", 1),
        ("7", None, 1),
        *[("7", "B", 1)] * 5,
        ("8", "B", 2),
    ]
    rows = [
        (row_no, id_, title, None, None, None, times[day])
        for row_no, (id_, title, day) in enumerate(fetches)
    ]
    folder = write_tables(
        tmp_path,
        raw_publications=[*rows, (20, "7", "never fetched"), (21, "NA", *rows[0][2:])],
    )
    assert_rows(
        merges.publication_history(spark, folder).drop("date", "journal"),
        [
            ("7", 1, "a", 1, 2, times[0], times[1]),
            ("7", 2, None, 3, 1, times[1], times[1]),
            ("7", 3, "b", 4, 5, times[1], times[4]),
            ("7", 4, "a", 0, 1, times[4], None),
            ("8", 1, "b", 9, 1, times[2], None),
        ],
    )


def test_history_is_independent_of_chunk_size(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(merges, "HISTORY_CHUNK_ROWS", 1)
    assert_rows(
        merges.publication_history(spark, odd_folder),
        run_reference_query(odd_folder, "publication_history"),
    )


def test_document_expiry_removes_or_redates_journal_mentions(spark, tmp_path):
    old_date = dt.date(2015, 12, 31)
    cutoff = dt.date(2016, 1, 1)
    dates = {10: old_date, 11: None, 12: cutoff, 13: old_date}
    nodes = [
        *((drug, 4) for drug in range(5)),
        (5, 3),
        *((id_, 1, None, None, None, date) for id_, date in dates.items()),
    ]
    mentions = [
        (0, 10),
        (0, 13),
        (1, 10),
        (1, 11),
        (1, 12),
        (2, 10),
        (2, 12),
        (3, 12),
        (3, 13),
    ]
    links = (
        [(1, 5, id_) for id_ in dates]
        + [(2, *pair) for pair in mentions]
        + [(2, drug, 5) for drug in range(5)]
    )
    folder = write_tables(
        tmp_path,
        saved_nodes=nodes,
        saved_links=[(n, *link, old_date) for n, link in enumerate(links)],
    )

    command = ["expire", "--graph", folder, "--before", str(cutoff)]
    assert cli.main(command) == 0
    manifest = Manifest(spark, folder)
    assert_rows(
        spark.read.parquet(*manifest.folders["links"]).select("id", "date"),
        [
            ("5_11", None),
            ("5_12", cutoff),
            ("1_11", old_date),
            ("1_12", old_date),
            ("2_12", old_date),
            ("3_12", old_date),
            ("1_5", None),
            ("2_5", cutoff),
            ("3_5", old_date),
            ("4_5", old_date),
        ],
    )
    assert sorted(
        node.id for node in spark.read.parquet(*manifest.folders["nodes"]).collect()
    ) == [*range(6), 11, 12]
    assert manifest.facts["id_state"] == 14
    assert (
        cli.main(command) == 0
        and Manifest(spark, folder).commit_id == manifest.commit_id
    )


def test_expiry_between_node_and_link_merges_keeps_unexpired_nodes(
    spark, odd_folder, tmp_path
):
    output = str(tmp_path)
    cutoff = dt.date(2016, 1, 1)
    merged = rows_of(merges.merge_graph_nodes(spark, odd_folder, output))
    unexpired = {
        node[:-1] for node in merged if node[1] > 2 or (node[5] or cutoff) >= cutoff
    }
    id_state = Manifest(spark, output).facts["id_state"]
    assert len(unexpired) < len(merged) and any(
        node[-1] == "new" and node[:-1] in unexpired for node in merged
    )

    links_df = merges.expire_graph_documents(spark, odd_folder, output, cutoff)
    assert_rows(
        links_df,
        rows_of(merges.expire_graph_documents(spark, odd_folder, before=cutoff)),
    )
    assert_rows(StoredGraph(spark, output).nodes, unexpired)
    assert Manifest(spark, output).facts["id_state"] == id_state

    new_links_df = merges.merge_graph_links(spark, odd_folder, output).filter(
        col("is_new") & (col("type") == 1)
    )
    assert not new_links_df.filter(col("node_b_id") < id_state).isEmpty()
    nodes = rows_of(StoredGraph(spark, output).nodes)
    assert {node for node in nodes if node[0] < id_state} == unexpired
    assert len({node[0] for node in nodes}) == len(nodes)
    assert Manifest(spark, output).facts["id_state"] >= id_state
    assert_rows(graph.validate_links(spark, output), [])
