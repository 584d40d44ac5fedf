"""Run each stream on the edge-case tables with out-of-order input, a restart, a redelivered batch and compaction."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from drugweave.sources.folders import Manifest
from drugweave.streaming import history, jobs
from tests import brute_force
from tests.support import (
    assert_rows,
    rows_of,
    sum_scan_metric,
    run_reference_query,
    read_table_rows,
)

N_PARTS = 4


@pytest.fixture
def replay(spark, odd_folder, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    output = f"{tmp_path}/output"
    original_commit = Manifest.commit
    landing_dir.mkdir()
    shutil.copy(f"{odd_folder}/raw_drugs.parquet", landing_dir)
    monkeypatch.setattr("drugweave.sources.folders.FOLDERS_PER_TIER", 2)

    def write_input_part(part):
        for name in ("raw_publications", "raw_trials", "publication_files"):
            table = pq.read_table(f"{odd_folder}/{name}.parquet")
            folder = landing_dir / f"{name}.parquet"
            folder.mkdir(exist_ok=True)
            pq.write_table(table[part::N_PARTS], folder / f"{part}.parquet")

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped before Spark could note the batch")

    def run_stream(start_query):
        write_input_part(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patch.setattr(Manifest, "commit", commit_then_fail)
            start_query(
                spark, str(landing_dir), output, files_per_batch=1
            ).awaitTermination()
        for part in range(1, N_PARTS):
            write_input_part(part)
        start_query(
            spark, str(landing_dir), output, files_per_batch=1
        ).awaitTermination()
        manifest = Manifest(spark, output)
        assert (manifest.facts["last_batch"], manifest.version) == (
            N_PARTS - 1,
            N_PARTS,
        )
        assert all(len(folders) == 1 for folders in manifest.folders.values())
        return {
            table: spark.read.parquet(*folders)
            for table, folders in manifest.folders.items()
        }

    return run_stream


@pytest.fixture(params=["scanned", "probed"])
def any_history(request, monkeypatch):
    """Run with both history lookup strategies, full scan and sliced key lookup, which must give the same output."""
    if request.param == "probed":
        for name, value in {
            "ROWS_PER_SLICE": 16,
            "MAX_PROBED_SHARE": 1e9,
            "KEYS_PER_SCAN": 50,
        }.items():
            monkeypatch.setattr(history, name, value)


def test_publication_files(replay, odd_folder):
    tables = replay(jobs.start_publication_files)
    assert_rows(
        jobs.deduplicate_by_file_order(tables["publications"]),
        brute_force.read_file_publications(odd_folder),
    )
    files = read_table_rows(odd_folder, "publication_files")
    statuses = [
        (file_no, name, brute_force.parse_file(name, content)[1])
        for file_no, name, content, _ in files
    ]
    assert_rows(tables["refused_files"], [row for row in statuses if row[2] != "ok"])


def test_mention_alerts(replay, odd_folder):
    alerts = rows_of(replay(jobs.start_mention_alerts)["alerts"])
    valid_alerts = set(run_reference_query(odd_folder, "mentioning_rows"))
    assert set(alerts) <= valid_alerts
    assert sorted(alert[:3] for alert in alerts) == sorted(
        {row[:3] for row in valid_alerts}
    )


def test_journal_ranking(replay, odd_folder, any_history):
    tables = replay(jobs.start_journal_ranking)
    assert_rows(
        tables["ranking"], run_reference_query(odd_folder, "journals_by_breadth")
    )
    expected = [
        (row[0], row[1], row[5])
        for row in run_reference_query(odd_folder, "journal_mentions")
    ]
    assert_rows(jobs.net_mentions(tables["journal_mentions"]), expected)


def test_weekly_counts(replay, odd_folder):
    counts_df = replay(jobs.start_weekly_counts)["weekly_counts"]
    assert_rows(
        jobs.aggregate_weekly_totals(counts_df),
        run_reference_query(odd_folder, "weekly_drug_counts"),
    )


def test_trial_reports(replay, odd_folder, any_history):
    assert_rows(
        replay(jobs.start_trial_reports)["pairs"],
        run_reference_query(odd_folder, "trial_publication_pairs"),
    )


@pytest.fixture(scope="module")
def long_history(spark, tmp_path_factory):
    table = history.HistoryTable(
        Manifest(spark, str(tmp_path_factory.mktemp("history"))),
        "seen",
        "id bigint",
        ["id"],
    )
    table.append(spark.range(8_000_000))
    return table


@pytest.mark.parametrize("n_keys", [0, 12, 10_000])
def test_large_history_lookup_reads_at_most_one_page_per_key(
    spark, long_history, settings, monkeypatch, n_keys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    batch_df = spark.range(0, 1000 * n_keys, 1000)
    checkpointed_dfs = []
    original_checkpoint = type(batch_df).checkpoint
    monkeypatch.setattr(
        type(batch_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    assert_rows(
        long_history.look_up(batch_df),
        [(n,) for n in range(0, min(1000 * n_keys, 8_000_000), 1000)],
    )
    assert (
        sum_scan_metric(checkpointed_dfs[-1], "numOutputRows")
        <= n_keys * history.ROWS_PER_PAGE
    )
    assert spark.conf.get(history.IN_FILTER_THRESHOLD_CONF) == "10"


def test_lookup_returns_all_rows_of_hot_key_split_across_files(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(history, "ROWS_PER_SLICE", 1000)
    table = history.HistoryTable(
        Manifest(spark, str(tmp_path)), "seen", "key bigint, id bigint", ["key"]
    )
    table.append(spark.range(20_000).select(lit(7).cast("bigint").alias("key"), "id"))
    assert len(list(tmp_path.glob("seen/*/slice=*/part-*"))) == 8
    assert table.look_up(spark.range(20).toDF("key")).count() == 20_000
