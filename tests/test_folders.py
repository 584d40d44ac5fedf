"""Test that outputs are committed atomically and scratch data stays in the shared checkpoint directory."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from drugweave.sources.folders import Manifest, ensure_checkpoint_dir, make_scratch_path
from tests.support import assert_rows


def test_overwrite_and_append(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    spark.range(2).write.parquet(manifest.new_folder("a"))
    spark.range(1).write.parquet(manifest.new_folder("b", append=True))
    manifest.commit(kept=1, changed=1)
    snapshot_df = spark.read.parquet(*manifest.folders["a"])

    spark.range(5, 6).write.parquet(manifest.new_folder("a"))
    spark.range(7, 8).write.parquet(manifest.new_folder("b", append=True))
    manifest.commit(changed=2)

    reopened = Manifest(spark, str(tmp_path))
    assert_rows(spark.read.parquet(*reopened.folders["a"]), [(5,)])
    assert_rows(spark.read.parquet(*reopened.folders["b"]), [(0,), (7,)])
    assert reopened.facts == {"kept": 1, "changed": 2}
    assert_rows(snapshot_df, [(0,), (1,)])


def test_tiered_compaction_bounds_write_amplification(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    batch_counts = {}
    n_rewritten = 0
    for _ in range(5000):
        batch_counts[manifest.new_folder("a", append=True)] = 1
        if to_compact := manifest.take_full_tiers("a"):
            n_compacted = batch_counts[manifest.new_folder("a", append=True)] = sum(
                map(batch_counts.get, to_compact)
            )
            n_rewritten += n_compacted
        manifest.version += 1
        assert len(manifest.folders["a"]) <= 28
        assert sum(map(batch_counts.get, manifest.folders["a"])) == manifest.version
    assert n_rewritten <= 4 * 5000


def test_failed_write_leaves_tables_unchanged(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    spark.range(1).write.parquet(manifest.new_folder("a"))
    manifest.commit()

    failing_df = spark.range(9).select(
        when(col("id") < 8, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    spark.range(5).write.parquet(manifest.new_folder("a"))
    with pytest.raises(PySparkException):
        failing_df.write.parquet(manifest.new_folder("b"))

    reopened = Manifest(spark, str(tmp_path))
    assert_rows(spark.read.parquet(*reopened.folders["a"]), [(0,)])
    assert "b" not in reopened.folders


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first = Manifest(spark, str(tmp_path))
    second = Manifest(spark, str(tmp_path))
    first.commit(by="first")
    with pytest.raises(FileExistsError):
        second.commit(by="second")
    assert Manifest(spark, str(tmp_path)).facts == {"by": "first"}


def test_copied_directory_loads_latest_commit(spark, tmp_path):
    manifest = Manifest(spark, f"{tmp_path}/original")
    spark.range(1).write.parquet(manifest.new_folder("a"))
    for commit_no in range(12):
        manifest.commit(number=commit_no)
    shutil.copytree(tmp_path / "original", tmp_path / "copy")

    copied = Manifest(spark, f"{tmp_path}/copy")
    assert copied.facts == {"number": 11}
    assert copied.folders["a"][0].startswith(f"{tmp_path}/copy/a/")


def test_scratch_path_is_under_checkpoint_dir(spark):
    scratch_path = make_scratch_path(spark, "test")
    assert scratch_path.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in scratch_path


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
