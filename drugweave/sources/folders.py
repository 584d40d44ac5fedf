"""Output locations: the shared scratch directory and a manifest for atomic multi-table commits."""

import json
import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Compaction fan-in for tables that append a folder per commit: this many folders of a tier merge into one of the next.
FOLDERS_PER_TIER = 8

# For `IN` lists longer than this threshold, Parquet's page index filters only on the minimum and maximum values.
IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, where checkpoints outlive any executor.

    Only a local session may do without the setting, because a temporary folder is not shared between machines.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="drugweave-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class Manifest:
    """Tracks which subfolders hold an output folder's current tables, for jobs that replace or append to their output.

    A job writes to new subfolders, then `commit` publishes them atomically with one small JSON file. If the job fails
    before committing, readers still see the previous version. Nothing is ever overwritten or deleted. Concurrent
    writers to the same output folder are not supported.

    `folders` maps each table to its subfolders. `facts` holds small metadata values, such as the next available node id.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._hadoop = spark._jvm.org.apache.hadoop
        commit_glob = self._hadoop.fs.Path(f"{root}/_commits/*.json")
        self._file_system = commit_glob.getFileSystem(spark._jsc.hadoopConfiguration())

        state = {"version": 0, "id": None, "folders": {}, "facts": {}}
        commit_files = self._file_system.globStatus(commit_glob)
        if commit_files:
            stream = self._file_system.open(
                commit_files[len(commit_files) - 1].getPath()
            )
            try:
                state = json.loads(
                    bytes(self._hadoop.io.IOUtils.readFullyToByteArray(stream))
                )
            finally:
                stream.close()
        self.version: int = state["version"]
        self.commit_id: str | None = state["id"]
        self.facts: dict[str, Any] = state["facts"]
        self.folders = {
            table: [f"{root}/{name}" for name in names]
            for table, names in state["folders"].items()
        }

    def new_folder(self, table: str, append: bool = False) -> str:
        """Register and return a new folder that replaces the table's existing folders or, with `append`, adds to them."""
        folder = f"{self.root}/{table}/{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        self.folders[table] = (
            [*self.folders.get(table, []), folder] if append else [folder]
        )
        return folder

    def take_full_tiers(self, table: str) -> list[str]:
        """Unregister and return the folders the caller should compact into one, if the next commit fills any tier.

        Compaction is tiered, and a full tier merges into the next. Over n commits each row is rewritten about log(n)
        times, and the table never has more than a few folders in each of its log(n) tiers.
        """
        n_commits, n_to_compact = self.version + 1, 1
        while n_commits % FOLDERS_PER_TIER == 0:
            n_commits = n_commits // FOLDERS_PER_TIER
            n_to_compact = n_to_compact + FOLDERS_PER_TIER - 1
        if n_to_compact == 1:
            return []
        self.folders[table], to_compact = (
            self.folders[table][:-n_to_compact],
            self.folders[table][-n_to_compact:],
        )
        return to_compact

    def commit(self, **facts: Any) -> None:
        """Publish the new folders and `facts`. Raises `FileExistsError` if another job has committed concurrently."""
        self.version += 1
        self.commit_id = uuid.uuid4().hex
        self.facts.update(facts)
        relative_folders = {
            table: [folder.removeprefix(f"{self.root}/") for folder in folders]
            for table, folders in self.folders.items()
        }
        state = {
            "version": self.version,
            "id": self.commit_id,
            "folders": relative_folders,
            "facts": self.facts,
        }

        commit_path = self._hadoop.fs.Path(
            f"{self.root}/_commits/{self.version:08d}.json"
        )
        temp_path = commit_path.suffix(f".{self.commit_id}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(state, indent=1).encode())
        finally:
            stream.close()
        if self._file_system.exists(commit_path) or not self._file_system.rename(
            temp_path, commit_path
        ):
            raise FileExistsError(commit_path.toString())
