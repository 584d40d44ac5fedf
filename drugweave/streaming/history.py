"""Persistent streaming state, laid out so that a micro-batch can look up its keys without scanning the full history.

Rows are sorted by `bucket`, a hash of their key. Each folder is partitioned by `slice`, a range of consecutive buckets,
with more slices for larger folders, and uses small Parquet pages. A key therefore maps to one slice per folder, where
Parquet's page index locates it: a lookup reads about one page per key and folder, regardless of the history's size.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, shiftright, shiftrightunsigned, xxhash64

from drugweave.operators.skew import MAX_BROADCAST_ROWS
from drugweave.sources.folders import IN_FILTER_THRESHOLD_CONF, Manifest

BUCKET_BITS = 48
ROWS_PER_SLICE = 1 << 20
ROWS_PER_PAGE = 128

# If the pages for a batch's keys would exceed this fraction of a folder, a full scan is just as fast.
MAX_PROBED_SHARE = 0.25

# Maximum number of buckets to push down into scans. Larger batches fall back to a full scan, with the same result.
MAX_PROBED_KEYS = 1 << 18

# Limit filter sizes: every file in a scan receives all the scan's buckets, as `IN` lists Parquet evaluates recursively.
KEYS_PER_SCAN = 1024
KEYS_PER_IN_FILTER = 128


class HistoryTable:
    """A streaming output table that appends one folder per commit and supports lookups by `keys`.

    `combine` reduces the rows of several batches to those still needed. It is applied during compaction.
    """

    def __init__(
        self,
        manifest: Manifest,
        table: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable | None = None,
    ):
        self.manifest = manifest
        self.table = table
        self.keys = list(keys)
        self.combine = combine
        self.schema = f"bucket bigint, {schema}"
        self.bucket = shiftrightunsigned(xxhash64(*keys), 64 - BUCKET_BITS).alias(
            "bucket"
        )
        # Per-folder metadata: `n_rows`, the bit `shift` that maps a bucket to its slice, and `empty_slices`.
        self.layouts: list[dict] = manifest.facts.setdefault(f"{table}_layouts", [])

    def append(self, rows: DataFrame) -> None:
        """Stage checkpointed `rows` for the next commit and compact any tiers that become full."""
        self._write(rows)
        if to_compact := self.manifest.take_full_tiers(self.table):
            del self.layouts[-len(to_compact) :]
            merged_df = (
                rows.sparkSession.read.schema(self.schema)
                .parquet(*to_compact, recursiveFileLookup=True)
                .drop("bucket")
            )
            self._write(
                self.combine(merged_df).checkpoint() if self.combine else merged_df
            )

    def look_up(
        self, batch_df: DataFrame, condition: Column | str = "true"
    ) -> DataFrame:
        """Return the stored rows that match `batch_df` on `keys` and satisfy `condition`, as a checkpointed DataFrame."""
        spark = batch_df.sparkSession
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        folder_layouts = dict(
            zip(self.manifest.folders[self.table], self.layouts, strict=True)
        )
        keys_df = batch_df.select(self.bucket, *self.keys).distinct().checkpoint()
        n_keys = keys_df.count()
        probed_layouts = {
            folder: layout
            for folder, layout in folder_layouts.items()
            if n_keys <= MAX_PROBED_KEYS
            and n_keys * ROWS_PER_PAGE <= layout["n_rows"] * MAX_PROBED_SHARE
        }

        scan_dfs = [
            reader.format("parquet").load(
                sorted(folder_layouts.keys() - probed_layouts.keys())
            )
        ]
        buckets = (
            sorted(set(keys_df.select("bucket").toArrow()[0].to_pylist()))
            if probed_layouts
            else []
        )
        for offset in range(0, len(buckets), KEYS_PER_SCAN):
            scan_buckets = buckets[offset : offset + KEYS_PER_SCAN]
            slice_paths = [
                f"{folder}/slice={slice_no}"
                for folder, layout in probed_layouts.items()
                for slice_no in {
                    bucket >> layout["shift"] for bucket in scan_buckets
                }.difference(layout["empty_slices"])
            ]
            in_lists = (
                ",".join(map(str, scan_buckets[i : i + KEYS_PER_IN_FILTER]))
                for i in range(0, len(scan_buckets), KEYS_PER_IN_FILTER)
            )
            scan_dfs.append(
                reader.load(slice_paths).filter(
                    " OR ".join(f"bucket IN ({in_list})" for in_list in in_lists)
                )
            )

        keys_df = broadcast(keys_df) if n_keys <= MAX_BROADCAST_ROWS else keys_df
        matched_df = reduce(lambda rows, df: rows.union(df), scan_dfs).join(
            keys_df, ["bucket", *self.keys], "left_semi"
        )
        original_threshold = spark.conf.get(IN_FILTER_THRESHOLD_CONF)
        spark.conf.set(IN_FILTER_THRESHOLD_CONF, KEYS_PER_IN_FILTER)
        try:
            return matched_df.filter(condition).drop("bucket").checkpoint()
        finally:
            spark.conf.set(IN_FILTER_THRESHOLD_CONF, original_threshold)

    def _write(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        folder = self.manifest.new_folder(self.table, append=True)
        n_rows = rows.count()
        slice_bits = (n_rows // ROWS_PER_SLICE).bit_length()
        sliced_df = rows.select(self.bucket, "*").withColumn(
            "slice", shiftright("bucket", BUCKET_BITS - slice_bits)
        )
        # Sort by all columns so that the rows of a hot key are spread over several tasks and files.
        sort_cols = ["slice", "bucket", *rows.columns]
        sorted_df = (
            sliced_df.orderBy(sort_cols)
            if slice_bits
            else sliced_df.coalesce(1).sortWithinPartitions(sort_cols)
        )
        # Disable dictionary encoding, since reading a single page would require loading the whole dictionary.
        options = {
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
            "parquet.enable.dictionary": False,
        }
        sorted_df.write.options(**options).parquet(folder, partitionBy="slice")

        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        entries = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
        written_names = {entry.getPath().getName() for entry in entries}
        empty_slices = [
            slice_no
            for slice_no in range(1 << slice_bits)
            if f"slice={slice_no}" not in written_names
        ]
        self.layouts.append(
            {
                "n_rows": n_rows,
                "shift": BUCKET_BITS - slice_bits,
                "empty_slices": empty_slices,
            }
        )
