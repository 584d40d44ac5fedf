"""Graph storage layout, designed to minimize the data each query scans and shuffles.

| Table          | Layout                                            | Used for                                    |
|----------------|---------------------------------------------------|---------------------------------------------|
| `nodes`        | partitioned by type, bucketed and sorted by id    | reading drugs and journals, not documents   |
| `links`        | partitioned by type/mention type, sorted by start | ranking and lookups by start node           |
| `links_by_end` | the same links, bucketed and sorted by end node   | lookups by end node and joins to that node  |
| `start_counts` | outgoing link counts per node, bucketed by id     | node degrees                                |

Hub nodes skew only the *start* key, so links are bucketed by end node and evenly range-partitioned by start node.
Only valid links are stored in this layout, so readers do not need to revalidate them.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from hashlib import sha256
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from drugweave import model
from drugweave.sources.folders import FOLDERS_PER_TIER, Manifest

NODES_PER_BUCKET = 1 << 20
MIN_BUCKETS = 4

# Lookups read whole pages and their row groups' dictionaries, so keep pages and row groups well below the default size.
LOOKUP_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 2048,
    "parquet.block.size": 32 << 20,
}

# Nodes have two optional extra columns: a document's `journal` name and an imported node's `position` in its file.
SCHEMAS = {
    "nodes": f"{model.NODES_SCHEMA}, journal string, position bigint",
    "links": model.VALID_LINKS_SCHEMA,
    "links_by_end": model.VALID_LINKS_SCHEMA,
    "start_counts": "id bigint, mention_type string, n_links bigint",
}
PARTITION_COLUMNS = {"nodes": ["type"], "links": ["type", "mention_type"]}
BUCKET_COLUMNS = {"nodes": "id", "links_by_end": "node_b_id", "start_counts": "id"}


class StoredGraph:
    """Reads and writes the graph at a location, using the latest commit or falling back to its two saved tables.

    Saved tables have no optimized layout and may contain invalid links; `end_nodes` and `links_by_end` return them as
    is. Output from `write_nodes` and `write_links` is visible to other readers only after `manifest.commit`.
    """

    def __init__(self, spark: SparkSession, location: str):
        # Qualify the path: unlike Spark's readers, the catalog resolves relative paths against the warehouse directory.
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        root = (
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(path)
            .toString()
        )
        self.spark = spark
        self.manifest = Manifest(spark, root)

    @property
    def is_laid_out(self) -> bool:
        return "links_by_end" in self.manifest.folders

    @property
    def nodes(self) -> DataFrame:
        return (
            self.table("nodes").select(model.NODE_COLUMNS)
            if self.is_laid_out
            else self._saved_nodes
        )

    @property
    def links(self) -> DataFrame:
        return self.table("links") if self.is_laid_out else self._saved_links

    @property
    def end_nodes(self) -> DataFrame:
        """Bucketed nodes for joins on `node_b_id`. A bucketed join on `node_a_id` would skew each hub into one task."""
        return (
            self.table("nodes", in_buckets=True).select(model.NODE_COLUMNS)
            if self.is_laid_out
            else self.nodes
        )

    @property
    def links_by_end(self) -> DataFrame:
        return (
            self.table("links_by_end", in_buckets=True)
            if self.is_laid_out
            else self.links
        )

    def table(self, name: str, in_buckets: bool = False) -> DataFrame:
        """Read and union all folders of a table in `SCHEMAS`, including this instance's uncommitted writes."""
        folder_dfs = (
            (
                self._open_buckets(name, folder)
                if in_buckets
                else self.spark.read.schema(SCHEMAS[name]).parquet(folder)
            )
            for folder in self.manifest.folders[name]
        )
        return reduce(lambda rows, df: rows.unionByName(df), folder_dfs).select(
            StructType.fromDDL(SCHEMAS[name]).names
        )

    def write_nodes(self, nodes: DataFrame, n_nodes: int) -> None:
        """Overwrite the nodes. The estimate `n_nodes` sets the bucket count, so the links must be rewritten afterwards."""
        self.manifest.facts["n_buckets"] = self._buckets_for(n_nodes)
        self._write("nodes", nodes, append=False)

    def append_nodes(self, nodes: DataFrame) -> None:
        """Append nodes, rebucketing the graph first if it would exceed its capacity. Evaluates `nodes` twice.

        Each bucket is sorted and written by a single task, so bucket size must stay bounded as the graph grows. The
        bucket count at least doubles each time, so a row is rewritten only a few times over any number of merges.
        """
        n_nodes = self.table("nodes").count() + nodes.count()
        capacity = self.manifest.facts["n_buckets"] * NODES_PER_BUCKET
        if self._buckets_for(n_nodes) > self.manifest.facts["n_buckets"]:
            self.manifest.facts["n_buckets"] = self._buckets_for(
                max(n_nodes, 2 * capacity)
            )
            for name in sorted(BUCKET_COLUMNS.keys() & self.manifest.folders.keys()):
                self._write(name, self.table(name), append=False)
        self._write("nodes", nodes, append=True)

    def write_links(self, links: DataFrame, append: bool = False) -> None:
        """Overwrite or append links. They must be valid, and checkpointed because each output table reads them."""
        counts_df = links.groupBy(col("node_a_id").alias("id"), "mention_type").agg(
            count("*").alias("n_links")
        )
        by_start_df = links.select(model.VALID_LINK_COLUMNS).orderBy(
            *PARTITION_COLUMNS["links"], "node_a_id", "link_no"
        )
        tables = {
            "links": by_start_df,
            "links_by_end": links,
            "start_counts": counts_df,
        }
        write_table = inheritable_thread_target(self.spark)(self._write)
        with ThreadPoolExecutor() as pool:
            list(pool.map(write_table, tables, tables.values(), [append] * len(tables)))

    def _buckets_for(self, n_nodes: int) -> int:
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return min(max(ceil(n_nodes / NODES_PER_BUCKET), MIN_BUCKETS), max_buckets)

    def _write(self, name: str, rows: DataFrame, append: bool) -> None:
        rows = rows.to(StructType.fromDDL(SCHEMAS[name]))
        if append and len(self.manifest.folders[name]) >= FOLDERS_PER_TIER:
            rows = self.table(name).unionByName(rows)
            append = False
        folder = self.manifest.new_folder(name, append)
        partition_cols = PARTITION_COLUMNS.get(name)
        if name not in BUCKET_COLUMNS:
            rows.write.options(**LOOKUP_PARQUET_OPTIONS).parquet(
                folder, partitionBy=partition_cols
            )
            return
        # Spark uses the same hash for repartitioning and bucketing, so each task writes one bucket.
        n_buckets = self.manifest.facts["n_buckets"]
        bucket_col = BUCKET_COLUMNS[name]
        writer = (
            rows.repartition(n_buckets, bucket_col)
            .write.bucketBy(n_buckets, bucket_col)
            .sortBy(bucket_col)
        )
        writer.saveAsTable(
            _get_catalog_table_name(folder),
            "parquet",
            partitionBy=partition_cols,
            path=folder,
            **LOOKUP_PARQUET_OPTIONS,
        )

    def _open_buckets(self, name: str, folder: str) -> DataFrame:
        """Register and read the folder as an external table, since Spark gets bucketing metadata only from the catalog."""
        table = _get_catalog_table_name(folder)
        bucket_col = BUCKET_COLUMNS[name]
        partition_cols = PARTITION_COLUMNS.get(name)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({SCHEMAS[name]}) USING parquet {partition_clause} CLUSTERED BY ({bucket_col}) "
            f"SORTED BY ({bucket_col}) INTO {self.manifest.facts['n_buckets']} BUCKETS LOCATION '{location}'"
        )
        if partition_cols:
            self.spark.catalog.recoverPartitions(table)
        return self.spark.table(table)

    @cached_property
    def _saved_nodes(self) -> DataFrame:
        return self._read_saved("saved_nodes", model.NODES_SCHEMA)

    @cached_property
    def _saved_links(self) -> DataFrame:
        return self._read_saved("saved_links", model.LINKS_SCHEMA)

    def _read_saved(self, name: str, schema: str) -> DataFrame:
        """Read a saved table. Raises `ValueError` for missing columns, which an explicit schema would read as null."""
        path = f"{self.manifest.root}/{name}.parquet"
        if missing_cols := set(StructType.fromDDL(schema).names) - set(
            self.spark.read.parquet(path).columns
        ):
            raise ValueError(
                f"{path} is no table of a graph: it lacks {', '.join(sorted(missing_cols))}"
            )
        return self.spark.read.schema(schema).parquet(path)


def _get_catalog_table_name(folder: str) -> str:
    """Derive a table name from the folder path. Folders are immutable, so the catalog entry never goes stale."""
    return f"drugweave_{sha256(folder.encode()).hexdigest()[:24]}"


def read_graph(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and links of a `StoredGraph`, both from the same commit."""
    graph = StoredGraph(spark, location)
    return graph.nodes, graph.links
