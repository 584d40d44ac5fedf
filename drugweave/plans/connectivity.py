"""Connected components and shortest paths in a stored graph, and triangles, k-cores and communities of drugs.

An edge table has `src` and `dst` columns and holds both directions of every link. The iterative jobs share three
techniques.

- Joins between edges and node state are null-safe even though ids are never null. This forces a dedicated shuffle,
  in which Spark's skew join handling can split a high-degree node's edges across many tasks.
- The state is written to Parquet every few iterations. This truncates the lineage, so losing an executor only costs
  recent work, and gives Spark accurate size statistics.
- Long paths would cost one shuffle per edge, so tasks traverse them locally within bounded chunks of edges. The result
  is correct for any chunking, which lets the `rebalance` hint spread a hot key across many tasks.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from drugweave import model
from drugweave.plans.affinity import count_drug_pairs
from drugweave.plans.cleaning import clean_documents
from drugweave.plans.graph import sound_links, build_undirected_edges
from drugweave.sources.folders import ensure_checkpoint_dir, make_scratch_path
from drugweave.sources.graphs import read_graph

ROWS_PER_CHUNK = 1_000_000

# Iterations within one query plan reuse the same shuffle or broadcast of the edges.
STEPS_PER_PLAN = 5

# Nodes that have not converged after this many simple iterations are assumed to lie on long paths.
MAX_SIMPLE_BFS_LEVELS = 12
MAX_SIMPLE_CORE_STEPS = 30

LABEL_PROPAGATION_ITERATIONS = 10

# Default source drugs for hop distances.
START_DRUGS = ("velquorin",)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int = ROWS_PER_CHUNK
) -> Iterator[pa.Table]:
    """Combine a task's Arrow batches into tables of about `size` rows, to bound its memory usage."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= size:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint `id` with the lowest id in its `component`. One direction of each edge is enough.

    In each iteration, every task contracts the nodes connected by its own edges, and the edges between the contracted
    nodes become the next iteration's input. Edges are partitioned by their endpoint with the lower hash, reseeded each
    iteration, which shrinks even a long path by a constant factor per iteration.
    """
    spark = edges.sparkSession
    scratch_path = make_scratch_path(spark, "components")

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run union-find on each chunk of edges, mapping every id to the lowest id it is connected to in that chunk."""
        for chunk in coalesce_batches(batches):
            ids, endpoints = np.unique(
                np.concatenate([chunk["src"], chunk["dst"]]), return_inverse=True
            )
            parent, (a, b) = np.arange(len(ids)), endpoints.reshape(2, -1)
            while len(a):
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
                roots_differ = parent[a] != parent[b]
                a = parent[a[roots_differ]]
                b = parent[b[roots_differ]]
            yield pa.record_batch({"id": ids, "root": ids[parent]})

    contractions = []
    for step in count():
        src_hash_is_lower = xxhash64("src", lit(step)) < xxhash64("dst", lit(step))
        (
            edges.select(
                "src",
                "dst",
                when(src_hash_is_lower, col("src"))
                .otherwise(col("dst"))
                .alias("meeting"),
            )
            .hint("rebalance", "meeting")
            .sortWithinPartitions("meeting")
            .mapInArrow(find_local_roots, "id bigint, root bigint")
            # Materialise immediately, because a retried task may produce different chunk boundaries.
            .write.parquet(f"{scratch_path}/roots-{step}")
        )
        roots = spark.read.schema("id bigint, root bigint").parquet(
            f"{scratch_path}/roots-{step}"
        )
        contraction = roots.groupBy("id").agg(
            F.min("root").alias("component"), F.max("root").alias("highest")
        )
        contractions.append(contraction.drop("highest"))

        # A node assigned to different roots by different tasks connects those roots.
        conflicts = contraction.filter(
            col("component") != col("highest")
        ).withColumnRenamed("id", "torn_id")
        (
            roots.join(conflicts, col("id").eqNullSafe(col("torn_id")))
            .filter(col("root") != col("component"))
            .select(col("component").alias("src"), col("root").alias("dst"))
            .distinct()
            .write.parquet(f"{scratch_path}/edges-{step}")
        )
        edges = spark.read.schema("src bigint, dst bigint").parquet(
            f"{scratch_path}/edges-{step}"
        )
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        root_labels = labels.select(
            col("id").alias("root"), col("component").alias("merged_into")
        )
        labels = contraction.join(
            root_labels, col("component").eqNullSafe(col("root")), "left"
        ).select("id", coalesce("merged_into", "component").alias("component"))
    return labels


def graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's connected component and the component's size, to identify isolated literature."""
    ensure_checkpoint_dir(spark)
    nodes, links = read_graph(spark, folder)

    edges = sound_links(nodes, links).select(
        col("node_a_id").alias("src"), col("node_b_id").alias("dst")
    )
    members = (
        nodes.select("id", "type")
        .join(connected_components(edges), "id", "left")
        .withColumn("component", coalesce("component", "id"))
        .checkpoint()
    )
    sizes = members.groupBy(col("component").alias("label")).agg(
        F.count("*").alias("n_nodes"),
        count_if(col("type") == model.DRUG_NODE).alias("n_drugs"),
    )
    members_with_sizes = members.join(sizes, col("component").eqNullSafe(col("label")))
    return members_with_sizes.select("id", "component", "n_nodes", "n_drugs")


def publication_record_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the raw records of the same publication by transitively matching on id or title.

    This catches corrected titles and reused ids. Each row is linked only to the first row with its id and the first row
    with its title, never to all duplicates. Each value belongs to exactly one cluster, so counting these first
    occurrences gives a cluster's number of distinct ids and titles.
    """
    ensure_checkpoint_dir(spark)
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    records = (
        clean_documents(raw_publications, model.PUBLICATION)
        .select("row_no", "base_id", "title")
        .checkpoint()
    )

    linked_records = records
    for key_col, first_row_col in (
        ("base_id", "first_with_id"),
        ("title", "first_with_title"),
    ):
        duplicate_keys = (
            records.filter(col(key_col).isNotNull())
            .groupBy(col(key_col).alias("value"))
            .agg(F.min("row_no").alias("first"), F.count("*").alias("n_copies"))
            .filter(col("n_copies") > 1)
        )
        linked_records = (
            linked_records.join(
                duplicate_keys, col(key_col).eqNullSafe(col("value")), "left"
            )
            .withColumn(
                first_row_col,
                when(col(key_col).isNotNull(), coalesce("first", "row_no")),
            )
            .drop(key_col, *duplicate_keys.columns)
        )
    linked_records = linked_records.checkpoint()

    edges = linked_records.select(
        col("row_no").alias("src"),
        explode(array("first_with_id", "first_with_title")).alias("dst"),
    )
    components = connected_components(edges.filter(col("src") != col("dst")))
    members = (
        linked_records.join(components, col("row_no") == col("id"), "left")
        .select(
            *linked_records.columns, coalesce("component", "row_no").alias("cluster")
        )
        .checkpoint()
    )
    sizes = members.groupBy(col("cluster").alias("label")).agg(
        F.count("*").alias("n_rows"),
        count_if(col("first_with_id") == col("row_no")).alias("n_ids"),
        count_if(col("first_with_title") == col("row_no")).alias("n_titles"),
    )
    members_with_sizes = members.join(sizes, col("cluster").eqNullSafe(col("label")))
    return members_with_sizes.select("row_no", "cluster", "n_rows", "n_ids", "n_titles")


def drug_hop_distances(
    spark: SparkSession, folder: str, names: Sequence[str] = START_DRUGS
) -> DataFrame:
    """Return the shortest-path distance from the named drugs to every reachable node; `via_id` is the predecessor."""
    edges_path = make_scratch_path(spark, "edges")
    nodes, links = read_graph(spark, folder)

    sources = nodes.filter((col("type") == model.DRUG_NODE) & col("name").isin(*names))
    build_undirected_edges(nodes, links).write.parquet(edges_path)
    return (
        compute_hop_distances(sources, spark.read.parquet(edges_path))
        .join(nodes, "id")
        .select("id", "type", "hops", "via_id")
    )


def compute_hop_distances(
    sources: DataFrame, edges: DataFrame, plain_levels: int = MAX_SIMPLE_BFS_LEVELS
) -> DataFrame:
    """Return each `id` reachable from `sources` with its lowest-id predecessor `via_id` and its minimum `hops`.

    Uses breadth-first search. The graph is undirected, so any visited neighbour of the frontier lies in one of the last
    two levels. Nodes still unvisited after `plain_levels` mostly lie on long paths. Each task then relaxes distances
    locally within its connected components of the remaining edges, repeating until convergence.
    """
    spark = edges.sparkSession
    scratch_path = make_scratch_path(spark, "distances")
    level_schema = "id bigint, via_id bigint, hops int"
    src_matches_id = col("src").eqNullSafe(col("id"))

    level = sources.select("id", lit(None).cast("bigint").alias("via_id"))
    level_paths = []
    for hops in range(plain_levels + 1):
        level_paths.append(f"{scratch_path}/level-{hops}")
        level.withColumn("hops", lit(hops)).write.parquet(level_paths[-1])
        frontier = spark.read.schema(level_schema).parquet(level_paths[-1])
        if frontier.isEmpty():
            return spark.read.schema(level_schema).parquet(*level_paths)
        level = (
            edges.join(frontier, src_matches_id)
            .groupBy(col("dst").alias("id"))
            .agg(F.min("src").alias("via_id"))
            .join(
                spark.read.schema(level_schema).parquet(*level_paths[-2:]),
                "id",
                "left_anti",
            )
        )

    def compute_local_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Run Dijkstra's algorithm on each chunk of edges, starting from every `src` with non-null `hops`."""
        for chunk in coalesce_batches(batches):
            adjacency = defaultdict(list)
            queue = []
            settled = {}
            for src, dst, distance in zip(
                *(chunk[name].to_pylist() for name in ("src", "dst", "hops"))
            ):
                adjacency[src].append(dst)
                if distance is not None:
                    heappush(queue, (distance + 1, dst))
            while queue:
                distance, node = heappop(queue)
                if node not in settled:
                    settled[node] = distance
                    for neighbour in adjacency[node]:
                        heappush(queue, (distance + 1, neighbour))
            yield pa.record_batch(
                {
                    "id": pa.array(settled.keys(), pa.int64()),
                    "hops": pa.array(settled.values(), pa.int32()),
                }
            )

    visited = spark.read.schema(level_schema).parquet(*level_paths)
    remaining_edges = edges.join(
        visited, col("dst") == col("id"), "left_anti"
    ).checkpoint()
    remaining_edges = (
        remaining_edges.join(connected_components(remaining_edges), src_matches_id)
        .drop("id")
        .checkpoint()
    )
    distances = frontier.select("id", "hops")
    for step in count():
        (
            remaining_edges.join(distances, src_matches_id, "left")
            .hint("rebalance", "component")
            .sortWithinPartitions("component")
            .mapInArrow(compute_local_distances, "id bigint, hops int")
            .unionByName(distances)
            .groupBy("id")
            .agg(F.min("hops").alias("hops"))
            .write.parquet(f"{scratch_path}/chains-{step}")
        )
        previous_distances = distances
        distances = spark.read.parquet(f"{scratch_path}/chains-{step}")
        if distances.subtract(previous_distances).isEmpty():
            break
    distant_nodes = (
        remaining_edges.join(distances, src_matches_id)
        .groupBy(col("dst").alias("id"))
        .agg(
            min_by("src", struct("hops", "src")).alias("via_id"),
            (F.min("hops") + 1).alias("hops"),
        )
    )
    return visited.unionByName(distant_nodes)


def build_co_mention_edges(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Build edges between drugs mentioned in the same document; `weight` is the number of shared documents.

    Drugs are only collected and paired within a single title. Journals, which can be high-degree nodes, are excluded.
    """
    baskets = (
        sound_links(nodes, links.filter(col("type") == model.MENTION_LINK))
        .filter(col("node_b_type").isin(model.DOCUMENT_NODES))
        .groupBy("node_b_id")
        .agg(sort_array(collect_list("node_a_id")).alias("drugs"))
        .withColumn("weight", lit(1))
    )
    directions = array(
        struct(col("drug_a").alias("src"), col("drug_b").alias("dst")),
        struct(col("drug_b").alias("src"), col("drug_a").alias("dst")),
    )
    return count_drug_pairs(baskets, ["weight"]).select(inline(directions), "weight")


def drug_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drug's triangle count and local clustering coefficient in the co-mention graph.

    Each edge is oriented from its lower-degree to its higher-degree endpoint. With m edges, out-degrees are then at
    most sqrt(2m), and close to zero for hubs. Each triangle is found exactly once, by intersecting the out-neighbours
    of an edge's two endpoints.
    """
    ensure_checkpoint_dir(spark)
    nodes, links = read_graph(spark, folder)
    edges = build_co_mention_edges(nodes, links).drop("weight").checkpoint()

    degrees = edges.groupBy("src").agg(F.count("*").alias("degree")).checkpoint()
    degree_diff = col("dst_degree") - col("degree")
    oriented_edges = (
        edges.join(degrees, "src")
        .join(degrees.withColumnsRenamed({"src": "dst", "degree": "dst_degree"}), "dst")
        .filter((degree_diff > 0) | ((degree_diff == 0) & (col("src") < col("dst"))))
        .select("src", "dst")
        # These rows are small but expensive to process, so spread them across all shuffle partitions.
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src", "dst")
        .checkpoint()
    )
    out_neighbours = (
        oriented_edges.groupBy("src")
        .agg(collect_list("dst").alias("above_src"))
        .checkpoint()
    )
    is_endpoint = (col("drug_id") == col("src")) | (col("drug_id") == col("dst"))
    triangles = (
        oriented_edges.join(out_neighbours, "src")
        .join(
            out_neighbours.withColumnsRenamed({"src": "dst", "above_src": "above_dst"}),
            "dst",
        )
        .withColumn("tips", array_intersect("above_src", "above_dst"))
        .withColumn("drug_id", explode(concat(array("src", "dst"), "tips")))
        .groupBy("drug_id")
        .agg(F.sum(when(is_endpoint, F.size("tips")).otherwise(1)).alias("n_triangles"))
    )

    n_pairs = col("n_neighbours") * (col("n_neighbours") - 1) / 2
    return (
        nodes.filter(col("type") == model.DRUG_NODE)
        .select(col("id").alias("drug_id"))
        .join(
            degrees.withColumnsRenamed({"src": "drug_id", "degree": "n_neighbours"}),
            "drug_id",
            "left",
        )
        .join(triangles, "drug_id", "left")
        .fillna(0)
        .withColumn(
            "clustering", when(n_pairs > 0, col("n_triangles") / n_pairs).otherwise(0.0)
        )
    )


def drug_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drug's k-core number, which separates densely co-mentioned drugs from peripheral ones."""
    edges_path = make_scratch_path(spark, "edges")
    nodes, links = read_graph(spark, folder)
    build_co_mention_edges(nodes, links).drop("weight").write.parquet(edges_path)
    edges = spark.read.parquet(edges_path)

    degrees = edges.groupBy(col("src").alias("id")).agg(
        F.count("*").alias("n_neighbours")
    )
    return (
        nodes.filter(col("type") == model.DRUG_NODE)
        .join(degrees, "id", "left")
        .join(compute_core_numbers(edges), "id", "left")
        .select(col("id").alias("drug_id"), "n_neighbours", "core")
        .fillna(0)
    )


def compute_core_numbers(
    edges: DataFrame, plain_steps: int = MAX_SIMPLE_CORE_STEPS
) -> DataFrame:
    """Return the exact `core` number of each `id` that has an edge.

    Each node's upper bound starts at its degree and is lowered to the largest k such that k neighbours have a bound of
    at least k, until convergence (Montresor et al., 2013). Neighbours are aggregated by bound, so a high-degree node
    only processes a histogram. Updates that continue beyond `plain_steps` are cascading along long paths, and are
    propagated locally within tasks.
    """
    spark = edges.sparkSession
    scratch_path = make_scratch_path(spark, "cores")

    # Add a self-loop to each node to carry its own bound into the next iteration.
    edges.unionByName(
        edges.select("src", col("src").alias("dst")).distinct()
    ).write.parquet(f"{scratch_path}/edges")
    edges_with_self_loops = spark.read.parquet(f"{scratch_path}/edges")
    is_self_loop = col("src") == col("dst")
    core_desc_window = Window.partitionBy("id").orderBy(desc("core"))

    bounds = edges.groupBy(col("src").alias("id")).agg(F.count("*").alias("core"))
    for step in count(1):
        bounds = (
            edges_with_self_loops.join(bounds, col("src").eqNullSafe(col("id")))
            .groupBy(col("dst").alias("id"), "core")
            .agg(
                count_if(~is_self_loop).alias("n_neighbours"),
                bool_or(is_self_loop).alias("is_own"),
            )
            .withColumn(
                "supported", least("core", F.sum("n_neighbours").over(core_desc_window))
            )
            .groupBy("id")
            .agg(
                F.max("supported").alias("core"),
                F.max(when(col("is_own"), col("core"))).alias("before"),
            )
        )
        if step % STEPS_PER_PLAN == 0:
            bounds.write.parquet(f"{scratch_path}/step-{step}")
            bounds = spark.read.schema(bounds.schema).parquet(
                f"{scratch_path}/step-{step}"
            )
            if bounds.filter(col("core") != col("before")).isEmpty():
                return bounds.select("id", col("core").cast("int"))
            if step % plain_steps < STEPS_PER_PLAN:
                bounds = _propagate_bound_decrements(edges, bounds.select("id", "core"))


def _propagate_bound_decrements(edges: DataFrame, bounds: DataFrame) -> DataFrame:
    """Decrement each bound k that has fewer than k neighbours with a bound of at least k, cascading to equal bounds."""

    def peel_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the nodes in each chunk whose slack (`spare`) goes negative; each one reduces its neighbours' slack."""
        for chunk in coalesce_batches(batches):
            adjacency, slack = defaultdict(list), {}
            for src, dst, dst_slack in zip(
                *(chunk[name].to_pylist() for name in ("src", "dst", "spare"))
            ):
                adjacency[src].append(dst)
                slack[dst] = dst_slack
            peeled = [node for node, node_slack in slack.items() if node_slack < 0]
            for node in peeled:
                for neighbour in adjacency[node]:
                    slack[neighbour] -= 1
                    if slack[neighbour] == -1:
                        peeled.append(neighbour)
            yield pa.record_batch({"id": pa.array(peeled, pa.int64())})

    support_edges = (
        edges.join(bounds.withColumnsRenamed({"id": "src", "core": "src_core"}), "src")
        .join(bounds.withColumnRenamed("id", "dst"), "dst")
        .filter(col("src_core") >= col("core"))
        .checkpoint()
    )
    slack_by_node = (
        support_edges.groupBy("dst")
        .agg((F.count("*") - F.max("core")).alias("spare"))
        .checkpoint()
    )
    equal_bound_edges = (
        support_edges.filter(col("src_core") == col("core"))
        .join(slack_by_node, "dst")
        .checkpoint()
    )
    decrements = (
        equal_bound_edges.join(
            connected_components(equal_bound_edges), col("src").eqNullSafe(col("id"))
        )
        .select("src", "dst", "spare", "component")
        .hint("rebalance", "component")
        .sortWithinPartitions("component")
        .mapInArrow(peel_nodes, "id bigint")
        .checkpoint()
        .distinct()
        .withColumn("drop", lit(1))
    )
    return bounds.join(decrements, "id", "left").select(
        "id", (col("core") - coalesce("drop", lit(0))).alias("core")
    )


def drug_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of frequently co-mentioned drugs with ten iterations of weighted label propagation.

    Each neighbour's vote is weighted by the number of shared documents. A drug also votes for its own label with its
    maximum edge weight, which prevents labels from oscillating between two drugs. Ties go to the lowest label.
    """
    scratch_path = make_scratch_path(spark, "communities")
    nodes, links = read_graph(spark, folder)

    edges = build_co_mention_edges(nodes, links).checkpoint()
    self_loops = (
        edges.groupBy("src")
        .agg(F.max("weight").alias("weight"))
        .withColumn("dst", col("src"))
    )
    edges.unionByName(self_loops).write.parquet(f"{scratch_path}/voters")
    edges_with_self_loops = spark.read.parquet(f"{scratch_path}/voters")

    labels = edges_with_self_loops.filter(col("src") == col("dst")).select(
        col("src").alias("id"), col("src").alias("label")
    )
    for step in range(1, LABEL_PROPAGATION_ITERATIONS + 1):
        labels = (
            edges_with_self_loops.join(labels, col("src").eqNullSafe(col("id")))
            .groupBy(col("dst").alias("id"), "label")
            .agg(F.sum("weight").alias("votes"))
            .groupBy("id")
            .agg(min_by("label", struct(-col("votes"), "label")).alias("label"))
        )
        if step % STEPS_PER_PLAN == 0:
            labels.write.parquet(f"{scratch_path}/step-{step}")
            labels = spark.read.schema(labels.schema).parquet(
                f"{scratch_path}/step-{step}"
            )

    members = (
        nodes.filter(col("type") == model.DRUG_NODE)
        .join(labels, "id", "left")
        .select(col("id").alias("drug_id"), coalesce("label", "id").alias("community"))
    )
    sizes = members.groupBy(col("community").alias("label")).agg(
        F.count("*").alias("n_members")
    )
    return members.join(sizes, col("community").eqNullSafe(col("label"))).drop("label")
