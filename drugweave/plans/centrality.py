"""Centrality measures for the drugs, journals and documents of a stored graph, both global and relative to one drug.

All jobs use iterative message passing over an edge table with columns `src` and `dst`. Each iteration joins the node
state to the edges on `src` and aggregates the messages by `dst`.

- The join is null-safe even though ids are never null. This forces dedicated shuffles, so AQE's skew join handling can
  split a hub's edges across tasks. Messages to a hub are partially aggregated in each task before the shuffle.
- The state is written to Parquet every few iterations. This truncates the lineage, so losing an executor only requires
  recomputing recent work. It also gives Spark accurate size statistics, whereas a checkpoint's size estimate compounds
  with every iteration.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    first,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    when,
)

from drugweave import model
from drugweave.plans.graph import get_drug_journal_links, build_undirected_edges
from drugweave.sources.folders import make_scratch_path
from drugweave.sources.graphs import read_graph

# Iterations in the same query plan reuse a single shuffle or broadcast of the edges.
STEPS_PER_PLAN = 5

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-3

# Default seed drugs for the random walk.
WALK_SEED_DRUGS = ("thuzamel", "pelzuvine")
WALK_STEPS = 10
RESTART_PROBABILITY = 0.15

HITS_ITERATIONS = 10

# Sketches of 2^10 registers take about half a kilobyte and have a standard error of about 3%.
SKETCH_BITS = 10

# Documents with at most this many links are contracted into edges between their neighbours. Only affects performance.
MAX_BRIDGE_LINKS = 4


def graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank on the undirected graph, with a guaranteed relative error of at most 0.1% for every node.

    Up to normalisation, the scores solve x = 1 + DAMPING * P x, and an isolated node has x = 1. The graph is undirected,
    so P has real eigenvalues and Chebyshev acceleration (Golub and Varga, 1961) applies; it needs less than a third of
    the iterations of power iteration. An unaccelerated iteration shrinks the degree-normalised error by a factor of
    DAMPING, so the maximum residual gives the error bound used as the convergence criterion.
    """
    scratch_dir = make_scratch_path(spark, "pagerank")
    nodes, links = read_graph(spark, folder)

    # Add self-loops so that each node carries its previous values into the next iteration.
    edges = build_undirected_edges(nodes, links)
    edges.unionByName(
        edges.select("src", col("src").alias("dst")).distinct()
    ).write.parquet(f"{scratch_dir}/edges")
    edges = spark.read.parquet(f"{scratch_dir}/edges")
    is_self_loop = col("src") == col("dst")

    initial_score = lit(1 / (1 - DAMPING))
    state = edges.groupBy(col("src").alias("id")).agg(
        (F.count("*") - 1).alias("degree")
    )
    state = state.withColumns({"x": initial_score, "before": initial_score})
    weight = 1.0
    for step in count(1):
        state = (
            edges.join(state, col("src").eqNullSafe(col("id")))
            .groupBy(col("dst").alias("id"))
            .agg(
                (F.count("*") - 1).alias("degree"),
                (
                    1 + DAMPING * F.sum(when(~is_self_loop, col("x") / col("degree")))
                ).alias("plain"),
                F.max(when(is_self_loop, col("x"))).alias("before"),
                F.max(when(is_self_loop, col("before"))).alias("earlier"),
            )
            .withColumn("x", weight * col("plain") + (1 - weight) * col("earlier"))
            .drop("earlier")
        )
        # The first iteration is unaccelerated; the Chebyshev weight recurrence then starts from 2.
        weight = 1 / (1 - DAMPING**2 / 4 * (2 if step == 1 else weight))
        if step % STEPS_PER_PLAN == 0:
            state.write.parquet(f"{scratch_dir}/step-{step}")
            state = spark.read.schema(state.schema).parquet(
                f"{scratch_dir}/step-{step}"
            )
            max_residual, min_score_per_degree = state.agg(
                F.max(F.abs(col("plain") - col("before")) / col("degree")),
                F.min(col("plain") / col("degree")),
            ).first()
            if max_residual is None:
                break
            if max_residual * DAMPING / (
                1 - DAMPING
            ) <= min_score_per_degree * PAGERANK_TOLERANCE / (1 + PAGERANK_TOLERANCE):
                break

    scores = (
        nodes.select("id", "type")
        .join(state.select("id", "plain"), "id", "left")
        .checkpoint()
    )
    total = scores.agg(
        F.count("plain") / (1 - DAMPING) + count_if(col("plain").isNull())
    ).scalar()
    return scores.select(
        "id", "type", (coalesce("plain", lit(1.0)) / total).alias("score")
    )


def related_nodes_by_walk(
    spark: SparkSession, folder: str, names: Sequence[str] = WALK_SEED_DRUGS
) -> DataFrame:
    """Score drugs and journals by proximity to each seed drug in `names`, using a random walk with restart.

    At each step the walk restarts at its seed with a fixed probability, and otherwise moves to a random neighbour.
    `score` is the exact probability of being at a node after the last step.
    """
    scratch_dir = make_scratch_path(spark, "walk")
    nodes, links = read_graph(spark, folder)

    seeds = nodes.filter((col("type") == model.DRUG_NODE) & col("name").isin(*names))
    seeds.select(col("id").alias("start_id"), "id").write.parquet(
        f"{scratch_dir}/starts"
    )
    seeds = spark.read.parquet(f"{scratch_dir}/starts")

    # Add a self-loop to isolated seeds so that they retain their probability mass.
    edges = build_undirected_edges(nodes, links).checkpoint()
    degrees = edges.groupBy("src").agg(F.count("*").alias("degree")).checkpoint()
    self_loops = seeds.select(
        col("id").alias("src"), col("id").alias("dst"), lit(1).alias("degree")
    )
    edges.join(degrees, "src").unionByName(
        self_loops.join(degrees, "src", "left_anti")
    ).write.parquet(f"{scratch_dir}/moves")
    transitions = spark.read.parquet(f"{scratch_dir}/moves")

    state = seeds.withColumn("score", lit(1.0))
    for step in range(1, WALK_STEPS + 1):
        state = (
            transitions.join(state, col("src").eqNullSafe(col("id")))
            .withColumn(
                "score", (1 - RESTART_PROBABILITY) * col("score") / col("degree")
            )
            .select("start_id", col("dst").alias("id"), "score")
            .unionByName(seeds.withColumn("score", lit(RESTART_PROBABILITY)))
            .groupBy("start_id", "id")
            .agg(F.sum("score").alias("score"))
        )
        if step % STEPS_PER_PLAN == 0:
            state.write.parquet(f"{scratch_dir}/step-{step}")
            state = spark.read.schema(state.schema).parquet(
                f"{scratch_dir}/step-{step}"
            )

    drugs_and_journals = nodes.filter(
        col("type").isin(model.DRUG_NODE, model.JOURNAL_NODE)
    )
    return state.join(drugs_and_journals, "id").select(
        "start_id", "id", "type", "score"
    )


def journal_drug_authority(spark: SparkSession, folder: str) -> DataFrame:
    """Compute HITS scores (Kleinberg, 1999) on the bipartite graph of journals and drugs.

    Drug scores are initialised to 1. Each iteration sets a journal's score to the sum of its drugs' scores, then a
    drug's score to the sum of its journals' scores. Scores are normalised to sum to 1 per node type. The updates are
    linear, so normalising once at the end avoids a global aggregation in every iteration.
    """
    scratch_dir = make_scratch_path(spark, "authority")
    nodes, links = read_graph(spark, folder)
    get_drug_journal_links(nodes, links).select("drug_id", "journal_id").write.parquet(
        f"{scratch_dir}/coverage"
    )
    drug_journal_links = spark.read.parquet(f"{scratch_dir}/coverage")

    def propagate_scores(scores: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        messages = drug_journal_links.join(scores, col(src_col).eqNullSafe(col("id")))
        return messages.groupBy(col(dst_col).alias("id")).agg(
            F.sum("score").alias("score")
        )

    drug_scores = drug_journal_links.select(
        col("drug_id").alias("id"), lit(1.0).alias("score")
    ).distinct()
    for step in range(1, HITS_ITERATIONS + 1):
        journal_scores = propagate_scores(drug_scores, "drug_id", "journal_id")
        if step % STEPS_PER_PLAN == 0:
            journal_scores.write.parquet(f"{scratch_dir}/step-{step}")
            journal_scores = spark.read.schema(journal_scores.schema).parquet(
                f"{scratch_dir}/step-{step}"
            )
        drug_scores = propagate_scores(journal_scores, "journal_id", "drug_id")

    drug_scores = drug_scores.withColumn("type", lit(model.DRUG_NODE)).checkpoint()
    scores = drug_scores.unionByName(
        journal_scores.withColumn("type", lit(model.JOURNAL_NODE))
    )
    totals_by_type = scores.groupBy("type").agg(F.sum("score").alias("total"))
    return scores.join(broadcast(totals_by_type), "type").select(
        "id", "type", (col("score") / col("total")).alias("score")
    )


def approx_drug_neighbourhoods(
    spark: SparkSession, folder: str, hops: Sequence[int] = (2, 3, 4)
) -> DataFrame:
    """Estimate the number of nodes within each distance in `hops` of every drug, including the drug itself.

    Every node keeps a HyperLogLog sketch of its neighbourhood and merges its neighbours' sketches once per hop
    (HyperANF; Boldi et al., WWW 2011), so neighbourhoods are never materialised. Estimates are non-decreasing in `hops`.

    Most nodes are bridges: low-degree documents that only connect a few drugs and a journal. They are dropped from
    message passing after the second hop. Their neighbours instead exchange sketches from two hops earlier, which cover
    exactly the same nodes.
    """
    scratch_dir = make_scratch_path(spark, "neighbourhoods")
    nodes, links = read_graph(spark, folder)
    drugs = nodes.filter(col("type") == model.DRUG_NODE).select(
        col("id").alias("drug_id")
    )
    src, dst = col("src"), col("dst")

    def materialise(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{scratch_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")

    # Add self-loops so that each node carries forward its own sketch and its estimates (indexed by hop, from 0).
    edges = build_undirected_edges(nodes, links)
    edges = materialise(
        edges.unionByName(edges.select(src, src.alias("dst")).distinct()), "edges"
    )
    state = edges.groupBy(dst.alias("id")).agg(
        hll_sketch_agg(src, SKETCH_BITS).alias("sketch"),
        array(lit(1), F.count("*")).alias("estimates"),
    )
    prev_state = materialise(state, "hop-1")

    # Every link starts at a drug or a journal, so no two bridges are adjacent.
    drugs_and_journals = nodes.filter(
        col("type").isin(model.DRUG_NODE, model.JOURNAL_NODE)
    ).select("id")
    bridges = (
        prev_state.filter(col("estimates")[1] <= MAX_BRIDGE_LINKS + 1)
        .select("id")
        .join(drugs_and_journals, "id", "left_anti")
    )
    retained_edges = materialise(
        edges.join(bridges, dst.eqNullSafe(col("id")), "left_anti")
        .join(bridges, src.eqNullSafe(col("id")), "left")
        .select(src, dst, col("id").isNotNull().alias("from_bridge")),
        "kept-edges",
    )
    direct_edges = retained_edges.filter(~col("from_bridge")).select(src, dst)
    shortcut_edges = (
        retained_edges.filter(col("from_bridge"))
        .groupBy(src)
        .agg(collect_set(dst).alias("ends"))
        .select(explode("ends").alias("src"), "ends")
        .select(src, explode(array_remove("ends", src)).alias("dst"))
        .subtract(direct_edges)
    )
    shortcut_edges = materialise(shortcut_edges, "bridged")

    def send_sketches(sketches: DataFrame, hop_edges: DataFrame, hop: int) -> DataFrame:
        if hop == max(hops):
            hop_edges = hop_edges.join(
                drugs, dst.eqNullSafe(col("drug_id")), "left_semi"
            )
        return hop_edges.join(sketches, src.eqNullSafe(col("id")))

    prev_estimates = first(when(src == dst, col("estimates")), ignorenulls=True)
    next_estimate = greatest(hll_sketch_estimate("sketch"), array_max("estimates"))
    for hop in range(2, max(hops) + 1):
        messages = (
            send_sketches(state, edges, hop)
            if hop == 2
            else send_sketches(state, direct_edges, hop).union(
                send_sketches(prev_state, shortcut_edges, hop)
            )
        )
        next_state = (
            messages.groupBy(dst.alias("id"))
            .agg(
                hll_union_agg("sketch").alias("sketch"),
                prev_estimates.alias("estimates"),
            )
            .withColumn("estimates", array_append("estimates", next_estimate))
        )
        if hop == 2:
            # Small-sketch estimates depend on merge order. An anti join would be pushed down and change that order.
            next_state = next_state.join(
                bridges.withColumn("is_bridge", lit(True)), "id", "left"
            )
            next_state = next_state.filter(isnull("is_bridge")).drop("is_bridge")
        else:
            prev_state = state
        state = materialise(next_state, f"hop-{hop}")
    return (
        drugs.join(state, col("drug_id") == col("id"), "left")
        .withColumn("hops", explode(lit(list(hops))))
        .select(
            "drug_id",
            "hops",
            coalesce(get("estimates", col("hops")), lit(1)).alias("est_nodes"),
        )
    )
