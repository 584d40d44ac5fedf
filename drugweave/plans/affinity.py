"""Drug co-occurrence and journal similarity jobs.

Pairs are only enumerated directly for the few drugs in a single title. Journals and popular drugs are heavily skewed
join keys, so overlaps on them are computed with tiled matrix multiplication or prefix filtering instead.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from drugweave import model
from drugweave.operators.matching import tag_drugs
from drugweave.operators.skew import with_row_number, salted_join
from drugweave.plans.cleaning import curated_documents, curated_drugs
from drugweave.plans.graph import get_drug_journal_links
from drugweave.sources.folders import ensure_checkpoint_dir
from drugweave.sources.graphs import read_graph

# Pair generation for titles with more drugs than this is split across tasks, in stripes of this many `drug_a` values.
DRUGS_PER_STRIPE = 64

# An itemset is frequent if its support is at least 1 / `MIN_SUPPORT_DIVISOR` and its count is >= `MIN_ITEMSET_DOCUMENTS`.
MIN_SUPPORT_DIVISOR = 10_000
MIN_ITEMSET_DOCUMENTS = 5
MAX_ITEMSET_SIZE = 4

N_RELATED = 10

N_CANDIDATES = 5
MIN_PARTNER_DOCUMENTS = 2
MIN_COMMON_PARTNERS = 2

MIN_JOURNAL_DRUGS = 5
MIN_JOURNAL_SIMILARITY = Fraction(3, 10)

# Drugs per side of a matrix tile, and the approximate number of groups processed per task.
TILE_SIZE = 1024
LISTS_PER_TASK = 100_000

# Rows per matrix multiplication. Sums of this many binary values are exact in float32.
ROWS_PER_PRODUCT = 4096

# Sets below this size (a power of two) use item pairs as signatures. Larger sets would generate too many pairs.
PAIRWISE_SIZE_THRESHOLD = 16

# Sets are intersected in item id ranges of this width, which bounds array sizes regardless of set size.
IDS_PER_SLICE = 8192


def count_drug_pairs(baskets: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum the `weights` columns for each pair `drug_a` < `drug_b` that co-occurs in the sorted array `drugs`.

    Every generated pair is part of the result. Identical arrays are pre-aggregated, so even an array shared by a third
    of all rows is exploded only once.
    """
    n_drugs = F.size("drugs")
    stripe_start = col("stripe")
    weight_sums = [F.sum(name).alias(name) for name in weights]
    stripe_starts = sequence(
        lit(1), greatest(n_drugs - 1, lit(1)), lit(DRUGS_PER_STRIPE)
    )
    return (
        baskets.filter(n_drugs > 1)
        .withColumn("stripe", explode(stripe_starts))
        .groupBy("drugs", "stripe")
        .agg(*weight_sums)
        .select(
            "*",
            posexplode(F.slice("drugs", stripe_start, DRUGS_PER_STRIPE)).alias(
                "offset", "drug_a"
            ),
        )
        .withColumn(
            "drug_b",
            explode(F.slice("drugs", stripe_start + col("offset") + 1, n_drugs)),
        )
        .groupBy("drug_a", "drug_b")
        .agg(*weight_sums)
    )


def drug_co_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-mention counts for each drug pair, with `lift`: the ratio of observed to expected co-mentions."""
    ensure_checkpoint_dir(spark)
    raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs.parquet"
    )
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    documents = tag_drugs(
        curated_documents(raw_publications, raw_trials), curated_drugs(raw_drugs)
    )

    baskets = (
        documents.filter(F.size("drugs") > 0)
        .groupBy("drugs")
        .agg(
            count("*").alias("n_documents"),
            count_if(col("source") == model.TRIAL).alias("n_trials"),
        )
        .checkpoint()
    )
    drug_counts = (
        baskets.withColumn("drug", explode("drugs"))
        .groupBy("drug")
        .agg(F.sum("n_documents").cast("double").alias("n_own"))
        .checkpoint()
    )
    n_total = baskets.agg(F.sum("n_documents").cast("double")).scalar()
    return (
        count_drug_pairs(baskets, ["n_documents", "n_trials"])
        .join(
            drug_counts.withColumnsRenamed({"drug": "drug_a", "n_own": "n_a"}), "drug_a"
        )
        .join(
            drug_counts.withColumnsRenamed({"drug": "drug_b", "n_own": "n_b"}), "drug_b"
        )
        .withColumn("lift", col("n_documents") * n_total / (col("n_a") * col("n_b")))
        .select("drug_a", "drug_b", "n_documents", "n_trials", "lift")
    )


def frequent_drug_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of two to four drugs, with their support among titles that mention any drug."""
    ensure_checkpoint_dir(spark)
    raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs.parquet"
    )
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    documents = tag_drugs(
        curated_documents(raw_publications, raw_trials), curated_drugs(raw_drugs)
    )

    baskets = (
        documents.filter(F.size("drugs") > 0)
        .groupBy("drugs")
        .agg(count("*").alias("n_documents"))
        .checkpoint()
    )
    n_total = baskets.agg(F.sum("n_documents")).first()[0] or 0
    min_documents = max(
        math.ceil(Fraction(n_total, MIN_SUPPORT_DIVISOR)), MIN_ITEMSET_DOCUMENTS
    )
    return find_frequent_itemsets(baskets, min_documents, MAX_ITEMSET_SIZE).select(
        "drugs",
        F.size("drugs").alias("size"),
        "n_documents",
        (col("n_documents") / n_total).alias("support"),
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_documents: int, max_size: int
) -> DataFrame:
    """Return the itemsets of 2 to `max_size` drugs that occur in at least `min_documents` documents.

    Both `baskets` and the result have the columns `drugs` and `n_documents`. As in Apriori, candidates are generated
    level by level, and only from two frequent itemsets in the same basket that differ in their last drug. MLlib's
    FP-growth has no maximum itemset size, so one recurring title with fifty drugs would make it enumerate 2^50 itemsets.
    """
    # A prefix group is a frequent prefix (`stem`) within one basket, plus its frequent one-drug extensions (`siblings`).
    prefix_groups = baskets.select(
        F.slice("drugs", 1, 0).alias("stem"),
        col("drugs").alias("siblings"),
        "n_documents",
    )
    itemsets = None
    for _ in range(2, max_size + 1):
        candidates = (
            prefix_groups.filter(F.size("siblings") > 1)
            .withColumn("family", monotonically_increasing_id())
            .checkpoint()
            .select("*", posexplode("siblings").alias("index", "elder"))
            .withColumn(
                "last",
                explode(F.slice("siblings", col("index") + 2, F.size("siblings"))),
            )
            .select(
                "family",
                "n_documents",
                array_append("stem", col("elder")).alias("stem"),
                "last",
            )
        )
        frequent = (
            candidates.groupBy("stem", "last")
            .agg(F.sum("n_documents").alias("n_documents"))
            .filter(col("n_documents") >= min_documents)
            .checkpoint()
        )
        level_itemsets = frequent.select(
            array_append("stem", col("last")).alias("drugs"), "n_documents"
        )
        itemsets = (
            level_itemsets if itemsets is None else itemsets.unionByName(level_itemsets)
        )

        # Baskets that differed only in pruned drugs now have identical prefix groups, so aggregate them.
        prefix_groups = (
            candidates.join(frequent, ["stem", "last"], "left_semi")
            .groupBy("family", "n_documents", "stem")
            .agg(sort_array(collect_list("last")).alias("siblings"))
            .groupBy("stem", "siblings")
            .agg(F.sum("n_documents").alias("n_documents"))
        )
    return itemsets


def related_drugs_by_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten related drugs for each drug, ranked by number of shared journals with ties broken by name."""
    ensure_checkpoint_dir(spark)
    raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs.parquet"
    )
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    documents = tag_drugs(
        curated_documents(raw_publications, raw_trials), curated_drugs(raw_drugs)
    )

    drug_journals = (
        documents.select(explode("drugs").alias("drug"), "journal")
        .dropna()
        .distinct()
        .checkpoint()
    )
    drugs = with_row_number(
        drug_journals.groupBy("drug").agg(count("*").alias("n_journals")),
        ["drug"],
        "item",
    )
    other_drugs = drugs.withColumnsRenamed(
        {"item": "other", "drug": "related_drug", "n_journals": "n_related"}
    )
    members = drug_journals.join(drugs, "drug").select(
        "item", col("journal").alias("group")
    )
    return (
        find_top_k_overlaps(members, N_RELATED)
        .join(drugs, "item")
        .join(other_drugs, "other")
        .withColumn(
            "jaccard",
            col("n_shared") / (col("n_journals") + col("n_related") - col("n_shared")),
        )
        .select("drug", "related_drug", "place", "n_shared", "jaccard")
    )


def indirect_drug_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drug's top five candidates among drugs never co-mentioned with it, ranked by common partners.

    Partners are drugs co-mentioned in at least `MIN_PARTNER_DOCUMENTS` documents. `via` is the alphabetically first
    common partner; it is only looked up for the pairs that are returned.
    """
    ensure_checkpoint_dir(spark)
    raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs.parquet"
    )
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    documents = tag_drugs(
        curated_documents(raw_publications, raw_trials), curated_drugs(raw_drugs)
    )

    pair_counts = count_drug_pairs(
        documents.withColumn("n_documents", lit(1)), ["n_documents"]
    ).checkpoint()
    co_mentions = pair_counts.withColumnsRenamed(
        {"drug_a": "drug", "drug_b": "other_drug"}
    ).unionByName(
        pair_counts.withColumnsRenamed({"drug_b": "drug", "drug_a": "other_drug"})
    )
    are_partners = col("n_documents") >= MIN_PARTNER_DOCUMENTS
    drugs = with_row_number(
        co_mentions.filter(are_partners).select("drug").distinct(), ["drug"], "item"
    )
    other_drugs = drugs.withColumnsRenamed({"item": "other", "drug": "other_drug"})
    indexed_pairs = (
        co_mentions.join(drugs, "drug").join(other_drugs, "other_drug").checkpoint()
    )

    partners = indexed_pairs.filter(are_partners).select(
        "item", col("other_drug").alias("group")
    )
    return (
        find_top_k_overlaps(
            partners, N_CANDIDATES, MIN_COMMON_PARTNERS, barred=indexed_pairs
        )
        .join(partners, "item")
        .join(
            partners.withColumnRenamed("item", "other"), ["other", "group"], "left_semi"
        )
        .groupBy("item", "other", "place", col("n_shared").alias("n_common"))
        .agg(F.min("group").alias("via"))
        .join(drugs, "item")
        .join(other_drugs, "other")
        .select(
            "drug", col("other_drug").alias("candidate"), "place", "n_common", "via"
        )
    )


def find_top_k_overlaps(
    members: DataFrame,
    k: int,
    min_shared: int = 1,
    barred: DataFrame | None = None,
    tile_size: int = TILE_SIZE,
    lists_per_task: int = LISTS_PER_TASK,
) -> DataFrame:
    """Return the top `k` `other` items per `item` by shared group count (`n_shared`), with a 1-based rank (`place`).

    `members` must contain distinct (`item`, `group`) rows. Items are indexed from 0, and ties go to the lower index.
    The (`item`, `other`) pairs in `barred` are excluded before ranking.

    The counts are the product of the item-by-group incidence matrix and its transpose. Items are partitioned into
    tiles, and each task multiplies two tiles over one shard of the groups. A group containing every item therefore
    costs the same as any other, whereas a self-join would be quadratic in the group size. This scales to tens of
    thousands of drugs and any number of groups.
    """
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stripe_size = max(tile_size // 8, 1)

    def build_incidence_matrix(offsets: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(offsets), tile_size), np.float32)
        matrix[
            np.repeat(np.arange(len(offsets)), offsets.value_lengths()),
            offsets.flatten(),
        ] = 1
        return matrix

    def multiply_tiles(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the shared groups for every item pair across two tiles, over one shard of the groups."""
        counts = np.zeros((tile_size, tile_size), np.int32)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_PRODUCT):
                chunk = batch.slice(start, ROWS_PER_PRODUCT)
                counts += (
                    build_incidence_matrix(chunk["rows"]).T
                    @ build_incidence_matrix(chunk["columns"])
                ).astype(np.int32)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            {
                "item": key[0].as_py() * tile_size + nonzero_rows,
                "tile": np.full(len(nonzero_rows), key[1].as_py()),
                "counts": pa.FixedSizeListArray.from_arrays(
                    counts[nonzero_rows].ravel(), tile_size
                ).cast(pa.list_(pa.int32())),
            }
        )

    def select_tile_top_k(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum the partial counts for a stripe of items and keep each item's top `k` matches within one tile."""
        items = key[0].as_py() * stripe_size + np.arange(stripe_size)
        other_items = key[1].as_py() * tile_size + np.arange(tile_size)
        counts = np.zeros((stripe_size, tile_size), np.int64)
        is_allowed = items[:, None] != other_items
        for batch in batches:
            row = batch["item"].to_numpy() - items[0]
            has_counts = batch["counts"].is_valid().to_numpy(zero_copy_only=False)
            np.add.at(
                counts,
                row[has_counts],
                batch["counts"].flatten().to_numpy().reshape(-1, tile_size),
            )
            is_allowed[
                row[batch["barred"].value_parent_indices()], batch["barred"].flatten()
            ] = False
        counts *= is_allowed
        top_k = np.argsort(-counts, axis=1, kind="stable")[:, :k]
        n_shared = np.take_along_axis(counts, top_k, axis=1)
        row, rank = np.nonzero(n_shared >= max(min_shared, 1))
        yield pa.record_batch(
            {
                "item": items[row],
                "other": other_items[top_k[row, rank]],
                "n_shared": n_shared[row, rank],
            }
        )

    item_lists = (
        members.groupBy("group", floor(col("item") / tile_size).alias("row_tile"))
        .agg(collect_list((col("item") % tile_size).cast("int")).alias("rows"))
        .checkpoint()
    )
    n_shards = item_lists.count() // lists_per_task + 1
    partial_counts = (
        item_lists.join(
            item_lists.withColumnsRenamed(
                {"row_tile": "column_tile", "rows": "columns"}
            ),
            "group",
        )
        .withColumn("share", pmod(xxhash64("group"), lit(n_shards)))
        .drop("group")
        # These rows are small but compute-heavy, so set the partition count to stop AQE from coalescing them.
        .repartition(n_partitions, "row_tile", "column_tile", "share")
        .groupBy("row_tile", "column_tile", "share")
        .applyInArrow(multiply_tiles, "item bigint, tile bigint, counts array<int>")
        .withColumn("barred", lit(None).cast("array<int>"))
    )
    if barred is not None:
        exclusions = barred.groupBy(
            "item", floor(col("other") / tile_size).alias("tile")
        ).agg(collect_list((col("other") % tile_size).cast("int")).alias("barred"))
        partial_counts = partial_counts.unionByName(
            exclusions, allowMissingColumns=True
        )

    return (
        partial_counts.withColumn("stripe", floor(col("item") / stripe_size))
        .repartition(n_partitions, "stripe", "tile")
        .groupBy("stripe", "tile")
        .applyInArrow(select_tile_top_k, "item bigint, other bigint, n_shared bigint")
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("item").orderBy(desc("n_shared"), "other")
            ),
        )
        .filter(col("place") <= k)
    )


def similar_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Return all journal pairs in a stored graph whose drug sets have a Jaccard similarity of at least 0.3."""
    nodes, links = read_graph(spark, folder)

    members = get_drug_journal_links(nodes, links).select(
        col("journal_id").alias("set"), col("drug_id").alias("item")
    )
    return (
        find_similar_sets(members, MIN_JOURNAL_SIMILARITY, MIN_JOURNAL_DRUGS)
        .withColumnsRenamed({"set_a": "journal_a_id", "set_b": "journal_b_id"})
        .withColumn("jaccard", col("n_shared") / col("n_either"))
    )


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs `set_a` < `set_b` with Jaccard similarity >= `threshold`, with `n_shared` and `n_either`.

    `members` must contain distinct integer (`set`, `item`) rows. There is no upper limit on set size.

    Uses prefix filtering (Bayardo et al., WWW 2007; Xiao et al., WWW 2008). With items sorted by ascending frequency,
    two similar sets must overlap in their prefixes. Only prefix items are used as join keys, so very common items never
    generate candidates, though they still count towards the similarity. Two more optimisations keep the join small: the
    join key includes the size bands of both sets, and small sets must match on a pair of rare items.
    """
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    members = members.checkpoint()
    frequencies = (
        members.groupBy("item").agg(count("*").alias("frequency")).checkpoint()
    )
    indexed_members = with_row_number(
        members.join(frequencies, "item"), ["set", "frequency", "item"]
    )
    sizes = (
        indexed_members.groupBy("set")
        .agg(count("*").alias("size"), F.max("position").alias("last"))
        .checkpoint()
    )
    ranked_members = (
        indexed_members.join(sizes.filter(col("size") >= min_size), "set")
        # `rest` is the length of the set's suffix starting at this item.
        .select(
            "item", "set", "size", (col("last") - col("position") + 1).alias("rest")
        )
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "set", "item")
        .checkpoint()
    )

    # For a threshold of p/q, a pair qualifies if overlap * (p + q) >= (size_a + size_b) * p. Each set emits signatures
    # for every size band (between consecutive powers of two) that could contain a smaller or a larger match.
    p, q = threshold.numerator, threshold.denominator
    size = col("size")
    is_smaller = col("is_smaller")
    min_match_size = when(is_smaller, size).otherwise(
        greatest(ceil(size * p / q), lit(min_size))
    )
    max_match_size = when(is_smaller, floor(size * q / p)).otherwise(size)
    size_band, min_band, max_band = (
        length(F.bin(n)) - 1 for n in (size, min_match_size, max_match_size)
    )
    min_match_size_in_band = greatest(F.pow(lit(2), "band"), min_match_size)
    min_smaller_size = greatest(F.pow(lit(2), "band_a"), lit(min_size))
    uses_pairs = (min_smaller_size < PAIRWISE_SIZE_THRESHOLD) & (
        2 * min_smaller_size * p > p + q
    )
    prefixes = (
        ranked_members.withColumn("is_smaller", explode(lit([True, False])))
        .withColumn("band", explode(sequence(min_band, max_band)))
        .withColumns(
            {"band_a": least("band", size_band), "band_b": greatest("band", size_band)}
        )
        # The suffix from the first shared item (the second, for pair signatures) must fit the remaining overlap.
        .filter(
            (col("rest") + uses_pairs.cast("int")) * (p + q)
            >= (size + min_match_size_in_band) * p
        )
    )
    set_cols = ["set", "size", "band_a", "band_b", "is_smaller"]
    item_signatures = prefixes.filter(~uses_pairs).select(
        *set_cols, xxhash64("item").alias("key"), col("rest").alias("room")
    )
    pair_signatures = (
        prefixes.filter(uses_pairs)
        .groupBy(set_cols)
        .agg(
            sort_array(collect_list(struct("rest", "item")), asc=False).alias("prefix")
        )
        .select(*set_cols, "prefix", posexplode("prefix").alias("place", "second"))
        .withColumn("first", explode(F.slice("prefix.item", 1, col("place"))))
        .select(
            *set_cols,
            xxhash64("first", "second.item").alias("key"),
            (col("second.rest") + 1).alias("room"),
        )
    )
    signatures = item_signatures.unionByName(pair_signatures).checkpoint()
    signatures_a, signatures_b = (
        signatures.filter(side_filter)
        .drop("is_smaller")
        .withColumnsRenamed(
            {"set": side, "size": f"size_{side}", "room": f"room_{side}"}
        )
        for side, side_filter in (("a", is_smaller), ("b", ~is_smaller))
    )

    size_a, size_b = col("size_a"), col("size_b")
    min_scaled_overlap = (size_a + size_b) * p
    overlap_bound = least("room_a", "room_b")
    candidates = (
        salted_join(signatures_a, signatures_b, ["band_a", "band_b", "key"])
        .filter((size_a < size_b) | ((size_a == size_b) & (col("a") < col("b"))))
        .filter(overlap_bound * (p + q) >= min_scaled_overlap)
        .groupBy("a", "b", "size_a", "size_b")
        .agg((count("*") + F.min(overlap_bound) - 1).alias("at_most"))
        .filter(col("at_most") * (p + q) >= min_scaled_overlap)
    )

    slices = ranked_members.groupBy(
        "set", floor(col("item") / IDS_PER_SLICE).alias("slice")
    ).agg(collect_list("item").alias("items"))
    slices = slices.checkpoint()
    return (
        candidates.join(
            slices.withColumnsRenamed({"set": "a", "items": "items_a"}), "a"
        )
        .join(
            slices.withColumnsRenamed({"set": "b", "items": "items_b"}), ["b", "slice"]
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum(F.size(array_intersect("items_b", "items_a"))).alias("n_shared"))
        .filter(col("n_shared") * (p + q) >= min_scaled_overlap)
        .select(
            least("a", "b").alias("set_a"),
            greatest("a", "b").alias("set_b"),
            "n_shared",
            (size_a + size_b - col("n_shared")).alias("n_either"),
        )
    )
