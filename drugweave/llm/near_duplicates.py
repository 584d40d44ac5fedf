"""Self-join a corpus on the Jaccard similarity of word shingles, and cluster the linked documents into classes.

1. Documents with the same words are deduplicated into one node, so exact duplicates never generate pairs.
2. Nodes that match in a band of their MinHash signature share an LSH bucket. A large bucket is split into blocks, and
   each pair of blocks forms a tile, which is the unit of work. Bucket sizes are not capped.
3. Within a tile, MinHash values are compared incrementally. A pair is pruned as soon as the posterior probability
   that it reaches the threshold is below a tolerance (BayesLSH-Lite, by Satuluri and Parthasarathy).
4. The remaining candidate pairs are verified with the exact Jaccard similarity of their shingles.

A tile emits its pairs as bitmaps, and its links as a count and a spanning forest, so no step has a row per pair.

Counting links requires every tile. Clustering alone needs far fewer: neighbouring blocks are enough to connect a large
group of near duplicates, and after that only nodes outside a bucket's largest class need further comparisons.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from drugweave.llm.texts import (
    DOCUMENT_KEY_TYPE,
    NULL_ID_SENTINEL,
    unflatten_bytes,
    document_key,
    flatten_bytes,
    split_words,
    slice_texts,
    hash_word_ngrams,
)
from drugweave.operators.skew import join_wide_rows, join_totals
from drugweave.plans.connectivity import connected_components
from drugweave.sources.folders import make_scratch_path

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

# A pair is pruned once its probability of reaching the threshold is below this. The number of bands is chosen so that
# a pair exactly at the threshold misses every band with at most the same probability.
FALSE_NEGATIVE_TOLERANCE = 1e-7
MAX_BANDS = 1024

# MinHash values are stored as 16 bits, so a band of four packs into one 64-bit integer.
HASHES_PER_BAND = 4
HASHES_PER_STEP = 16

# Target block size for large buckets, in nodes and in shingles. This bounds the memory used per tile.
BLOCK_NODES = 384
BLOCK_SHINGLES = 400_000

# Offsets of the blocks (wrapping around the bucket) that a block is first compared with when only classes are needed.
NEIGHBOUR_OFFSETS = (-1, 0, 1)

TILE_MEMBER_TYPE = f"struct<node: bigint, document: {DOCUMENT_KEY_TYPE}, n_copies: bigint, partners: binary>"


def compute_minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_values: int
) -> np.ndarray:
    """Return a MinHash signature for each text's shingle hashes. Each odd multiplier permutes the 32-bit integers."""
    multipliers = [
        np.uint32(xxhash.xxh32_intdigest(b"minhash", seed) | 1)
        for seed in range(n_values)
    ]
    hashes32 = (shingles ^ shingles >> np.uint64(32)).astype(np.uint32)
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    permuted = np.empty_like(hashes32)
    minima = [
        np.minimum.reduceat(np.multiply(hashes32, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    signatures = np.zeros((len(has_words), n_values), np.uint16)
    signatures[has_words] = np.array(minima).T
    return signatures


def min_required_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return how many of `n_compared` MinHash values must match for a pair to remain a candidate.

    Under a uniform prior, m matches in n values give the similarity a Beta(m + 1, n - m + 1) posterior. The probability
    that it reaches the threshold t equals that of at most m successes in n + 1 trials with success probability t.
    """
    successes, trials = threshold.as_integer_ratio()
    n = n_compared + 1
    pmf = (
        comb(n, m) * successes**m * (trials - successes) ** (n - m) / trials**n
        for m in range(n)
    )
    return next(
        (m for m, posterior in enumerate(accumulate(pmf)) if posterior >= tolerance),
        n_compared,
    )


def find_candidate_pairs(
    signatures: np.ndarray, n_left: int, band: int, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs of a tile as two arrays of row indices into `signatures`.

    The first `n_left` rows are paired with the remaining rows or, if there are none, with each other. Pairs that match
    in an earlier band are skipped, so each is evaluated once. `min_matches` holds the matches required after each step.
    """
    earlier_bands = signatures.view(np.uint64)[:, :band].T
    first_right = n_left % len(signatures)
    is_new = np.arange(n_left)[:, None] < np.arange(first_right, len(signatures))
    for keys in earlier_bands:
        is_new &= keys[:n_left, None] != keys[first_right:]
    left, right = np.nonzero(is_new)
    right += first_right

    matches = np.zeros(len(left), np.int64)
    for step, n_required in enumerate(min_matches):
        if not len(left):
            break
        values = signatures[:, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP]
        matches += (values[left] == values[right]).sum(axis=1)
        is_candidate = matches >= n_required
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def exact_jaccard(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the pairwise Jaccard matrix of a tile's texts, comparing shingles as word tuples rather than hashes."""
    words = split_words(texts)
    word_ids = words.spelling.dictionary_encode().indices.to_numpy()
    n_shingles = np.maximum(np.diff(words.bounds) - shingle_words + 1, 1)
    text_ids = np.repeat(np.arange(len(texts)), n_shingles)
    first_word = (
        np.arange(len(text_ids))
        + (words.bounds[:-1] - (np.cumsum(n_shingles) - n_shingles))[text_ids]
    )
    shingles = np.empty((len(text_ids), shingle_words), np.int32)
    for offset in range(shingle_words):
        in_bounds = first_word + offset < words.bounds[1:][text_ids]
        shingles[:, offset] = np.where(
            in_bounds, word_ids.take(first_word + offset, mode="clip"), -1
        )
    shingle_bytes = unflatten_bytes(
        shingles, np.arange(len(shingles) + 1) * shingles.strides[0]
    )
    shingle_ids = shingle_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)

    entries = np.sort(shingle_ids * len(texts) + text_ids)
    shingle_ids, text_ids = np.divmod(
        entries[np.diff(entries, prepend=-1) > 0], len(texts)
    )
    sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingle_ids) > 1
    rows = text_ids[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    # Multiply the binary incidence matrix of shared shingles by its transpose, one chunk of columns at a time.
    intersections = np.zeros((len(texts), len(texts)))
    chunk_size = 4096
    for first_column in range(0, is_shared.sum(), chunk_size):
        start, end = np.searchsorted(columns, [first_column, first_column + chunk_size])
        chunk = np.zeros((len(texts), columns[end - 1] - first_column + 1), np.float32)
        chunk[rows[start:end], columns[start:end] - first_column] = 1
        intersections += chunk @ chunk.T
    return intersections / (sizes[:, None] + sizes - intersections)


def find_tile_components(links: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Label each node of a tile with the lowest node in its component, given the symmetric adjacency matrix `links`."""
    roots, unvisited = nodes.copy(), links.any(axis=1)
    for start in np.argsort(nodes):
        frontier = np.flatnonzero(unvisited[start : start + 1]) + start
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(links[frontier].any(axis=0) & unvisited)
    return roots


def compute_document_signatures(
    documents: DataFrame, shingle_words: int, n_bands: int
) -> DataFrame:
    """Compute each `document`'s word digest (`content`), shingle count and MinHash signature (`bands`)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["text"], 1 << 19):
                data, text_offsets = flatten_bytes(batch["text"][chunk])
                shingles, offsets = hash_word_ngrams(
                    split_words(batch["text"][chunk]), shingle_words
                )
                digests = [
                    xxhash.xxh3_128_digest(
                        shingles[start:end]
                        if end > start
                        else data[text_start:text_end]
                    )
                    for (start, end), (text_start, text_end) in zip(
                        pairwise(offsets), pairwise(text_offsets)
                    )
                ]
                bands = (
                    compute_minhash_signatures(
                        shingles, offsets, n_bands * HASHES_PER_BAND
                    )
                    .view(np.int64)
                    .ravel()
                )
                yield pa.record_batch(
                    {
                        "document": batch["document"][chunk],
                        "content": pa.array(digests, pa.binary()),
                        "n_shingles": np.diff(offsets),
                        "bands": pa.ListArray.from_arrays(
                            np.arange(len(offsets)) * n_bands, bands
                        ),
                    }
                )

    return documents.mapInArrow(
        hash_batches,
        f"document {DOCUMENT_KEY_TYPE}, content binary, n_shingles bigint, bands array<bigint>",
    )


def assign_blocks(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Assign each `node` a `block` out of `n_blocks` in every bucket (`band`, `key`) it shares with other nodes."""
    # Near duplicates collide in many bands. Of buckets with identical members, only the first can yield new pairs.
    memberships = nodes.filter(col("n_shingles") > 0).select(
        "node", "n_shingles", posexplode("bands").alias("band", "key")
    )
    buckets = (
        memberships.groupBy("band", "key")
        .agg(
            count("*").alias("n_nodes"),
            F.sum("n_shingles").alias("n_shingles"),
            F.min("node").alias("lowest"),
            bit_xor(xxhash64("node")).alias("members"),
        )
        .filter(col("n_nodes") > 1)
        .groupBy("n_nodes", "n_shingles", "lowest", "members")
        .agg(F.min("band").alias("band"), min_by("key", "band").alias("key"))
        .select(
            "band",
            "key",
            "n_nodes",
            ceil(
                greatest(
                    col("n_nodes") / block_nodes, col("n_shingles") / BLOCK_SHINGLES
                )
            ).alias("n_blocks"),
        )
    )
    bucketed = join_totals(memberships, buckets, ["band", "key"], "n_nodes").drop(
        "n_nodes"
    )
    return bucketed.withColumn("block", pmod(xxhash64("node"), "n_blocks"))


def reassign_blocks_by_component(
    blocks: DataFrame, components: DataFrame, block_nodes: int
) -> DataFrame:
    """Reassign each bucket's blocks so that nodes outside its largest component fill the first `n_outside` blocks.

    Buckets whose nodes are all in one component are dropped, since they cannot merge any more components.
    """
    load = greatest(lit(1 / block_nodes), col("n_shingles") / BLOCK_SHINGLES)
    members = (
        blocks.join(components, "node", "left")
        .select(
            "band",
            "key",
            "node",
            coalesce("component", "node").alias("component"),
            load.alias("load"),
        )
        .checkpoint()
    )
    mixed_buckets = (
        members.groupBy("band", "key", "component")
        .agg(count("*").alias("n_nodes"), F.sum("load").alias("load"))
        .groupBy("band", "key")
        .agg(
            count("*").alias("n_components"),
            F.sum("n_nodes").alias("n_nodes"),
            max_by("component", struct("load", "component")).alias("largest"),
            ceil(F.max("load")).alias("n_inside"),
            ceil(F.sum("load") - F.max("load")).alias("n_outside"),
        )
        .filter(col("n_components") > 1)
    )
    outside_block = pmod(xxhash64("node"), "n_outside")
    inside_block = pmod(xxhash64("node"), "n_inside")
    return join_totals(members, mixed_buckets, ["band", "key"], "n_nodes").select(
        "band",
        "key",
        "node",
        "n_outside",
        (col("n_outside") + col("n_inside")).alias("n_blocks"),
        when(col("component") == col("largest"), col("n_outside") + inside_block)
        .otherwise(outside_block)
        .alias("block"),
    )


def build_tiles(
    blocks: DataFrame, nodes: DataFrame, partner_blocks: Column
) -> DataFrame:
    """Return one row per tile, with its `band` and `members`. The first `n_left` members form the first block.

    `partner_blocks` lists the same-bucket blocks to compare a block with. Blocks that list each other form a tile.
    """
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    member = struct("node", "document", "n_copies", "bands")
    tile_key = [
        "band",
        "key",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    ]
    return (
        blocks.join(nodes.select("node", member.alias("member")), "node")
        .groupBy(blocks.drop("node", "n_shingles").columns)
        .agg(collect_list("member").alias("members"))
        .withColumn("partner", explode(partner_blocks))
        .select(*tile_key, "members")
        .repartition(n_partitions, "band", "key", "low", "high")
        .groupBy("band", "key", "low", "high")
        .agg(collect_list("members").alias("blocks"))
        .filter((size("blocks") == 2) | (col("low") == col("high")))
        .select(
            "band",
            size(col("blocks")[0]).alias("n_left"),
            flatten("blocks").alias("members"),
        )
    )


def prune_candidates(
    tiles: DataFrame, n_values: int, threshold: float, tolerance: float
) -> DataFrame:
    """Return each member in a candidate pair, with its index (`seat`) in its `tile` and a bitmap of partner indices."""
    steps = range(HASHES_PER_STEP, n_values + HASHES_PER_STEP, HASHES_PER_STEP)
    min_matches = [
        min_required_matches(min(n_compared, n_values), threshold, tolerance)
        for n_compared in steps
    ]

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            signatures = (
                members.field("bands")
                .flatten()
                .to_numpy()
                .view(np.uint16)
                .reshape(-1, n_values)
            )
            ranges = pairwise(
                accumulate(batch["members"].value_lengths().to_pylist(), initial=0)
            )
            member_indices, bitmaps = [], []
            for band, n_left, (start, end) in zip(
                batch["band"].to_pylist(), batch["n_left"].to_pylist(), ranges
            ):
                left, right = find_candidate_pairs(
                    signatures[start:end], n_left, band, min_matches
                )
                if len(left):
                    pairs = np.zeros((end - start, end - start), bool)
                    pairs[left, right] = pairs[right, left] = True
                    paired_rows = np.flatnonzero(pairs.any(axis=1))
                    member_indices.append(start + paired_rows)
                    bitmaps += map(
                        bytes, np.packbits(pairs[paired_rows][:, paired_rows], axis=1)
                    )
            if member_indices:
                names = ["node", "document", "n_copies"]
                fields = [
                    *(
                        members.field(name).take(np.concatenate(member_indices))
                        for name in names
                    ),
                    pa.array(bitmaps),
                ]
                candidates = pa.StructArray.from_arrays(fields, [*names, "partners"])
                yield pa.record_batch(
                    {
                        "members": pa.ListArray.from_arrays(
                            np.cumsum([0, *map(len, member_indices)]), candidates
                        )
                    }
                )

    return (
        tiles.mapInArrow(prune_batches, f"members array<{TILE_MEMBER_TYPE}>")
        .withColumn("tile", monotonically_increasing_id())
        .select("tile", posexplode("members").alias("seat", "member"))
        .select("tile", "seat", "member.*")
    )


def verify_candidates(
    candidates: DataFrame, documents: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Verify pairs exactly, returning each linked `node`'s component `root` and linked document count per tile."""
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # Fetch texts for candidates only. Range partitioning, unlike hash partitioning, spreads tiles evenly over tasks.
    # Sampling the range bounds takes an extra pass, so checkpoint first to avoid recomputing the join.
    candidate_keys = candidates.select("document").distinct().checkpoint()
    texts = join_wide_rows(
        documents, candidate_keys, ["document"], "left_semi", candidate_keys.count()
    ).dropDuplicates(["document"])
    tiles_with_text = (
        candidates.join(texts, "document")
        .checkpoint()
        .repartitionByRange(n_partitions, "tile")
        .groupBy("tile")
        .agg(
            sort_array(
                collect_list(struct("seat", "node", "n_copies", "partners", "text"))
            ).alias("members")
        )
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [np.empty((3, 0), np.int64)]
            for members in batch["members"]:
                ids, n_copies = (
                    members.values.field(name).to_numpy()
                    for name in ("node", "n_copies")
                )
                bitmaps, _ = flatten_bytes(members.values.field("partners"))
                pairs = np.unpackbits(
                    bitmaps.reshape(len(ids), -1), axis=1, count=len(ids)
                ).view(bool)
                links = pairs & (
                    exact_jaccard(members.values.field("text"), shingle_words)
                    >= threshold
                )
                results.append(
                    np.array([ids, find_tile_components(links, ids), links @ n_copies])[
                        :, links.any(axis=1)
                    ]
                )
            yield pa.record_batch(
                list(np.ascontiguousarray(np.hstack(results))),
                ["node", "root", "n_near"],
            )

    return tiles_with_text.mapInArrow(
        verify_batches, "node bigint, root bigint, n_near bigint"
    )


def jaccard_join(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tolerance: float = FALSE_NEGATIVE_TOLERANCE,
    block_nodes: int = BLOCK_NODES,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per document, with its class and its number of links with a similarity of at least `threshold`.

    A class is a connected component of linked documents. `class_id` is its lowest `doc_id`, `representative` is the key
    of that document, and `document` is the row's own key. `n_links` counts the other documents linked to this one,
    including exact duplicates, and `n_copies` counts the documents with identical words, including this one.

    If `count_links` is false, `n_links` is null and the classes are unchanged. The cost of a group of near duplicates
    then scales with its size rather than its number of links.

    - Case and punctuation are ignored. A text of fewer than `shingle_words` words is a single shingle.
    - A text without words is linked only to byte-identical texts. Null text is treated as empty.
    - Duplicate rows count as copies of each other, and each gets its own output row. Null ids sort last.
    - Other columns are ignored, and empty input gives an empty result.
    """
    miss_probabilities = (
        (n, (1 - threshold**HASHES_PER_BAND) ** n) for n in range(1, MAX_BANDS + 1)
    )
    n_bands = next(
        (n for n, probability in miss_probabilities if probability <= tolerance), None
    )
    if not 0 < threshold <= 1 or not n_bands:
        raise ValueError(
            f"This threshold and tolerance cannot be met with {MAX_BANDS} bands."
        )
    spark = documents.sparkSession
    scratch_path = make_scratch_path(spark, "jaccard")
    documents = documents.select(document_key().alias("document"), "text")

    signatures = compute_document_signatures(documents, shingle_words, n_bands)
    signatures.write.parquet(f"{scratch_path}/signed")
    signatures = spark.read.schema(signatures.schema).parquet(f"{scratch_path}/signed")

    # Materialize the generated node and tile ids so that task retries cannot change them.
    nodes = (
        signatures.groupBy("content")
        .agg(
            F.min("document").alias("document"),
            count("*").alias("n_copies"),
            first("n_shingles").alias("n_shingles"),
            first("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    nodes.write.parquet(f"{scratch_path}/nodes")
    nodes = spark.read.schema(nodes.schema).parquet(f"{scratch_path}/nodes")

    def find_links(tiles: DataFrame, name: str) -> DataFrame:
        candidates = prune_candidates(
            tiles, n_bands * HASHES_PER_BAND, threshold, tolerance
        )
        candidates.write.parquet(f"{scratch_path}/{name}")
        candidates = spark.read.schema(candidates.schema).parquet(
            f"{scratch_path}/{name}"
        )
        return verify_candidates(
            candidates, documents, shingle_words, threshold
        ).checkpoint()

    def find_components(linked_nodes: DataFrame) -> DataFrame:
        forest = linked_nodes.filter(col("node") != col("root")).withColumnsRenamed(
            {"node": "src", "root": "dst"}
        )
        return connected_components(
            forest.select("src", "dst").distinct()
        ).withColumnRenamed("id", "node")

    blocks = assign_blocks(nodes, block_nodes)
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    neighbours = array_distinct(
        array(
            *(pmod(col("block") + offset, "n_blocks") for offset in NEIGHBOUR_OFFSETS)
        )
    )
    linked_nodes = find_links(
        build_tiles(blocks, nodes, all_blocks if count_links else neighbours), "seats"
    )
    components = find_components(linked_nodes)

    if not count_links:
        # An unchecked pair only matters if it merges two components, so one of its nodes is outside the largest one.
        unresolved_blocks = reassign_blocks_by_component(
            blocks.filter(col("n_blocks") > len(NEIGHBOUR_OFFSETS)),
            components,
            block_nodes,
        )
        if not unresolved_blocks.isEmpty():
            outside_blocks = sequence(lit(0), col("n_outside") - 1)
            partner_blocks = when(
                col("block") < col("n_outside"), all_blocks
            ).otherwise(outside_blocks)
            linked_nodes = linked_nodes.unionByName(
                find_links(
                    build_tiles(unresolved_blocks, nodes, partner_blocks),
                    "outsider-seats",
                )
            )
            components = find_components(linked_nodes)

    class_members = (
        linked_nodes.groupBy("node")
        .agg(F.sum("n_near").alias("n_near"))
        .join(components, "node")
        .join(nodes.select("node", "content", "document", "n_copies"), "node", "right")
        .filter(col("n_near").isNotNull() | (col("n_copies") > 1))
        .withColumn("component", coalesce("component", "node"))
        .checkpoint()
    )
    classes = class_members.groupBy("component").agg(
        count("*").alias("n_nodes"),
        F.min("document").alias("first"),
        F.sum("n_copies").alias("class_size"),
    )
    duplicates = join_totals(class_members, classes, ["component"], "n_nodes")
    duplicates = duplicates.select(
        "content", "n_copies", "n_near", "first", "class_size"
    )
    representative = coalesce("first", "document")
    n_links = (
        col("n_near") + col("n_copies") - 1 if count_links else lit(None).cast("bigint")
    )
    return (
        join_totals(
            signatures.select("document", "content"),
            duplicates,
            ["content"],
            "n_copies",
            keep_unmatched=True,
        )
        .fillna({"n_near": 0, "n_copies": 1, "class_size": 1})
        .select(
            nullif("document.id", lit(NULL_ID_SENTINEL)).alias("doc_id"),
            nullif(representative["id"], lit(NULL_ID_SENTINEL)).alias("class_id"),
            n_links.alias("n_links"),
            "n_copies",
            "class_size",
            "document",
            representative.alias("representative"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep only the row with the lowest `doc_id` in each `jaccard_join` class, deduplicating it if it is repeated."""
    duplicate_keys = (
        jaccard_join(documents, threshold, shingle_words, count_links=False)
        .filter(col("class_size") > 1)
        .groupBy("document", (col("document") == col("representative")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
        .checkpoint()
    )
    n_keys = duplicate_keys.count()
    keyed = documents.select(document_key().alias("document"), struct("*").alias("row"))
    unique_rows = join_wide_rows(
        keyed, duplicate_keys, ["document"], "left_anti", n_keys
    )
    representative_groups = join_wide_rows(
        keyed, duplicate_keys.filter(col("stays")), ["document"], "left_semi", n_keys
    ).groupBy("document")
    return unique_rows.unionByName(
        representative_groups.agg(min_by("row", to_json("row")).alias("row"))
    ).select("row.*")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents it is linked to."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return jaccard_join(documents).select(
        "doc_id", "class_id", "n_links", "n_copies", "class_size"
    )
