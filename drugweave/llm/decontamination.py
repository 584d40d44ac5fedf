"""Detect and remove benchmark passages from training documents, so that memorisation does not inflate test scores.

The normalised words of the benchmark items are compiled into a generalised suffix automaton. Streaming a document
through it gives, at every word, the longest passage that ends there and also occurs in some item. If the benchmark fits
in one automaton, the corpus is read once and never shuffled.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from drugweave.llm.texts import flatten_bytes, split_words, slice_texts
from drugweave.sources.folders import make_scratch_path

MIN_WORDS = 10

# Maximum size of the item text in one automaton. The automaton uses about 50 times as much memory per Python worker.
MAX_SHARD_BYTES = 4 << 20
SHARD_CELLS = 1 << 16

OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "spans": pa.list_(
            pa.struct({"first_word": pa.int64(), "end_word": pa.int64()})
        ),
        "item_ids": pa.list_(pa.string()),
        "cut_text": pa.string(),
    }
)


class Automaton(NamedTuple):
    """A suffix automaton over word ids. Each state represents the passages with the same end positions in the items."""

    word_ids: dict[bytes, int]
    # Transition table: for each word id, a mapping from source state to target state.
    moves: list[dict[int, int]]
    # For each state, its suffix link and the length of its longest passage.
    links: Sequence[int]
    lengths: Sequence[int]
    # Item ids keyed by the state and length of each window, a passage of the minimum length that counts as a hit.
    windows: dict[int, dict[int, list[str | None]]]
    # For each state, the nearest state along its suffix links that has windows, or 0 if there is none.
    window_links: Sequence[int]


def build_automaton(items: pa.Table, min_words: int, item_coverage: float) -> Automaton:
    """Build the automaton with the online algorithm of Blumer et al., adding each item word by word from the root."""
    words = split_words(items["text"].combine_chunks())
    encoded_words = words.spelling.dictionary_encode()
    token_ids = encoded_words.indices.to_numpy().tolist()
    sequences = [token_ids[start:end] for start, end in pairwise(words.bounds.tolist())]
    edges = [{}]
    links = array("i", [-1])
    lengths = array("i", [0])

    def get_or_clone_state(state: int, word: int) -> int:
        """Return the state whose longest passage is that of `state` plus `word`, cloning a longer state if needed."""
        target = edges[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(edges)
        edges.append(dict(edges[target]))
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = clone
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = links[state]
        return clone

    for sequence in sequences:
        last = 0
        for word in sequence:
            if word in edges[last]:
                last = get_or_clone_state(last, word)
                continue
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_state(state, word)

    windows = defaultdict(dict)
    for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
        width, state = min(min_words, ceil(item_coverage * len(sequence))), 0
        for n_read, word in enumerate(sequence, start=1):
            state = edges[state][word]
            while lengths[links[state]] >= width:
                state = links[state]
            if n_read >= width and windows[state].setdefault(width, [])[-1:] != [
                item_id
            ]:
                windows[state][width].append(item_id)

    window_links = array("i", bytes(4 * len(edges)))
    for state in sorted(range(1, len(edges)), key=lengths.__getitem__):
        window_links[state] = (
            links[state] if links[state] in windows else window_links[links[state]]
        )
    transitions = [{} for _ in range(len(encoded_words.dictionary) + 1)]
    for state, out_edges in enumerate(edges):
        for word, target in out_edges.items():
            transitions[word][state] = target
    word_ids = {
        word: id_ for id_, word in enumerate(encoded_words.dictionary.to_pylist())
    }
    return Automaton(word_ids, transitions, links, lengths, dict(windows), window_links)


def match_words(
    automaton: Automaton, words: list[int], min_width: int
) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Return a document's longest match length, the word ranges of its matched windows, and their item ids.

    `min_width` is the length of the shortest window. Out-of-vocabulary words have id -1, which has no transitions.
    """
    _, transitions, links, lengths, windows, window_links = automaton
    state = match_length = longest_match = 0
    ranges, matched_windows = [], set()
    for end, word in enumerate(words, start=1):
        targets = transitions[word]
        if not targets:
            state = match_length = 0
            continue
        while state not in targets:
            state = links[state]
            match_length = lengths[state]
        state = targets[state]
        match_length += 1
        if match_length > longest_match:
            longest_match = match_length
        if match_length >= min_width:
            suffix = state
            while suffix:
                for width in windows.get(suffix, ()):
                    if width <= match_length:
                        ranges.append((end - width, end))
                        matched_windows.add((suffix, width))
                suffix = window_links[suffix]
    return (
        longest_match,
        ranges,
        {item for suffix, width in matched_windows for item in windows[suffix][width]}
        - {None},
    )


def compute_overlaps(
    automaton: Automaton, min_width: int, texts: pa.Array, prior_overlaps: pa.Array
) -> Iterator[dict]:
    """Yield each text's overlap with the automaton's items, merged with the `prior_overlaps` from earlier shards."""
    data, text_offsets = flatten_bytes(texts)
    words = split_words(texts)
    encoded_words = words.spelling.dictionary_encode()
    vocab_ids = [
        automaton.word_ids.get(word, -1)
        for word in encoded_words.dictionary.to_numpy(zero_copy_only=False)
    ]
    token_ids = np.array(vocab_ids, np.int32)[encoded_words.indices.to_numpy()]

    for row, ((first, end), prior) in enumerate(
        zip(pairwise(words.bounds.tolist()), prior_overlaps.to_pylist())
    ):
        longest_match, ranges, item_ids = match_words(
            automaton, token_ids[first:end].tolist(), min_width
        )
        if prior:
            longest_match = max(longest_match, prior["longest_match"])
            ranges += [
                (span["first_word"], span["end_word"]) for span in prior["spans"]
            ]
            item_ids.update(prior["item_ids"])

        spans = []
        for start, stop in sorted(ranges):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(spans[-1][1], stop))
            else:
                spans.append((start, stop))
        cut_text = None
        if spans:
            keep_from = [
                text_offsets[row],
                *(words.ends[first + stop - 1] for _, stop in spans),
            ]
            keep_to = [
                *(words.starts[first + start] for start, _ in spans),
                text_offsets[row + 1],
            ]
            cut_text = b"".join(
                data[start:stop] for start, stop in zip(keep_from, keep_to)
            ).decode(errors="replace")
        yield {
            "n_words": end - first,
            "n_hit": sum(stop - start for start, stop in spans),
            "longest_match": longest_match,
            "spans": spans,
            "item_ids": sorted(item_ids),
            "cut_text": cut_text,
        }


def build_overlap_column(broadcast_automaton: Broadcast) -> Column:
    """Return a column that merges the broadcast automaton's matches in `text` into the existing `overlap` column."""

    @arrow_udf(from_arrow_type(OVERLAP_TYPE))
    def update_overlap(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = Automaton(*broadcast_automaton.value)
        min_width = min(map(min, automaton.windows.values()), default=1)
        for texts, prior in batches:
            for part in slice_texts(texts):
                yield pa.array(
                    list(
                        compute_overlaps(automaton, min_width, texts[part], prior[part])
                    ),
                    OVERLAP_TYPE,
                )

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when the result is filtered downstream.
    return update_overlap.asNondeterministic()("text", "overlap")


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    item_coverage: float = 1.0,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Add an `overlap` struct describing the passages each full text shares with `benchmark` (`item_id`, `text`).

    A shared passage is a hit if it has at least `min_words` words or covers the fraction `item_coverage` of an item,
    so by default a shorter item must match in full. `spans` are the maximal runs of hit words, zero-based and
    end-exclusive. `item_ids` are the ids of the hit items, sorted as strings. `cut_text` is the text with the spans
    removed, or null if there are none. `longest_match` is the length of the longest shared passage, hit or not.

    - Null and empty texts have no words. Items without words match nothing, and neither does an empty benchmark.
    - Items with the same id are reported once. Items with a null id produce hits but are omitted from `item_ids`.
    - Documents are processed independently and are not deduplicated.

    The benchmark size is computed first. If it exceeds `max_shard_bytes`, the benchmark is sharded into several
    automata of about that size, which does not change the result. Each additional shard costs one pass over the
    documents that writes only its matches, and the matches from all passes are joined back to the texts once.
    """
    if min_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and item_coverage above 0 and at most 1."
        )
    spark = documents.sparkSession
    items = benchmark.where(col("text").isNotNull()).select(
        col("item_id").cast("string"),
        "text",
        pmod(xxhash64("item_id", "text"), lit(SHARD_CELLS)).alias("cell"),
    )
    items = items.distinct()
    bucket_sizes = (
        items.groupBy("cell")
        .agg(F.sum(octet_length(concat_ws(" ", "item_id", "text"))))
        .collect()
    )
    shard_starts, shard_bytes = [0], 0
    for bucket, size in sorted(bucket_sizes):
        if shard_bytes and shard_bytes + size > max_shard_bytes:
            shard_starts.append(bucket)
            shard_bytes = 0
        shard_bytes += size

    def broadcast_shard(start: int, end: int) -> Broadcast:
        shard = items.where(col("cell").between(start, end - 1)).toArrow()
        return spark.sparkContext.broadcast(
            tuple(build_automaton(shard, min_words, item_coverage))
        )

    *earlier_shards, last_shard = pairwise([*shard_starts, SHARD_CELLS])
    overlap_df = documents.withColumn(
        "overlap", lit(None).cast(from_arrow_type(OVERLAP_TYPE))
    )
    if earlier_shards:
        overlap_df = with_partial_overlaps(
            overlap_df, starmap(broadcast_shard, earlier_shards)
        )
    return overlap_df.withColumn(
        "overlap", build_overlap_column(broadcast_shard(*last_shard))
    )


def with_partial_overlaps(
    documents: DataFrame, automata: Iterator[Broadcast]
) -> DataFrame:
    """Populate `overlap` with the matches from all `automata`, to be merged by the final shard's pass.

    Each task holds only one automaton in memory at a time.
    """
    spark = documents.sparkSession
    scratch_path = make_scratch_path(documents.sparkSession, "overlaps")
    digest = struct(xxhash64("text"), xxhash64(lit(1), "text")).alias("digest")
    for automaton in automata:
        matches_df = documents.select(
            digest, build_overlap_column(automaton).alias("overlap")
        ).select("digest", "overlap.*")
        matches_df = matches_df.where(col("longest_match") > 0).select(
            "digest", "longest_match", "spans", "item_ids"
        )
        matches_df.write.mode("append").parquet(scratch_path)
        automaton.destroy()

    merged_df = (
        spark.read.schema(matches_df.schema)
        .parquet(scratch_path)
        .groupBy("digest")
        .agg(
            F.max("longest_match").alias("longest_match"),
            *(flatten(collect_set(name)).alias(name) for name in ("spans", "item_ids")),
        )
        # Checkpoint so that adaptive query execution can split join partitions skewed by heavily duplicated texts.
        .checkpoint()
    )
    fields = (
        col(name) if name in merged_df.columns else lit(None).alias(name)
        for name in OVERLAP_TYPE.names
    )
    overlap = when(
        col("longest_match").isNotNull(),
        struct(*fields).cast(from_arrow_type(OVERLAP_TYPE)),
    )
    joined_df = documents.select(digest, struct("*").alias("row")).join(
        merged_df, "digest", "left"
    )
    return joined_df.select(
        col("row").withField("overlap", overlap).alias("row")
    ).select("row.*")


def remove_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    item_coverage: float = 1.0,
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Remove the hits found by `find_benchmark_overlap` from `text`, and drop documents above `max_hit_ratio`.

    Documents without hits are unchanged, including null and empty ones. Hits are detected on the input text only.
    """
    overlap_df = find_benchmark_overlap(
        documents.select(struct("*").alias("document"), "text"),
        benchmark,
        min_words,
        item_coverage,
    )
    return (
        overlap_df.where(col("overlap.n_hit") <= max_hit_ratio * col("overlap.n_words"))
        .select(
            col("document")
            .withField("text", coalesce("overlap.cut_text", "document.text"))
            .alias("document")
        )
        .select("document.*")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document fall in benchmark passages, with a count and digest of the hit items."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_benchmark_overlap(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "overlap.item_ids"), 256).alias("items_sha256"),
        (col("overlap.n_hit") > 0).alias("contaminated"),
        "overlap.longest_match",
    )
