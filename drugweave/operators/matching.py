"""Exact and fuzzy (edit distance 1) matching of drug names in titles, without a cross join."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    octet_length,
    overlay,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from drugweave.sources.folders import ensure_checkpoint_dir

# The name list is broadcast to every task only if it is within all of these limits.
MAX_NAMES = 250_000
MAX_NAME_BYTES = 512
MAX_LIST_BYTES = 8 << 20

# Larger lists are joined on one n-gram per name, its anchor, using the largest of these widths that fits the name.
ANCHOR_WIDTHS = (1, 2, 3, 4, 6, 8, 12)

# The anchor Bloom filter has about one 64-bit word per two anchors, up to 2^22 words (32 MB).
MAX_BLOOM_BITS = 22

# N-gram frequencies are estimated from sampled titles in 2^22 hash buckets. This affects performance, never results.
NGRAM_BUCKET_BITS = 22
SAMPLED_TITLES = 20_000
SAMPLED_TITLE_BYTES = 256

# N-grams are hashed in slices of about this many bytes. A longer title is never split across slices.
NGRAM_SLICE_BYTES = 1 << 16


def tag_drugs(
    documents: DataFrame,
    drugs: DataFrame,
    keys: Sequence[str] = ("source", "row_no"),
    max_names: int = MAX_NAMES,
) -> DataFrame:
    """Add a `drugs` column: a sorted, possibly empty array of every `name` in `drugs` found in the row's `title`.

    Names match as literal substrings, so `methanol` mentions `ethanol`. Null and empty names match nothing. `keys` must
    uniquely identify a row and be non-null.

    If the name list is within the size limits, each task builds an Aho-Corasick automaton from it and scans each title
    once, regardless of the number of names and without a shuffle. Larger lists stay distributed and are matched with
    equi-joins, as are oversized names in an otherwise small list.
    """
    drugs = drugs.select("name").filter(col("name") != "")
    short_name = when(octet_length("name") <= MAX_NAME_BYTES, col("name"))
    names = [
        name for (name,) in drugs.select(short_name).limit(max_names + 1).collect()
    ]
    if (
        len(names) > max_names
        or sum(len(name.encode()) for name in names if name) > MAX_LIST_BYTES
    ):
        return _tag_by_joins(documents, drugs, list(keys))
    if None in names:
        short_tagged = tag_drugs(
            documents, drugs.filter(short_name.isNotNull()), keys
        ).withColumnRenamed("drugs", "short")
        all_tagged = _tag_by_joins(
            short_tagged, drugs.filter(short_name.isNull()), list(keys), MAX_NAME_BYTES
        )
        return all_tagged.withColumn(
            "drugs", sort_array(concat("short", "drugs"))
        ).drop("short")
    if not names:
        return documents.withColumn("drugs", array().cast("array<string>"))

    @arrow_udf("array<string>")
    def match_names(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for name in names:
            automaton.add_word(name, name)
        automaton.make_automaton()
        for batch in batches:
            titles = batch.fill_null("").to_numpy(zero_copy_only=False)
            matches = [
                sorted({name for _, name in automaton.iter(title)}) for title in titles
            ]
            yield pa.array(matches, pa.list_(pa.string()))

    # The UDF is deterministic; the flag only stops the optimizer from duplicating it in downstream filters.
    return documents.withColumn("drugs", match_names.asNondeterministic()("title"))


def _tag_by_joins(
    documents: DataFrame, drugs: DataFrame, keys: list[str], longer_than: int = 0
) -> DataFrame:
    """Tag documents using two low-fanout joins, so a title is never paired with every name that shares an anchor.

    The first join finds candidate match positions. The second looks up the substrings at exactly those positions.
    Both operate on UTF-8 bytes, which allow constant-time slicing. All names must be longer than `longer_than` bytes.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.checkpoint()
    titles = documents.select(*keys, col("title").cast("binary").alias("bytes"))
    titles = titles.filter(length("bytes") > longer_than)
    names = (
        drugs.select(col("name").cast("binary").alias("piece")).distinct().checkpoint()
    )

    candidates = (
        find_candidate_positions(titles, names)
        .groupBy(keys)
        .agg(collect_set(struct("start", "size")).alias("places"))
    )
    matches = (
        titles.join(candidates, keys)
        .select(*keys, "bytes", inline("places"))
        .select(*keys, substring("bytes", col("start") + 1, col("size")).alias("piece"))
        .join(names, "piece", "left_semi")
        .groupBy(keys)
        .agg(sort_array(collect_set(col("piece").cast("string"))).alias("drugs"))
    )
    return documents.join(matches, keys, "left").select(
        *documents.columns, coalesce("drugs", array()).alias("drugs")
    )


def find_candidate_positions(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Return each zero-based `start` and `size` at which a title's `bytes` may contain a `piece` from `names`.

    A name's anchor is its least frequent n-gram in the titles, so a name such as `chronic pain factor 7` does not
    produce a candidate at every occurrence of its common words. Each task hashes the title n-grams and probes a Bloom
    filter of all anchors, emitting rows only for the few that pass. Both inputs are scanned multiple times.
    """
    anchor_width = greatest(
        *(when(length("piece") >= width, width) for width in ANCHOR_WIDTHS)
    )
    n_names_by_width = dict(names.groupBy(anchor_width).count().collect())
    widths = sorted(n_names_by_width) or [1]
    frequencies = _count_ngram_frequencies(titles, widths)

    @arrow_udf("struct<anchor: bigint, offset: int>")
    def find_rarest_ngram(name_bytes: pa.Array) -> pa.Array:
        anchors = np.zeros(len(name_bytes), np.int64)
        offsets = np.zeros(len(name_bytes), np.int32)
        anchor_widths = np.take(
            widths,
            np.searchsorted(widths, pc.binary_length(name_bytes), side="right") - 1,
        )
        for target_width in widths:
            indices = np.flatnonzero(anchor_widths == target_width)
            for bounds, width, hashes in _hash_ngrams(
                name_bytes.take(indices), [target_width]
            ):
                rows, starts, hashes = _locate_ngrams(
                    bounds, width, hashes, np.arange(len(hashes))
                )
                # Packed sort key: frequency, then hash bits to break ties, then the n-gram index in the low 32 bits.
                sort_key = frequencies[_top_bits(hashes, NGRAM_BUCKET_BITS)].astype(
                    np.int64
                ) << 15 | _top_bits(hashes, 15)
                group_starts = np.flatnonzero(np.diff(rows, prepend=-1))
                rarest = np.minimum.reduceat(
                    sort_key << 32 | np.arange(len(rows)), group_starts
                ) % (1 << 32)
                anchors[indices[rows[rarest]]], offsets[indices[rows[rarest]]] = (
                    hashes[rarest],
                    starts[rarest],
                )
        return pa.StructArray.from_arrays([anchors, offsets], ["anchor", "offset"])

    anchors = names.select(
        find_rarest_ngram("piece").alias("gram"), length("piece").alias("size")
    )
    anchors = anchors.select("gram.*", "size").distinct().checkpoint()
    index_bits = min(
        max(sum(n_names_by_width.values()) // 2, 1).bit_length(), MAX_BLOOM_BITS
    )
    bloom_filter = _build_bloom_filter(anchors, index_bits)

    @arrow_udf("array<struct<place: int, anchor: bigint>>")
    def find_candidate_ngrams(texts: pa.Array) -> pa.Array:
        candidates = [np.zeros((3, 0), np.int64)]
        for bounds, width, hashes in _hash_ngrams(texts, widths):
            bitmasks = _bloom_bits(hashes)
            might_match = (
                bloom_filter[_top_bits(hashes, index_bits)] & bitmasks == bitmasks
            )
            candidates.append(
                _locate_ngrams(bounds, width, hashes, np.flatnonzero(might_match))
            )
        rows, starts, hashes = map(np.concatenate, zip(*candidates))
        order = np.argsort(rows, kind="stable")
        ngrams = pa.StructArray.from_arrays(
            [starts[order].astype(np.int32), hashes[order]], ["place", "anchor"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows[order], np.arange(len(texts) + 1)), ngrams
        )

    keys = titles.drop("bytes").columns
    start = col("place") - col("offset")
    return (
        # The UDF is deterministic; the flag only stops the optimizer from duplicating it in downstream filters.
        titles.select(
            *keys, find_candidate_ngrams.asNondeterministic()("bytes").alias("grams")
        )
        .select(*keys, inline("grams"))
        .join(anchors, "anchor")
        .filter(start >= 0)
        .select(*keys, start.alias("start"), "size")
    )


def _hash_ngrams(
    texts: pa.Array, widths: list[int]
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield `(bounds, width, hashes)` for each slice of whole texts and each of the ascending `widths`.

    `hashes` holds the n-gram hash at every byte offset. Text i spans `bounds[i]:bounds[i + 1]` of the slice. An n-gram
    may cross into the next text.
    """
    texts = texts.fill_null(b"")
    bounds = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64))
    slice_starts = np.flatnonzero(np.diff(bounds[:-1] // NGRAM_SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*slice_starts, len(texts)]):
        data = (
            np.frombuffer(b"".join(texts[start:end].to_pylist()), np.uint8).astype(
                np.int64
            )
            + 1
        )
        rolling_hash = np.zeros_like(data)
        slice_bounds = bounds - bounds[start]
        for width in range(1, min(widths[-1], len(data)) + 1):
            rolling_hash = (
                rolling_hash[: len(data) - width + 1] + data[width - 1 :]
            ) * 0x5851F42D4C957F2D
            if width in widths:
                yield slice_bounds, width, (
                    rolling_hash ^ rolling_hash >> 32
                ) * 0x2545F4914F6CDD1D


def _locate_ngrams(
    bounds: np.ndarray, width: int, hashes: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index, offset within the row and hash of each n-gram at `places` that lies within one text."""
    rows = np.searchsorted(bounds, places, side="right") - 1
    in_bounds = places + width <= bounds[rows + 1]
    return (
        rows[in_bounds],
        (places - bounds[rows])[in_bounds],
        hashes[places[in_bounds]],
    )


def _count_ngram_frequencies(titles: DataFrame, widths: list[int]) -> np.ndarray:
    fraction = min(SAMPLED_TITLES / max(titles.count(), 1), 1.0)
    sample = (
        titles.sample(fraction, seed=0)
        .select(substring("bytes", 1, SAMPLED_TITLE_BYTES))
        .limit(SAMPLED_TITLES)
    )
    counts = np.zeros(1 << NGRAM_BUCKET_BITS, np.int64)
    for _, _, hashes in _hash_ngrams(sample.toArrow()[0].combine_chunks(), widths):
        np.add.at(counts, _top_bits(hashes, NGRAM_BUCKET_BITS), 1)
    return counts.clip(max=np.iinfo(np.uint16).max).astype(np.uint16)


def _top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return hashes >> (64 - n_bits) & (1 << n_bits) - 1


def _bloom_bits(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's three-bit Bloom filter mask, derived from its lower bits. The top bits select the word."""
    return (
        1 << (hashes >> 24 & 63) | 1 << (hashes >> 30 & 63) | 1 << (hashes >> 36 & 63)
    )


def _build_bloom_filter(anchors: DataFrame, index_bits: int) -> np.ndarray:
    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in (batch["anchor"].to_numpy() for batch in batches):
            yield pa.record_batch(
                {"word": _top_bits(hashes, index_bits), "bits": _bloom_bits(hashes)}
            )

    words = (
        anchors.mapInArrow(compute_bitmasks, "word bigint, bits bigint")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << index_bits, np.int64)
    bloom_filter[words[0].to_numpy()] = words[1].to_numpy()
    return bloom_filter


def find_one_edit_pairs(words: DataFrame, names: DataFrame) -> DataFrame:
    """Return the distinct (`word`, `name`) pairs with a Levenshtein distance of exactly 1.

    Two such strings become equal after deleting at most one character from each, so an equi-join on their deletion
    variants finds them. Words whose length is not within 1 of any name's are filtered out before generating variants.
    """

    def deletion_variants(col_name: str) -> Column:
        """Return every single-character deletion of the string, plus the string itself (deleting past the end)."""
        positions = sequence(lit(1), length(col_name) + 1)
        return array_distinct(
            transform(positions, lambda pos: overlay(col_name, lit(""), pos, 1))
        )

    lengths = names.select(
        explode(sequence(length("name") - 1, length("name") + 1)).alias("length")
    ).distinct()
    return (
        # A null-safe join gets its own shuffles, so Spark can split the skewed partitions of common word lengths.
        words.join(lengths, length("word").eqNullSafe(col("length")), "left_semi")
        .select("word", explode(deletion_variants("word")).alias("variant"))
        .join(
            names.select("name", explode(deletion_variants("name")).alias("variant")),
            "variant",
        )
        .filter(levenshtein("word", "name") == 1)
        .select("word", "name")
        .distinct()
    )
