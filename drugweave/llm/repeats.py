"""Remove long passages that occur more than once in a corpus, using suffix arrays and longest previous factors.

A *window* is the first `min_bytes` bytes of a suffix of a document. A single suffix array would be many times the size
of the corpus, so suffixes are partitioned into buckets such that equal windows always share a bucket:

- The *anchor* of a window is its minimizer: the shorter, fixed-length substring with the lowest hash. It is the
  bucket key.
- Consecutive windows with the same anchor form a *segment*, which is shuffled as one small row without its content.
- Anchors that occur only once cannot be part of a repeat and are dropped. Identical segments are deduplicated,
  keeping the positions of their first and last occurrences.
- The suffixes of the remaining segments are sorted. The nearest suffixes above and below with an earlier position give
  the longest previous factor and its source. If that factor covers a whole window, the window is a later copy, and its
  source is marked as repeated too.

Oversized buckets, such as those at the boundary of a passage shared by many documents, are repartitioned using longer
anchors. The longest anchor is the window itself, so every bucket's size is eventually bounded.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    every,
    floor,
    greatest,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from drugweave.llm.texts import (
    DOCUMENT_KEY_TYPE,
    unflatten_bytes,
    document_key,
    flatten_bytes,
    slice_by_weight,
    small_batches,
    slice_texts,
)
from drugweave.operators.skew import join_wide_rows, join_totals
from drugweave.sources.folders import make_scratch_path

MIN_BYTES = 400

# About 35 words, so that a repeated 50-word passage is detected even when its words are short.
SHORT_PASSAGE_BYTES = 200

# Memory limit for the windows of one bucket when they are materialized for sorting.
MAX_BUCKET_BYTES = 32 << 20

# Chunk sizes for anchor selection (in windows) and for sorting (in bytes of windows).
WINDOWS_PER_STEP = 1 << 15
SORT_BYTES = 1 << 21

BYTE_HASHES = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)

SEGMENT_SCHEMA = f"anchor bigint, digest bigint, document {DOCUMENT_KEY_TYPE}, stretch int, start int, n_windows int, n_runs int"
REPEATED_RUN_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, start int, n_windows int, is_later boolean"
)

# Window labels: unique, first of several occurrences, or a later copy.
ONLY, FIRST, LATER = 0, 1, 2

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def find_anchor_positions(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return the anchor's start offset for each window of `data`, breaking hash ties by leftmost position.

    Both the rolling hash and the sliding minimum are computed by repeatedly doubling the width they cover.
    """
    byte_hashes = BYTE_HASHES.take(data)
    hashes, width = byte_hashes, 1
    for bit in f"{anchor:b}"[1:]:
        hashes = (hashes[:-width] ^ hashes[:-width] >> 15) * np.uint32(
            0x9E3779B1
        ) + hashes[width:]
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint32(0x85EBCA6B) + byte_hashes[width:]
            width += 1

    minima = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while shift := min(width, window - anchor + 1 - width):
        minima = np.minimum(minima[:-shift], minima[shift:])
        width += shift
    return minima.astype(np.uint32)


def merge_periodic_runs(
    anchors: np.ndarray, rows: np.ndarray, starts: np.ndarray, max_windows: int
) -> np.ndarray:
    """Merge adjacent runs with equal anchors, up to about `max_windows` windows, and return each segment's first run.

    In periodic text the anchor position advances every period, at worst every byte, while its value stays the same.
    """
    is_new = np.append(True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]))
    group_offsets = starts - np.maximum.accumulate(np.where(is_new, starts, 0))
    return np.flatnonzero(
        is_new | (np.diff(group_offsets // max_windows, prepend=0) != 0)
    )


def cut_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Split document fragments, each given by its `document`, start offset (`stretch`) and `content`, into segments.

    Two segments are treated as identical if the 64-bit hashes of both their anchor and their content match.
    """
    for batch in batches:
        for chunk in slice_texts(batch["content"]):
            fragments = batch[chunk].filter(
                pc.greater_equal(pc.binary_length(batch["content"][chunk]), window)
            )
            if not fragments.num_rows:
                continue
            data, offsets = flatten_bytes(fragments["content"])
            anchor_positions = np.concatenate(
                [
                    start
                    + find_anchor_positions(
                        data[start : start + WINDOWS_PER_STEP + window - 1],
                        window,
                        anchor,
                    )
                    for start in range(0, len(data) - window + 1, WINDOWS_PER_STEP)
                ]
            )
            # Drop windows that cross a fragment boundary.
            is_run_start = np.append(
                True, anchor_positions[1:] != anchor_positions[:-1]
            )
            is_run_start[offsets[:-1]] = True
            starts = np.flatnonzero(is_run_start)
            rows = np.searchsorted(offsets, starts, side="right") - 1
            n_windows = (
                np.minimum(
                    np.append(starts[1:], len(anchor_positions)),
                    offsets[rows + 1] - window + 1,
                )
                - starts
            )
            starts, rows, n_windows = (
                starts[n_windows > 0],
                rows[n_windows > 0],
                n_windows[n_windows > 0],
            )

            content = data.tobytes()
            anchor_contents = (
                content[position : position + anchor]
                for position in anchor_positions[starts].tolist()
            )
            anchors = np.fromiter(
                map(xxhash.xxh64_intdigest, anchor_contents), np.uint64
            ).view(np.int64)
            first_runs = merge_periodic_runs(anchors, rows, starts, window - anchor + 1)
            starts, rows, n_windows = (
                starts[first_runs],
                rows[first_runs],
                np.add.reduceat(n_windows, first_runs),
            )

            fragment_starts = fragments["stretch"].to_numpy()[rows]
            segment_contents = map(
                content.__getitem__,
                map(slice, starts.tolist(), (starts + n_windows + window - 1).tolist()),
            )
            yield pa.record_batch(
                {
                    "anchor": anchors[first_runs],
                    "digest": np.fromiter(
                        map(xxhash.xxh3_64_intdigest, segment_contents), np.uint64
                    ).view(np.int64),
                    "document": fragments["document"].take(rows),
                    "stretch": fragment_starts,
                    "start": (fragment_starts + starts - offsets[rows]).astype(
                        np.int32
                    ),
                    "n_windows": n_windows.astype(np.int32),
                    "n_runs": np.diff(first_runs, append=len(anchors)).astype(np.int32),
                }
            )


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of the suffixes at `starts`, up to `depth` bytes."""
    windows = sliding_window_view(data, depth)
    order = (
        pc.sort_indices(
            unflatten_bytes(windows[starts], depth * np.arange(len(starts) + 1))
        )
        .to_numpy()
        .astype(np.intp)
    )
    sorted_windows = windows[starts[order]]
    mismatches = sorted_windows[1:] != sorted_windows[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    return order, np.append(
        0,
        np.where(
            mismatches[np.arange(len(mismatches)), first_mismatch],
            first_mismatch,
            depth,
        ),
    )


def find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each rank, return the LCP with the nearest preceding suffix that has a smaller position, and its rank.

    Uses pointer jumping over all ranks at once, tracking the minimum LCP along the way. A search stops and reports an
    LCP of 0 once that minimum falls below `min_length`.
    """
    nearest = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[positions[nearest[active]] > positions[active]]):
        skipped = nearest[active]
        min_lcp[active], nearest[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            nearest[skipped],
        )
        active = active[min_lcp[active] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0), nearest


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, ...]:
    """For each rank of a suffix array, find the longest prefix of its suffix that also starts at an earlier position.

    Returns the lengths and the sources (the ranks of those earlier positions). A source is only valid where the length
    is nonzero.
    """
    lcp_above, source_above = find_previous_smaller(positions, lcp, min_length)
    lcp_below, source_below = find_previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    lcp_below = lcp_below[::-1]
    source_below = len(positions) - 1 - source_below[::-1]
    return np.maximum(lcp_above, lcp_below), np.where(
        lcp_above >= lcp_below, source_above, source_below
    )


def mark_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are repeated among a bucket's `segments`, flagging those that are later copies.

    Each segment holds its `content` once, plus one or two occurrences in the corpus (`places`). Two identical
    occurrences come from duplicate rows, which count as each other's source but not as later copies.
    """
    for batch in batches:
        run_batches = []
        for chunk in slice_by_weight(
            batch["bucket_windows"].to_numpy() * window, SORT_BYTES
        ):
            segments = batch["segments"][chunk].flatten()
            data, offsets = flatten_bytes(segments.field("content"))
            n_windows = np.diff(offsets) - window + 1
            n_occurrences = np.diff(segments.field("places").offsets)
            segment_ids = np.repeat(np.arange(len(segments)), n_windows)
            starts = np.arange(len(segment_ids)) + (window - 1) * segment_ids
            order, lcp = build_suffix_array(data, starts, window)

            # A segment's occurrences have identical suffixes, so they are adjacent in the suffix array.
            occurrences = segments.field("places").flatten()
            repeat_counts = n_occurrences[segment_ids[order]]
            order = order.repeat(repeat_counts)
            lcp = lcp.repeat(repeat_counts)
            is_second = np.append(False, order[1:] == order[:-1])
            lcp[is_second] = window
            occurrence_ids = (np.cumsum(n_occurrences) - n_occurrences)[
                segment_ids[order]
            ] + is_second

            # Assign positions by numbering the windows of all occurrences in corpus order.
            documents = occurrences.field("document")
            doc_offsets = occurrences.field("start").to_numpy()
            sort_keys = np.array(
                [doc_offsets, documents.field("hash"), documents.field("id")], np.int64
            )
            corpus_order = np.lexsort(sort_keys)
            sizes = n_windows.repeat(n_occurrences)[corpus_order]
            first_positions = np.cumsum(sizes) - sizes
            positions = (
                first_positions[np.argsort(corpus_order)][occurrence_ids]
                + (starts - offsets[segment_ids])[order]
            )

            # In a group of equal windows, the first is always the source of the second.
            factor_lengths, sources = longest_previous_factors(positions, lcp, window)
            labels = np.full(len(positions), ONLY, np.int8)
            is_copy = factor_lengths >= window
            labels[positions[sources[is_copy]]] = FIRST
            labels[positions[is_copy]] = LATER
            labels[
                np.append(
                    False, ~np.diff(sort_keys[:, corpus_order]).any(axis=0)
                ).repeat(sizes)
            ] = ONLY

            run_starts = np.union1d(
                first_positions, np.flatnonzero(labels[1:] != labels[:-1]) + 1
            )
            run_lengths = np.diff(run_starts, append=len(labels))[
                labels[run_starts] != ONLY
            ]
            run_starts = run_starts[labels[run_starts] != ONLY]
            run_occurrences = (
                np.searchsorted(first_positions, run_starts, side="right") - 1
            )
            run_batches.append(
                pa.record_batch(
                    {
                        "document": documents.take(corpus_order[run_occurrences]),
                        "start": (
                            doc_offsets[corpus_order[run_occurrences]]
                            + run_starts
                            - first_positions[run_occurrences]
                        ).astype(np.int32),
                        "n_windows": run_lengths.astype(np.int32),
                        "is_later": labels[run_starts] == LATER,
                    }
                )
            )
        if run_batches:
            yield from pa.Table.from_batches(run_batches).combine_chunks().to_batches()


def find_repeated_windows(
    texts: DataFrame, min_bytes: int, max_bucket_bytes: int
) -> DataFrame:
    """Return the runs of repeated windows in `texts` (`document`, `content`), with schema `REPEATED_RUN_SCHEMA`."""
    spark = texts.sparkSession

    def materialize(df: DataFrame) -> DataFrame:
        path = make_scratch_path(spark, "repeats")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def with_content(segment: Column) -> Column:
        offset = segment.start - col("stretch")
        length = segment.n_windows + min_bytes - 1
        return segment.withField("content", substring("content", offset + 1, length))

    run_dfs = []
    fragments = texts.withColumn("stretch", lit(0))
    for anchor_bytes in sorted(
        {max(min_bytes // 4, 1), min_bytes - min_bytes // 8, min_bytes}
    ):
        segments = materialize(
            fragments.mapInArrow(
                partial(cut_segments, window=min_bytes, anchor=anchor_bytes),
                SEGMENT_SCHEMA,
            )
        )
        repeated_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("n_runs").alias("count"))
            .where(col("count") > 1)
        )
        segments = (
            join_totals(segments, repeated_anchors, ["anchor"], "count")
            .drop("count", "n_runs")
            .checkpoint()
        )
        distinct_segments = (
            segments.groupBy("anchor", "digest", "n_windows")
            .agg(
                F.min(struct("document", "start", "stretch")).alias("first"),
                when(count("*") > 1, F.max(struct("document", "start"))).alias("last"),
            )
            .checkpoint()
        )

        # Occurrences between the first and the last are also later copies. Find them by excluding those two with a
        # union and aggregation, since a join would shuffle all copies of a frequent segment to one partition.
        first_and_last = array_compact(
            array(col("first").dropFields("stretch"), "last")
        )
        run_dfs.append(
            segments.select(
                "document", "start", "n_windows", lit(True).alias("is_later")
            )
            .union(
                distinct_segments.select(
                    inline(first_and_last), "n_windows", lit(False)
                )
            )
            .groupBy("document", "start", "n_windows")
            .agg(every("is_later").alias("is_later"))
            .where(col("is_later"))
        )

        size_aggs = count("*").alias("n_variants"), F.sum("n_windows").alias(
            "bucket_windows"
        )
        buckets = distinct_segments.groupBy("anchor").agg(*size_aggs).checkpoint()
        is_oversized = (col("bucket_windows") * min_bytes > max_bucket_bytes) & (
            anchor_bytes < min_bytes
        )
        n_requests, n_oversized = buckets.agg(
            F.sum("n_variants"), count_if(is_oversized)
        ).first()
        if not n_requests:
            break
        request = struct("first.start", "n_windows", "last", "anchor", "bucket_windows")
        content_requests = (
            join_totals(distinct_segments, buckets, ["anchor"], "n_variants")
            .groupBy("first.document", "first.stretch")
            .agg(sort_array(collect_list(request)).alias("requests"))
        )
        loaded_segments = join_wide_rows(
            fragments, content_requests, ["document", "stretch"], "inner", n_requests
        )
        loaded_segments = materialize(
            loaded_segments.select(
                "document", inline(transform("requests", with_content))
            )
        )

        occurrences = array_compact(array(struct("document", "start"), "last"))
        run_dfs.append(
            loaded_segments.where(~is_oversized)
            .groupBy("anchor", "bucket_windows")
            .agg(
                collect_set(struct(occurrences.alias("places"), "content")).alias(
                    "segments"
                )
            )
            .mapInArrow(partial(mark_windows, window=min_bytes), REPEATED_RUN_SCHEMA)
        )
        if not n_oversized:
            break
        fragments = loaded_segments.where(is_oversized).select(
            inline(occurrences).alias("document", "stretch"), "content"
        )
    return reduce(lambda acc, df: acc.unionByName(df), run_dfs)


def find_repeated_spans(
    documents: DataFrame, min_bytes: int, max_bucket_bytes: int
) -> DataFrame:
    """Return a checkpointed DataFrame with the `repeated` and `later` spans of each `document` that has any."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    texts = documents.select(
        document_key().alias("document"), col("text").cast("binary").alias("content")
    )
    repeated_runs = find_repeated_windows(texts, min_bytes, max_bucket_bytes)

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def merge_ranges(ranges: pa.Array) -> pa.Array:
        """Merge each document's overlapping or adjacent byte ranges, which must be sorted by start."""
        flat_ranges = ranges.flatten()
        row_ids = pc.list_parent_indices(ranges).to_numpy()
        starts = flat_ranges.field("start").to_numpy() + (row_ids << 32)
        max_ends = np.maximum.accumulate(
            flat_ranges.field("end").to_numpy() + (row_ids << 32)
        )
        is_span_start = starts > np.append(-1, max_ends)[:-1]
        ends = max_ends[np.append(is_span_start, True)[1:]]
        spans = pa.StructArray.from_arrays(
            [starts[is_span_start] % (1 << 32), ends % (1 << 32)], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_ids[is_span_start], np.arange(len(ranges) + 1)), spans
        )

    # Runs that start less than a window apart overlap. Merging them first keeps the list short for periodic text.
    return (
        repeated_runs.groupBy("document", "is_later", floor(col("start") / min_bytes))
        .agg(
            F.min("start").alias("start"),
            F.max(col("start") + col("n_windows") + min_bytes - 1).alias("end"),
        )
        .groupBy("document")
        .agg(
            sort_array(collect_list(struct("start", "end", "is_later"))).alias("ranges")
        )
        .select(
            "document",
            merge_ranges("ranges").alias("repeated"),
            merge_ranges(F.filter("ranges", lambda span: span.is_later)).alias("later"),
        )
        .checkpoint()
    )


def remove_spans(content: Column, spans: Column, whole_characters: bool) -> Column:
    """Remove `spans` from `content`. With `whole_characters`, characters only partly covered by a span are kept."""

    def remove_from(data: Column) -> Column:
        def find_char_boundary(offset: Column, step: int) -> Column:
            """Return the nearest offset in the direction of `step` that is not a UTF-8 continuation byte."""
            candidates = (offset + step * n_steps for n_steps in range(4))
            boundaries = (
                when(~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
                for pos in candidates
            )
            return coalesce(*boundaries, offset)

        def shrink_to_char_boundaries(span: Column) -> Column:
            start = find_char_boundary(span.start, 1)
            return struct(
                start.alias("start"),
                greatest(start, find_char_boundary(span.end, -1)).alias("end"),
            )

        spans_to_remove = (
            transform(spans, shrink_to_char_boundaries) if whole_characters else spans
        )
        starts = array_prepend(spans_to_remove.end, 0)
        ends = array_append(spans_to_remove.start, F.length(data))
        pieces = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(pieces, "").cast("binary")

    # Bind the content to a lambda variable so that it is evaluated once rather than once per span.
    return transform(array(content), remove_from)[0]


def with_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    whole_characters: bool = True,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Add a `repeats` struct column with each text's repeated spans and the content left after removing them.

    `repeated` holds the maximal UTF-8 byte ranges (zero-based, end-exclusive) covered by a substring of `min_bytes`
    bytes that also starts elsewhere, in the same document or another, including overlaps. `later` considers only
    substrings that also start earlier, ordered by `doc_id` and offset. `kept` holds the bytes outside the later spans
    or, if `keep_first` is false, outside all repeated spans. All spans are computed on the original input.

    - Null text is treated as empty, and a text of fewer than `min_bytes` bytes is never shortened.
    - Null ids sort last, and texts with the same id are ordered by their hash.
    - Rows with the same id and text count as repeats of each other, but none is considered earlier than the others.
    - Empty input gives an empty result.
    """
    with small_batches(documents.sparkSession):
        document_spans = find_repeated_spans(documents, min_bytes, max_bucket_bytes)
    n_spans = (
        document_spans.agg(F.sum(size("repeated") + size("later"))).first()[0] or 0
    )
    keyed = documents.select(document_key().alias("document"), struct("*").alias("row"))

    content = coalesce("row.text", lit("")).cast("binary")
    spans_to_remove = col("later" if keep_first else "repeated")
    deduplicated_content = when(
        size(spans_to_remove) > 0,
        remove_spans(content, spans_to_remove, whole_characters),
    )
    empty_spans = array().cast(from_arrow_type(SPANS_TYPE))
    repeats = struct(
        coalesce("repeated", empty_spans).alias("repeated"),
        coalesce("later", empty_spans).alias("later"),
        coalesce(deduplicated_content, content).alias("kept"),
    )
    return (
        join_wide_rows(keyed, document_spans, ["document"], "left", n_spans)
        .withColumn("repeats", repeats)
        .select(col("row").withField("repeats", col("repeats")).alias("row"))
        .select("row.*")
    )


def remove_later_copies(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Deduplicate passages in `text` by removing the later copies found by `with_repeats`.

    Documents reduced to whitespace are dropped. Documents with nothing to remove, including null ones, are unchanged.
    """
    row_without_text = struct("*").withField("text", lit(""))
    annotated = with_repeats(
        documents.select("doc_id", "text", row_without_text.alias("rest")), min_bytes
    )
    has_later_copies = size("repeats.later") > 0
    remaining_text = col("repeats.kept").cast("string")
    return (
        annotated.where(~has_later_copies | remaining_text.rlike(r"\S"))
        .select(
            col("rest")
            .withField(
                "text", when(has_later_copies, remaining_text).otherwise(col("text"))
            )
            .alias("row")
        )
        .select("row.*")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many bytes of each document are in repeated passages, with a digest of the remaining content.

    `n_removed` counts every occurrence of a repeat of at least `MIN_BYTES`, and `n_later` excludes first occurrences.
    Many passages of 50 to 65 words are shorter than that, so a second pass searches the remaining text with
    `SHORT_PASSAGE_BYTES`. `n_repeated` is the total number of bytes removed by the two passes.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return aggregate(
            spans_col,
            lit(0).cast("bigint"),
            lambda total, span: total + span.end - span.start,
        )

    documents = spark.read.parquet(f"{folder}/documents.parquet")
    first_pass = with_repeats(
        documents.select("doc_id", "text"), keep_first=False, whole_characters=False
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        sum_span_lengths("repeats.repeated").alias("n_removed"),
        size("repeats.repeated").cast("bigint").alias("n_spans"),
        sha2("repeats.kept", 256).alias("kept_sha256"),
        sum_span_lengths("repeats.later").alias("n_later"),
        col("repeats.kept").cast("string").alias("text"),
    )
    n_repeated = (col("n_removed") + sum_span_lengths("repeats.repeated")).alias(
        "n_repeated"
    )
    return with_repeats(first_pass, SHORT_PASSAGE_BYTES).select(
        *first_pass.drop("text").columns, n_repeated
    )
