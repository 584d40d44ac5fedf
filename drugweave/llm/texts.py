"""Shared helpers for the corpus operators: document keys and vectorised byte and word operations on text batches."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Maximum text a task processes at once, unless a single text is larger. Memory usage is a small multiple of this.
SLICE_BYTES = 1 << 21
SLICE_ROWS = 1 << 13

# Larger Arrow batches are no faster, and both the JVM and Python hold them off-heap while shuffles fill the heap.
ARROW_BATCH_BYTES = 4 << 20
ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

DOCUMENT_KEY_TYPE = "struct<id: bigint, hash: bigint>"

# Replaces a null `doc_id` in a document key so that those documents sort last.
NULL_ID_SENTINEL = (1 << 63) - 1

# Words are runs of digits, ASCII letters and non-ASCII bytes. This table lowercases A-Z and maps separators to zero.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the session's Arrow batches to `ARROW_BATCH_BYTES`, restoring the previous value on exit."""
    previous_limit = spark.conf.get(ARROW_BATCH_CONFIG_KEY)
    spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, previous_limit)


def document_key() -> Column:
    """Return a fixed-width key that sorts documents by id and distinguishes those with null or duplicate ids.

    The key depends only on the row, so it is deterministic across task retries and rescans. Rows with the same id and
    text get the same key.
    """
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64("text").alias("hash"),
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total weight of at most `limit`. A row over the limit gets its own slice."""
    prefix_sums = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        max_end = (
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, side="right"))
            - 1
        )
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole rows with at most `limit` bytes of text, regardless of the Arrow batch size."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and `bounds`, where text i spans `bounds[i]:bounds[i + 1]`. Nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the zero-copy inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class WordBatch(NamedTuple):
    """The normalised words of a batch of texts as a flat array. Text i has the words at `bounds[i]:bounds[i + 1]`."""

    spelling: pa.Array
    bounds: np.ndarray
    # Start and end offsets of each word in the bytes returned by `flatten_bytes`.
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Lowercase A-Z and split on non-alphanumeric ASCII characters. Null texts have no words."""
    data, bounds = flatten_bytes(texts)
    normalised = data.tobytes().translate(WORD_TRANSLATION_TABLE)
    in_word = np.frombuffer(normalised, np.uint8) != 0

    # `same_word[i]` is true if bytes i - 1 and i belong to the same word. Words never span text boundaries.
    same_word = np.zeros(len(data) + 1, bool)
    same_word[1:-1] = in_word[:-1] & in_word[1:]
    same_word[bounds] = False
    starts = np.flatnonzero(in_word & ~same_word[:-1])
    ends = np.flatnonzero(in_word & ~same_word[1:]) + 1

    words = unflatten_bytes(
        normalised.translate(None, b"\0"),
        np.concatenate([[0], np.cumsum(ends - starts)]),
    )
    return WordBatch(words, np.searchsorted(starts, bounds), starts, ends)


def hash_word_ngrams(words: WordBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit polynomial hash of each n-gram of k words, and the offsets of each text's hashes.

    A text with at least one but fewer than k words produces a single n-gram containing all of them.
    """
    encoded = words.spelling.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )

    # Pad each text with k - 1 zeros to complete short n-grams and keep them from extending into the next text.
    n_words = np.diff(words.bounds)
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()], np.repeat(words.bounds[1:], k - 1), 0
    )
    rolling_hashes = np.zeros(max(len(padded) - k + 1, 0), np.uint64)
    for shift in range(k):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    ngram_counts = np.maximum(n_words - k + 1, np.minimum(n_words, 1))
    bounds = np.concatenate([[0], np.cumsum(ngram_counts)])
    padded_starts = words.bounds[:-1] + (k - 1) * np.arange(len(n_words))
    return (
        rolling_hashes[
            np.arange(bounds[-1]) + np.repeat(padded_starts - bounds[:-1], ngram_counts)
        ],
        bounds,
    )
