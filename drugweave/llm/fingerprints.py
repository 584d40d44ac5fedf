"""Fingerprint documents with content-defined chunking, to measure how much of one text is contained in another.

A chunk ends where a rolling gear hash of the last few bytes falls below a threshold, so an insertion only affects
nearby chunks. Chunking is normalised as in FastCDC (Xia et al.): the threshold is strict until a chunk reaches its
target size and lenient after that, which reduces the variance in chunk size. Fingerprints are computed and compared
row by row, with no shuffle.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    explode,
    get,
    lead,
    length,
    lit,
    pmod,
    sha2,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from drugweave.llm.texts import document_key, flatten_bytes, slice_texts

TARGET_CHUNK_BYTES = 64

# The gear hash shifts by one bit per byte, so its window size in bytes equals its width in bits.
GEAR_BITS = 16
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> GEAR_BITS for byte in range(256)],
    np.uint16,
)

# Binary layout of a chunk record in a fingerprint: its 64-bit digest followed by its length in bytes.
CHUNK_RECORD_FORMAT = ">QH"


def chunk_texts(texts: pa.Array, target_size: int) -> Iterator[list[bytes]]:
    """Yield the chunks of each text. All but the last are between a quarter of and four times `target_size` bytes."""
    data, offsets = flatten_bytes(texts)
    content = data.tobytes()

    # Vectorised form of hash = (hash << 1) + GEAR_TABLE[byte] for all positions, doubling the window on each pass.
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    threshold = (1 << GEAR_BITS) // target_size
    strict_mask = (hashes < threshold // 4).tobytes()
    lenient_mask = (hashes < threshold * 4).tobytes()

    for start, end in pairwise(offsets.tolist()):
        chunks = []
        while start < end:
            last_byte = strict_mask.find(
                1, start + target_size // 4 - 1, start + target_size - 1
            )
            if last_byte < 0:
                last_byte = lenient_mask.find(
                    1, start + target_size - 1, start + 4 * target_size
                )
            chunk_end = min(
                last_byte + 1 if last_byte >= 0 else start + 4 * target_size, end
            )
            chunks.append(content[start:chunk_end])
            start = chunk_end
        yield chunks


def fingerprint(text: str | Column, target_size: int = TARGET_CHUNK_BYTES) -> Column:
    """Return the fingerprint of a full text: its sorted, distinct chunk records, encoded as 20 hex digits each.

    Identical texts have identical fingerprints. A null or empty text has an empty fingerprint. The fingerprint grows
    with the text, by about 20 characters per `target_size` bytes.
    """
    if not 4 * GEAR_BITS <= target_size <= 1 << 13:
        raise ValueError(
            "The usual size of a chunk must lie between 64 and 8192 bytes."
        )

    @arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = []
        pack = struct.Struct(CHUNK_RECORD_FORMAT).pack
        for part in slice_texts(texts):
            for chunks in chunk_texts(texts[part], target_size):
                records = map(
                    pack, map(xxhash.xxh3_64_intdigest, chunks), map(len, chunks)
                )
                fingerprints.append(b"".join(sorted(set(records))).hex())
        return pa.array(fingerprints, pa.string())

    return compute_fingerprints(text)


def containment(source: str | Column, target: str | Column) -> Column:
    """Return the length-weighted fraction of the chunks in the `source` fingerprint that also occur in `target`.

    Null fingerprints are treated as empty. An empty `source` scores 1.0 if `target` is also empty, and 0.0 otherwise.
    """

    @arrow_udf("double")
    def compute_containment(sources: pa.Array, targets: pa.Array) -> pa.Array:
        scores = []
        for pair in zip(sources.fill_null(""), targets.fill_null("")):
            source_chunks, target_chunks = (
                dict(
                    struct.iter_unpack(
                        CHUNK_RECORD_FORMAT, bytes.fromhex(hex_str.as_py())
                    )
                )
                for hex_str in pair
            )
            shared_bytes = sum(
                map(source_chunks.get, source_chunks.keys() & target_chunks.keys())
            )
            scores.append(
                shared_bytes / sum(source_chunks.values())
                if source_chunks
                else float(not target_chunks)
            )
        return pa.array(scores, pa.float64())

    return compute_containment(source, target)


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `next_text`, the text of the next document by id, wrapping around after the last.

    Null texts are treated as empty, null ids sort last, and duplicate ids are ordered by a hash of the text. The ids
    are range-partitioned on sampled boundaries. Rows on a boundary are also replicated to the preceding range, so the
    texts are shuffled only once and no global window is needed.
    """
    n_shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_ranges = 8 * max(n_shuffle_partitions, documents.rdd.getNumPartitions())
    keyed_df = documents.select(
        "doc_id", coalesce("text", lit("")).alias("text")
    ).withColumn("key", document_key())
    ids = keyed_df.select("key.id")
    sampled_ids = (
        ids.distinct()
        .orderBy(xxhash64("id"))
        .limit(n_ranges)
        .union(ids.agg(F.min("id")))
        .collect()
    )
    boundaries = sorted({row.id for row in sampled_ids} - {None}) or [0]
    boundary_array = split(lit(",".join(map(str, boundaries))), ",").cast(
        "array<bigint>"
    )

    # Binary search for the last boundary that is less than or equal to the id.
    strides = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    range_index = aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(boundary_array, acc + stride) <= col("key.id"), acc + stride
        ).otherwise(acc),
    )
    replica_offsets = when(
        boundary_array[col("own_range")] == col("key.id"), lit([0, 1])
    ).otherwise(lit([0]))
    window = Window.partitionBy(
        pmod(col("own_range") - col("lent"), lit(len(boundaries)))
    ).orderBy("lent", "key")
    return (
        keyed_df.withColumn("own_range", range_index)
        .withColumn("lent", explode(replica_offsets))
        .withColumn("next_text", lead("text").over(window))
        .filter(col("lent") == 0)
        .select("doc_id", "text", "next_text")
    )


def compare_texts(documents: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Measure how much of each `text` is contained in other texts of its row, such as a later revision of the page.

    Adds `n_chars` and `fingerprint`. For each x in `prefixes`, reads the column `x_text` and adds `x_sha256`,
    `x_fingerprint` and `near_x`, the `containment` of `text` in `x_text`. Null texts are treated as empty, and each row
    is compared independently.
    """
    texts = {prefix: coalesce(f"{prefix}_text", lit("")) for prefix in prefixes}
    fingerprinted_df = documents.withColumns(
        {
            "n_chars": zeroifnull(length("text")).cast("bigint"),
            "fingerprint": fingerprint("text"),
        }
        | {f"{prefix}_sha256": sha2(text, 256) for prefix, text in texts.items()}
        | {f"{prefix}_fingerprint": fingerprint(text) for prefix, text in texts.items()}
    )
    score_columns = {
        f"near_{prefix}": containment("fingerprint", f"{prefix}_fingerprint")
        for prefix in prefixes
    }
    return fingerprinted_df.withColumns(score_columns)


def write_fingerprints(
    spark: SparkSession, folder: str, output: str, target_size: int = TARGET_CHUNK_BYTES
) -> None:
    """Write the `doc_id` and `fingerprint` of every document in `folder` as Parquet to the new directory `output`."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    documents.select(
        "doc_id", fingerprint("text", target_size).alias("fingerprint")
    ).write.parquet(output)
