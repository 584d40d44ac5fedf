"""Assign rows to balanced shards by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam).

Each shard owns many virtual nodes on a 64-bit hash ring. Starting from the hash of its key, a row is assigned to the
first virtual node clockwise whose shard has spare capacity. Adding shards or rows barely changes the ring, so few rows
are reassigned. Rows are processed only by built-in Spark functions.
"""

import json
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import cycle
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from drugweave.operators.skew import with_row_number
from drugweave.sources.folders import ensure_checkpoint_dir

N_SHARDS = 24
VIRTUAL_NODES = 256

# Limits the size of the collected and broadcast data: one position and at most two ranges per virtual node.
MAX_RING_POINTS = 1 << 19

# Storage overhead per record, in addition to its text.
RECORD_HEADER_BYTES = 8


def assign_ring_ranges(
    ring: list[tuple[int, int]], n_positions: int, capacities: list[int]
) -> Iterator[list[int]]:
    """Assign ranges of consecutive ring positions to shards, yielding `[start, end, shard, first_slot]` for each.

    Rows and virtual nodes together occupy positions 0 to `n_positions` in ring order, and `ring` lists the position
    and shard of each virtual node. The rows in the arc before a node are queued at that node. Rows that exceed its
    shard's capacity stay queued for the next node, so the traversal handles whole ranges rather than individual rows.
    """
    pending = deque([(ring[-1][0] + 1, n_positions)])
    loads, arc_start = [0] * len(capacities), 0
    for step, (position, shard) in enumerate(cycle(ring)):
        if step < len(ring):
            pending.append((arc_start, position))
            arc_start = position + 1
        elif sum(loads) == n_positions - len(ring):
            return
        while pending and loads[shard] < capacities[shard]:
            start, end = pending.popleft()
            n_assigned = min(end - start, capacities[shard] - loads[shard])
            if n_assigned:
                yield [start, start + n_assigned, shard, loads[shard]]
            if start + n_assigned < end:
                pending.appendleft((start + n_assigned, end))
            loads[shard] += n_assigned


def assign_shards(
    df: DataFrame,
    key: str | Column,
    n_shards: int = N_SHARDS,
    tie_breakers: Sequence[str] = (),
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add `shard`, from 0 to `n_shards` - 1, and `slot`, the row's contiguous zero-based index within its shard.

    Without `slack`, shard row counts differ by at most one. With it, a shard may exceed the mean by that fraction, and
    even fewer rows are reassigned when the input or `n_shards` changes.

    - Rows with equal keys hash to the same point and are co-located until their shard is full. Balance takes priority,
      so a group that does not fit overflows into the next shards, ordered by `tie_breakers`.
    - Null keys are treated like any other key, and each duplicate row gets its own slot.
    - Empty input gives empty output, and an input with few rows leaves some shards empty.
    """
    if not 0 < n_shards <= n_shards * virtual_nodes <= MAX_RING_POINTS or slack < 0:
        raise ValueError(
            f"The ring must have 1 to {MAX_RING_POINTS} points, and slack may not be negative."
        )
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)

    hashed = df.select(
        xxhash64(key).alias("point"), struct("*").alias("row")
    ).checkpoint()
    n_rows = hashed.count()
    shard = (col("id") % n_shards).cast("int")
    replica = floor(col("id") / n_shards)
    nodes = spark.range(n_shards * virtual_nodes).select(
        xxhash64(shard, replica).alias("point"), shard.alias("node")
    )

    # `serial` is deterministic after the checkpoint, and lets range partitioning split large groups of identical rows.
    numbered = with_row_number(
        hashed.withColumn("serial", monotonically_increasing_id()).unionByName(
            nodes, allowMissingColumns=True
        ),
        ["point", "node", *(col("row")[name] for name in tie_breakers), "serial"],
        "place",
    )
    ring = sorted(
        numbered.filter(col("node").isNotNull()).select("place", "node").collect()
    )

    if slack:
        capacities = [ceil((1 + slack) * n_rows / n_shards)] * n_shards
    else:
        capacities = [
            n_rows // n_shards + (index < n_rows % n_shards)
            for index in range(n_shards)
        ]
    ranges_json = json.dumps(
        list(assign_ring_ranges(ring, n_rows + len(ring), capacities))
    )

    # Bin positions by roughly the mean arc length to turn the range join into an equi-join.
    bin_bits = (n_rows // len(ring)).bit_length()
    start, end, range_shard, first_slot = (col("run")[field] for field in range(4))
    ranges = (
        spark.range(1)
        .select(
            explode(from_json(lit(ranges_json), "array<array<bigint>>")).alias("run")
        )
        .withColumn(
            "cell",
            explode(
                sequence(shiftright(start, bin_bits), shiftright(end - 1, bin_bits))
            ),
        )
    )
    slot = first_slot + col("place") - start
    return (
        numbered.withColumn("cell", shiftright("place", bin_bits))
        .join(broadcast(ranges), "cell")
        .filter(col("place").between(start, end - 1))
        .select(
            col("row")
            .withField("shard", range_shard.cast("int"))
            .withField("slot", slot)
            .alias("row")
        )
        .select("row.*")
    )


def write_shards(
    sharded_df: DataFrame, output_path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as `shard=S/block=B` and sorted by slot.

    Blocks are written by separate tasks, so a large shard is not bottlenecked on one task. If the input already has a
    `block` column, underscores are appended to the partition column name until it is unique.
    """
    block_col = "block"
    while block_col in map(str.lower, sharded_df.columns):
        block_col += "_"
    with_block = sharded_df.withColumn(block_col, floor(col("slot") / rows_per_file))
    sorted_df = with_block.repartition("shard", block_col).sortWithinPartitions(
        "shard", block_col, "slot"
    )
    sorted_df.write.partitionBy("shard", block_col).parquet(output_path)


def document_shards(
    spark: SparkSession, folder: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Identical texts hash to the same point on the ring.

    `law` names the balancing guarantee: `rows` means equal row counts. A row's shard therefore also depends on the
    other rows, so `grown_shard`, the shard derived from the key alone after adding one more shard, is always null.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    content = coalesce("text", lit("")).cast("binary")
    records = documents.select(
        "doc_id",
        (octet_length(content).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("text_hash"),
    )
    return assign_shards(
        records, "text_hash", n_shards, tie_breakers=["doc_id"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
