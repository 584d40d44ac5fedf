"""Skew-resistant row numbering, ranking and joins that never process a whole table or hot key in a single task."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    desc_nulls_first,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from drugweave.sources.folders import ensure_checkpoint_dir

# Maximum number of rows to broadcast, assuming a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000

# `monotonically_increasing_id` stores the per-partition row index in this many low bits, and the partition ID above.
ROW_BITS = 33

# Hot keys are estimated from a sample with about this many rows per salt.
SAMPLES_PER_SALT = 20

# The join key Bloom filter is a table of at most this many 64-bit words. Each key sets a few bits in one word.
FILTER_WORDS = 1_000_000
BITS_PER_KEY = 3

# Above this false positive rate, the Bloom filter is not worth a second scan.
MAX_FILTER_PASS_RATE = 0.5


def repartition_small_scan(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few files across all cores, for text that is much slower to process than to read.

    Spark divides such files into one split per core, but all rows of a Parquet row group end up in the same split.
    Inputs with enough files or bytes to saturate the cluster are returned without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or rows.rdd.getNumPartitions() > parallelism
        or len(rows.inputFiles()) >= parallelism
    ):
        return rows
    return rows.repartition(parallelism, key)


def with_row_number(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "position",
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`, ordered by `order_by`, which must have no ties.

    A global `row_number` would sort all rows in a single task. Instead, rows are range-partitioned, sorted and
    checkpointed with their per-partition index, so task retries cannot change the numbering. Only one count per
    partition is collected, to convert those indices to global row numbers.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    indexed = (
        rows.orderBy(*order_by)
        .withColumn(name, monotonically_increasing_id())
        .checkpoint()
    )
    partition_id = shiftright(name, ROW_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    # A string literal takes one JVM call, whereas a list literal would take one per partition.
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    return indexed.withColumn(name, offset + col(name) % (1 << ROW_BITS))


def with_rank(rows: DataFrame, count: str, within: Sequence[str] = ()) -> DataFrame:
    """Add a `rank` column: 1 plus the number of rows in the same `within` group with a larger `count`.

    The window runs over distinct counts instead of rows: counts summing to n have at most sqrt(2n) + 1 distinct values.
    It is partitioned by number of digits, and each partition aggregates all larger counts into one leading row.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    n_digits = length(col(count).cast("string"))
    window = Window.partitionBy(*within, "digits").orderBy(desc_nulls_first(count))
    ranks = (
        rows.withColumn("digits", explode(sequence(lit(1), n_digits)))
        .groupBy(
            *within, "digits", when(col("digits") == n_digits, col(count)).alias(count)
        )
        .agg(F.count("*").alias("n_tied"))
        .select(
            *within,
            count,
            (F.sum("n_tied").over(window) - col("n_tied") + 1).alias("rank"),
        )
    )
    return rows.join(ranks, [*within, count]).select(*rows.columns, "rank")


def join_totals(
    rows: DataFrame,
    totals: DataFrame,
    on: list[str],
    count: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join `rows` to `totals`, which has one row per join key with that key's row count in the `count` column.

    A small `totals` is broadcast in full. Otherwise only the hot keys are broadcast, which is bounded because fewer
    than n keys can each hold more than 1/n of the rows. The shuffle then has no hot keys, but `rows` is scanned twice.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    how = "left" if keep_unmatched else "inner"
    totals = totals.checkpoint()
    n_keys, n_rows = totals.agg(F.count("*"), F.sum(count)).first()
    if n_keys <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(totals), on, how)
    is_hot = col(count) > n_rows / MAX_BROADCAST_ROWS
    hot_totals = broadcast(totals.filter(is_hot))
    return rows.join(hot_totals, on).unionByName(
        rows.join(hot_totals, on, "left_anti").join(totals.filter(~is_hot), on, how)
    )


def join_wide_rows(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str, n_values: int
) -> DataFrame:
    """Join wide `rows`, such as texts, to a `lookup` table covering some of them, shuffling as few rows as possible.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. `n_values` is the number of rows, or array elements, in
    `lookup`. A small `lookup` is broadcast. Otherwise a fixed-size Bloom filter of its join keys is broadcast: rows
    that pass it are shuffled and the rest bypass the join. Above about 30 million keys the filter is saturated and a
    plain join is used. All three strategies return the same rows and use only built-in functions. Both inputs may be
    scanned twice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Findings cannot be joined as {how!r}.")
    if n_values <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), on, how)

    def compute_bloom_position(keys: list[Column]) -> tuple[Column, Column]:
        key_hash = xxhash64(*keys)
        one = lit(1).cast("bigint")
        bit_positions = (
            shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
            for index in range(BITS_PER_KEY)
        )
        bits = (call_function("shiftleft", one, pos) for pos in bit_positions)
        word_index = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(FILTER_WORDS))
        return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    # Cast the keys to their types in `rows`, since equal numbers of different types hash differently.
    word_index, bitmask = compute_bloom_position(
        [col(name).try_cast(rows.schema[name].dataType.simpleString()) for name in on]
    )
    ensure_checkpoint_dir(rows.sparkSession)
    bloom = (
        lookup.groupBy(word_index.alias("filter_word"))
        .agg(bit_or(bitmask).alias("filter_bits"))
        .checkpoint()
    )
    (false_positive_rate,) = bloom.agg(
        F.sum((bit_count("filter_bits") / 64) ** BITS_PER_KEY) / FILTER_WORDS
    ).first()
    if (false_positive_rate or 0) > MAX_FILTER_PASS_RATE:
        return rows.join(lookup, on, how)

    word_index, bitmask = compute_bloom_position([col(name) for name in on])
    probed = rows.join(broadcast(bloom), word_index == bloom.filter_word, "left")
    might_match = zeroifnull(bloom.filter_bits).bitwiseAND(bitmask) == bitmask
    candidates, unmatched = (
        probed.filter(cond).drop(bloom.filter_word, bloom.filter_bits)
        for cond in (might_match, ~might_match)
    )
    joined = candidates.join(lookup, on, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: list[str], rows_per_salt: int = 2000
) -> DataFrame:
    """Inner join on fixed-width keys that may be skewed on both sides. Each side is scanned twice.

    A many-to-many hot key produces far more output than input rows, which Spark's skew join handling cannot detect.
    Its rows on each side are salted into buckets of about `rows_per_salt`, and each pair of left and right buckets gets
    its own join key. The number of salts affects load balance but never the result, so it is estimated from a sample.
    """
    spark = left.sparkSession
    ensure_checkpoint_dir(spark)
    fraction = min(SAMPLES_PER_SALT / rows_per_salt, 1.0)
    sampled_per_salt = fraction * rows_per_salt
    hot_keys = (
        left.select(*on, lit(True).alias("is_left"))
        .unionByName(right.select(*on, lit(False).alias("is_left")))
        .sample(fraction, seed=0)
        .groupBy(on)
        .agg(
            greatest(ceil(count_if("is_left") / sampled_per_salt), lit(1)).alias(
                "left_salts"
            ),
            greatest(ceil(count_if(~col("is_left")) / sampled_per_salt), lit(1)).alias(
                "right_salts"
            ),
        )
        .filter(col("left_salts") * col("right_salts") > 1)
        .checkpoint()
    )
    n_hot_keys = hot_keys.count()
    if n_hot_keys == 0:
        return left.join(right, on)
    if n_hot_keys <= MAX_BROADCAST_ROWS:
        hot_keys = broadcast(hot_keys)

    # An explicit partition count stops AQE from coalescing partitions with small inputs but large join outputs.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted_key = [*on, "left_salt", "right_salt"]
    salted_left, salted_right = (
        rows.join(hot_keys, on, "left")
        .fillna(1, ["left_salts", "right_salts"])
        .withColumn(f"{side}_salt", pmod(xxhash64(*rows.columns), f"{side}_salts"))
        .withColumn(
            f"{other_side}_salt",
            explode(sequence(lit(0), col(f"{other_side}_salts") - 1)),
        )
        .drop("left_salts", "right_salts")
        .repartition(n_partitions, *salted_key)
        for rows, side, other_side in (
            (left, "left", "right"),
            (right, "right", "left"),
        )
    )
    return salted_left.join(salted_right, salted_key).drop("left_salt", "right_salt")
