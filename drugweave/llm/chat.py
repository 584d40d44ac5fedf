r"""Format conversations as training examples that fit a token budget, with a loss mask over the assistant messages.

Each turn is rendered as `<|im_start|>role\ntext<|im_end|>\n`. A conversation that is too long for one example is split
into windows at turn boundaries. Each subsequent window repeats the system turn and a few preceding turns as context.
Repeated turns are masked out, so every assistant message contributes to the loss exactly once.

Long conversations are windowed without collecting them into a single task. Their token counts are partitioned into
blocks, each block computes its exit state for every possible entry state, and a sequential scan over these summaries
resolves the actual states. Only then are the texts joined to their windows. The result is identical to splitting the
conversation sequentially.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from drugweave.llm.texts import SLICE_BYTES, slice_by_weight, slice_texts
from drugweave.llm.tokens import count_tokens
from drugweave.operators.skew import MAX_BROADCAST_ROWS, with_row_number
from drugweave.sources.folders import ensure_checkpoint_dir

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

TOKEN_BUDGET = 1024

# Per-turn overhead: one special token for each of the two markers, plus one for the trailing newline.
MARKER_TOKENS = 3

# Conversations that exceed either limit are formatted across multiple tasks.
TURNS_PER_BLOCK = 1024
MAX_CONVERSATION_BYTES = 4 << 20

# Approximate size of one turn or result row as Python objects, excluding its text.
ROW_BYTES = 256

WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_context_turns": pa.int32(),
        "n_new_turns": pa.int32(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)

AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
        "max_window_tokens": pa.int64(),
    }
)


def escape(text: Column) -> Column:
    r"""Escape `\` as `\\` and `<|` as `<\|`, so that text cannot inject a turn marker or other special token."""
    escaped = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
    return replace(make_valid_utf8(escaped), lit("<|"), lit("<\\|"))


def unescape(text: str) -> str:
    r"""Reverse `escape`, and decode the `\n` that represents a newline in a role."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


class WindowLimits(NamedTuple):
    """The token budget of a window and the maximum number of preceding turns it repeats."""

    budget: int
    history_turns: int


class Window(NamedTuple):
    """Turn indices of a window: `history:start` is the repeated history, and `start:end` are the new turns."""

    history: int
    start: int
    end: int
    repeats_system: bool
    n_tokens: int

    @property
    def places(self) -> list[int]:
        return [0] * self.repeats_system + list(range(self.history, self.end))


class Block:
    """Prefix sums over the token `counts` of consecutive turns, starting at turn index `first`.

    `system_tokens` is the token count of the conversation's leading system turn, or None if there is none.
    """

    def __init__(
        self,
        counts: list[int],
        first: int,
        system_tokens: int | None,
        limits: WindowLimits,
    ):
        self.sums = list(accumulate(counts, initial=0))
        self.first = first
        self.limits = limits
        self.end = first + len(counts)
        self.pinned_tokens = (
            system_tokens if system_tokens and 2 * system_tokens <= limits.budget else 0
        )

    def window_at(self, start: int) -> Window:
        """Return the longest window whose first new turn is `start`, truncated at the end of this block."""
        pinned = self.pinned_tokens if start else 0
        offset = start - self.first
        capacity = self.limits.budget - pinned
        # History uses the budget left after the first new turn, and never duplicates the pinned system turn.
        earliest = max(start - self.limits.history_turns, pinned > 0) - self.first
        history = bisect_left(
            self.sums, self.sums[offset + 1] - capacity, earliest, offset
        )
        end = max(
            bisect_right(self.sums, self.sums[history] + capacity) - 1, offset + 1
        )
        n_tokens = pinned + self.sums[end] - self.sums[history]
        return Window(
            self.first + history, start, self.first + end, pinned > 0, n_tokens
        )

    def windows_from(self, start: int) -> Iterator[Window]:
        while start < self.end:
            yield (window := self.window_at(start))
            start = window.end


def render_window(
    conv_id: int | None, first_turn: int, turns: list[dict], n_new_turns: int
) -> dict:
    """Render `turns` as a `WINDOW_SCHEMA` row. Only assistant turns among the last `n_new_turns` get loss spans."""
    rendered = [TURN_START + turn["body"] + TURN_END for turn in turns]
    offsets = list(accumulate(map(len, rendered), initial=0))
    return {
        "conv_id": conv_id,
        "first_turn": first_turn,
        "n_context_turns": len(turns) - n_new_turns,
        "n_new_turns": n_new_turns,
        "n_tokens": sum(turn["n_tokens"] for turn in turns),
        "text": "".join(rendered),
        "loss_spans": [
            {
                "start": offsets[i] + len(TURN_START + "assistant\n"),
                "end": offsets[i + 1] - len(TURN_END),
            }
            for i in range(len(turns) - n_new_turns, len(turns))
            if turns[i]["role"] == "assistant"
        ],
    }


def split_into_windows(
    conv_id: int | None, turns: list[dict], limits: WindowLimits
) -> Iterator[dict]:
    """Yield the rendered windows of a complete conversation."""
    counts = [turn["n_tokens"] for turn in turns]
    for window in Block(
        counts, 0, counts[0] if turns[0]["role"] == "system" else None, limits
    ).windows_from(0):
        yield render_window(
            conv_id,
            window.start,
            [turns[i] for i in window.places],
            window.end - window.start,
        )


def map_rows(
    df: DataFrame, n_bytes: Column, transform: Callable, schema: pa.Schema
) -> DataFrame:
    """Stream rows through `transform`, using the row size estimate `n_bytes` to bound memory.

    Only one slice of input rows and one slice of results are held as Python objects at a time.
    """

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for chunk in slice_by_weight(batch["n_bytes"].to_numpy(), SLICE_BYTES):
                yield from batch[chunk].to_pylist()

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for result in transform(iter_rows(batches)):
            results.append(result)
            if (
                buffered_bytes := buffered_bytes
                + ROW_BYTES
                + len(result.get("text", ""))
            ) >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(results, schema)
                results, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, schema)

    return df.withColumn("n_bytes", n_bytes).mapInArrow(
        transform_batches, from_arrow_schema(schema)
    )


def assign_turns_to_windows(
    counts: DataFrame, limits: WindowLimits, turns_per_block: int
) -> DataFrame:
    """Map each turn (`conv_id, place, n_tokens, system_tokens`) to the `first_turn` of every window containing it."""
    turn_idx = col("place")
    block_no = col("block_no")
    # Replicate the last turns of each block into the following blocks, which need them as history.
    block_ids = sequence(
        floor(turn_idx / turns_per_block),
        floor((turn_idx + limits.history_turns) / turns_per_block),
    )
    blocks = (
        counts.withColumn("block_no", explode(block_ids))
        .groupBy(
            "conv_id", (block_no * turns_per_block).alias("own_first"), "system_tokens"
        )
        .agg(
            F.min(turn_idx).alias("first"),
            sort_array(collect_list(struct(turn_idx, "n_tokens"))).alias("counts"),
        )
        .where(col("first") + size("counts") > col("own_first"))
        .withColumn("counts", col("counts.n_tokens"))
        .checkpoint()
    )

    def summarise_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        """For each turn that could start a block's first window, record cumulative tokens and the resulting last window."""
        for row in rows:
            block = Block(row["counts"], row["first"], row["system_tokens"], limits)
            last_window = {}
            transitions = []
            for window in map(
                block.window_at, reversed(range(row["own_first"], block.end))
            ):
                last_window[window.start] = last_window.get(window.end, window)
            own_counts = row["counts"][row["own_first"] - row["first"] :]
            for start, cumulative_tokens in enumerate(
                accumulate(own_counts), row["own_first"]
            ):
                transitions.append(
                    (
                        cumulative_tokens,
                        last_window[start].start,
                        last_window[start].n_tokens,
                    )
                )
                if cumulative_tokens > limits.budget:
                    break
            yield row | {"ways": transitions}

    def resolve_entry_states(rows: Iterator[dict]) -> Iterator[dict]:
        """For each block, find the window still open at its start and how many of the block's turns fit in it."""
        for _, summaries in groupby(rows, itemgetter("conv_id")):
            open_window, used_tokens = None, limits.budget
            for summary in summaries:
                transitions = summary["ways"]
                n_fitting = bisect_right(
                    transitions, limits.budget - used_tokens, key=itemgetter(0)
                )
                yield summary | {"open_window": open_window, "n_fitting": n_fitting}
                open_window, used_tokens = (
                    transitions[n_fitting][1:]
                    if n_fitting < len(transitions)
                    else (open_window, used_tokens + transitions[-1][0])
                )

    def assign_turns(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            start = row["own_first"] + row["n_fitting"]
            yield row | {
                "first_turn": row["open_window"],
                "places": list(range(row["own_first"], start)),
            }
            for window in Block(
                row["counts"], row["first"], row["system_tokens"], limits
            ).windows_from(start):
                yield row | {"first_turn": window.start, "places": window.places}

    int64 = pa.int64()
    int64_list = pa.list_(pa.int64())
    block_bytes = size("counts") * ROW_BYTES
    block_key = {"conv_id": int64, "own_first": int64}
    summaries = map_rows(
        blocks,
        block_bytes,
        summarise_blocks,
        pa.schema(block_key | {"ways": pa.list_(int64_list)}),
    )
    entry_states = map_rows(
        summaries.repartition("conv_id").sortWithinPartitions(*block_key),
        size("ways") * ROW_BYTES,
        resolve_entry_states,
        pa.schema(block_key | {"open_window": int64, "n_fitting": int64}),
    )
    schema = pa.schema({"conv_id": int64, "first_turn": int64, "places": int64_list})
    assignments = map_rows(
        join_within_conversations(blocks, entry_states, "own_first"),
        block_bytes,
        assign_turns,
        schema,
    )
    return assignments.select("conv_id", "first_turn", explode("places").alias("place"))


def join_within_conversations(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on `conv_id` (null-safe) and `key`."""
    right = right.withColumnsRenamed({"conv_id": "other_id", key: "other_key"})
    join_condition = col("conv_id").eqNullSafe(col("other_id")) & (
        col(key) == col("other_key")
    )
    return left.join(right, join_condition).drop("other_id", "other_key")


def format_conversations(
    conversations: DataFrame,
    budget: int = TOKEN_BUDGET,
    history_turns: int = 2,
    tokenizer_path: str | None = None,
    turns_per_block: int = TURNS_PER_BLOCK,
    in_order: bool = False,
) -> DataFrame:
    """Split `conversations` (`conv_id`, `turn`, `role`, `text`) into windows, one `WINDOW_SCHEMA` row per window.

    Prefix sums of per-turn token counts determine the longest span of whole turns that fits `budget`. A window consists
    of the leading system turn, if any, up to `history_turns` preceding turns, and its new turns. `first_turn` is the
    zero-based index of the first new turn. `loss_spans` are the code point ranges of the new assistant messages.

    - Turns are never split. A turn that does not fit alongside the system turn gets its own over-budget window.
    - A system turn larger than half the budget is treated as an ordinary first turn and is not repeated, which bounds
      the output to a small multiple of the input size.
    - A null role or text is treated as empty. Rows with a null `conv_id` form one conversation; null turns sort last.
    - Rows with the same `turn` are all kept, ordered by role and then by a hash of the text.
    - Other columns are ignored, and empty input produces no windows.

    With `in_order`, each conversation's windows are contiguous and sorted within one partition. This is free for short
    conversations but shuffles the rendered windows of long ones. `turns_per_block` does not affect the result.
    """
    if history_turns < 0 or turns_per_block < 1:
        raise ValueError(
            "history_turns must not be negative, and a block needs a turn."
        )
    ensure_checkpoint_dir(conversations.sparkSession)
    limits = WindowLimits(budget, history_turns)

    role = replace(escape(col("role")), lit("\n"), lit("\\n"))
    turns = conversations.select(
        col("conv_id").cast("bigint"),
        struct(isnull("turn"), "turn", "role", xxhash64("text")).alias("order"),
        "role",
        concat(role, lit("\n"), escape(col("text"))).alias("body"),
        (octet_length(concat_ws("", "role", "text")) + ROW_BYTES).alias("n_bytes"),
    )
    turn = struct(
        "order", "role", "body", (col("n_tokens") + MARKER_TOKENS).alias("n_tokens")
    )

    long_ids = (
        turns.groupBy(col("conv_id").alias("long_id"))
        .agg(
            (
                (count("*") > turns_per_block)
                | (F.sum("n_bytes") > MAX_CONVERSATION_BYTES)
            ).alias("is_long")
        )
        .where(col("is_long"))
        .checkpoint()
    )
    n_long = long_ids.count()
    if n_long <= MAX_BROADCAST_ROWS:
        long_ids = broadcast(long_ids)
    is_long = col("conv_id").eqNullSafe(col("long_id"))

    def split_conversations(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            window
            for row in rows
            for window in split_into_windows(row["conv_id"], row["turns"], limits)
        )

    turn_aggs = sort_array(collect_list(turn)).alias("turns"), F.sum("n_bytes").alias(
        "n_bytes"
    )
    short_turns = count_tokens(
        turns.join(long_ids, is_long, "left_anti"), tokenizer_path, "body"
    )
    short_conv_windows = map_rows(
        short_turns.groupBy("conv_id").agg(*turn_aggs),
        col("n_bytes"),
        split_conversations,
        WINDOW_SCHEMA,
    )
    if not n_long:
        return short_conv_windows

    # The range sort reads its input twice, so checkpoint to avoid tokenizing twice.
    long_turns = count_tokens(
        turns.join(long_ids, is_long, "left_semi"), tokenizer_path, "body"
    ).checkpoint()
    numbered_turns = with_row_number(long_turns, ["conv_id", "order"])
    conv_starts = numbered_turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.min("position").alias("opens_at"),
        min_by(when(col("role") == "system", turn.n_tokens), "position").alias(
            "system_tokens"
        ),
    )
    if n_long <= MAX_BROADCAST_ROWS:
        conv_starts = broadcast(conv_starts)
    indexed_turns = numbered_turns.join(conv_starts, is_long).withColumn(
        "place", col("position") - col("opens_at")
    )

    def render_windows(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            render_window(
                row["conv_id"], row["first_turn"], row["turns"], row["n_new_turns"]
            )
            for row in rows
        )

    counts = indexed_turns.select(
        "conv_id", "place", turn.n_tokens.alias("n_tokens"), "system_tokens"
    )
    windows = (
        join_within_conversations(
            assign_turns_to_windows(counts, limits, turns_per_block),
            indexed_turns,
            "place",
        )
        .groupBy("conv_id", "first_turn")
        .agg(
            *turn_aggs, count_if(col("place") >= col("first_turn")).alias("n_new_turns")
        )
    )
    long_conv_windows = map_rows(windows, col("n_bytes"), render_windows, WINDOW_SCHEMA)
    if in_order:
        long_conv_windows = long_conv_windows.repartition(
            "conv_id"
        ).sortWithinPartitions("conv_id", "first_turn")
    return short_conv_windows.unionByName(long_conv_windows)


def parse_window(text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into the role and original text of each turn."""
    bodies = (
        rendered.removeprefix(TURN_START).split("\n", 1)
        for rendered in text.split(TURN_END)[:-1]
    )
    return [(unescape(role), unescape(content)) for role, content in bodies]


def audit_windows(windows: DataFrame, in_order: bool = False) -> DataFrame:
    """Parse formatted windows and compute per-conversation statistics and checksums of the turns and loss spans.

    `turns_sha256` hashes the role, a newline, the text and a newline for every turn; `loss_sha256` and `loss_chars`
    cover the unescaped text in the loss spans. SHA-256 cannot be parallelized, so each conversation's windows are
    streamed through a single task, a few at a time. Windows formatted with `in_order` need no shuffle for this.
    """

    def audit_conversation(conv_id: int | None, rows: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(AUDIT_SCHEMA.names, 0)
        for window in rows:
            new_turns = parse_window(window["text"])[window["n_context_turns"] :]
            targets = "".join(
                unescape(window["text"][span["start"] : span["end"]])
                for span in window["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in new_turns).encode()
            )
            loss_hash.update(targets.encode())
            totals["n_turns"] += len(new_turns)
            totals["loss_chars"] += len(targets)
            totals["formatted_chars"] += len(window["text"])
            totals["n_windows"] += 1
            totals["max_window_tokens"] = max(
                totals["max_window_tokens"], window["n_tokens"]
            )
        return totals | {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in slice_texts(batch["text"])
            for row in batch[chunk].to_pylist()
        )
        audits = (
            audit_conversation(conv_id, group)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(audits, 10_000)):
            yield pa.RecordBatch.from_pylist(batch_rows, AUDIT_SCHEMA)

    if not in_order:
        windows = windows.repartition("conv_id").sortWithinPartitions(
            "conv_id", "first_turn"
        )
    return windows.select(WINDOW_SCHEMA.names).mapInArrow(
        audit_batches, from_arrow_schema(AUDIT_SCHEMA)
    )


def audit_formatting(conversations: DataFrame, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Format and audit all conversations in one step, to show what a model would be trained on for each."""
    return audit_windows(
        format_conversations(conversations, budget, in_order=True), in_order=True
    )


def write_chat_windows(
    spark: SparkSession, folder: str, output: str, budget: int = TOKEN_BUDGET
) -> DataFrame:
    """Format the conversations in `folder`, write the windows to the new directory `output`, and return their audit."""
    conversations = spark.read.parquet(f"{folder}/conversations.parquet")
    format_conversations(conversations, budget).write.parquet(output)
    return audit_windows(spark.read.parquet(output))
