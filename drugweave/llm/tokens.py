"""Count, encode and decode byte-level BPE tokens, matching the output of the `tokenizers` library.

A byte-level BPE tokenizer pre-tokenizes text into pieces, roughly words with their leading space, then merges the bytes
of each piece using a ranked list of pairs. Counting and encoding share a small transducer for pre-tokenization.

- Counting compiles the merges into a second transducer that emits token counts, so tokens are never materialised.
- Encoding applies the merges using a segment tree over the ranks of adjacent pairs.

The operators are row-wise and need no shuffle. The vocabulary is shipped to the executors with the tasks, so only the
driver needs the tokenizer file.
"""

import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
)
from tokenizers.pre_tokenizers import ByteLevel

from drugweave.llm.texts import (
    SLICE_BYTES,
    unflatten_bytes,
    flatten_bytes,
    slice_by_weight,
    slice_texts,
)
from drugweave.operators.skew import repartition_small_scan

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Sentinel bytes that never occur in UTF-8: an end-of-text marker and a placeholder for special tokens.
END, SPECIAL = b"\xff", b"\xfe"

# Transducers read chunks of this many symbols, vectorised across all chunks.
CHUNK_SIZE = 256
CHUNKS_PER_SCAN = 8192

# Number of preceding symbols used to predict a chunk's entry state.
LOOK_BACK = 24

# Per-task cache limits. Beyond these sizes, entries are evicted and recomputed, which does not affect results.
MAX_STATES = 400_000
MAX_CACHE_ENTRIES = 400_000

# Pieces shorter than this are merged in vectorised batches sized to fit the CPU cache.
SHORT_PIECE_BYTES = 64
LEAVES_PER_BATCH = 1 << 16


# Vocabulary


class Vocabulary(NamedTuple):
    """Lookup tables for a byte-level BPE tokenizer."""

    spellings: list[bytes]
    byte_ids: list[int]
    # The rank of each mergeable id pair, in rank order, and the token id produced by each rank.
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    special_ids: dict[bytes, int]
    character_kinds: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a `tokenizer.json`, by default from `$TOKENIZER_DIR`. Raise `ValueError` for unsupported tokenizers."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        config = json.load(file)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                [
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ],
            )
        )
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")

    # The file stores printable Latin-1 bytes as is, and maps all other bytes to code points starting at 256.
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable)}
    ids = {
        token.translate(byte_decoder).encode("latin-1", "replace"): id_
        for token, id_ in model["vocab"].items()
    }
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = [b""] * (1 + max([*ids.values(), *special_ids.values()]))
    for token_bytes, id_ in (ids | special_ids).items():
        id_to_bytes[id_] = token_bytes

    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    ranks = {
        (model["vocab"][left], model["vocab"][right]): rank
        for rank, (left, right) in enumerate(merges)
    }
    merged_ids = [model["vocab"][left + right] for left, right in merges]
    rank_of = {id_: rank for rank, id_ in enumerate(merged_ids)}
    if len(rank_of) < len(merges) or any(
        rank_of.get(id_, -1) >= rank for pair, rank in ranks.items() for id_ in pair
    ):
        raise ValueError(
            "Every token must be made by one merge, from tokens that earlier merges have made."
        )
    byte_ids = [ids[bytes([byte])] for byte in range(256)]
    return Vocabulary(
        id_to_bytes, byte_ids, ranks, merged_ids, special_ids, character_kinds()
    )


# Pre-tokenization. Texts are split into pieces according to this regex:
#     's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

CHAR_CLASSES = (
    "sign",
    "letter",
    "digit",
    "white",
    "break",
    " ",
    "'",
    "stmd",
    "rv",
    "e",
    "l",
)
PRETOKENIZER_STATES = (
    "break",
    "sign",
    "letter",
    "digit",
    "white",
    " ",
    "'",
    "'r",
    "'l",
)

# Bit flags emitted by the pre-tokenizer: a piece starts at the current character, the previous one, or both.
STARTS_HERE, STARTED_BEFORE = 1, 2


@cache
def character_kinds() -> np.ndarray:
    """Build a lookup table from each code point to its index in `CHAR_CLASSES`.

    Which characters are letters or digits depends on the Unicode version. To match the `tokenizers` library, each class
    is pre-tokenized once as a single string, and the spans that the library splits off are excluded.
    """
    char_classes = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = (
        np.r_[:0xD800, 0xE000 : len(char_classes)]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    members = {}
    for kind, pattern, example in (
        ("letter", r"\p{L}+", "a"),
        ("digit", r"\p{N}+", "0"),
    ):
        candidates = example + "".join(regex.findall(pattern, all_chars))
        pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str(candidates)
        members[kind] = "".join(
            candidates[start:end] for _, (start, end) in pieces[::2]
        )
    members["white"] = "".join(regex.findall(r"\s", all_chars))
    members["break"] = (END + SPECIAL).decode(errors="surrogateescape")
    for index, kind in enumerate(CHAR_CLASSES[1:], start=1):
        char_classes[[ord(character) for character in members.get(kind, kind)]] = index
    return char_classes


def pretokenizer_transition(state: str, kind: str) -> tuple[str, int]:
    """Return the pre-tokenizer's next state and piece-start flags for a character of class `kind`."""
    start_state = "letter" if kind in ("stmd", "rv", "e", "l") else kind
    run_class = {"'": "sign", " ": "white"}.get(start_state, start_state)
    if (state, kind) in (("'", "stmd"), ("'r", "e"), ("'l", "l")):
        return "break", 0
    if state == "'" and kind in ("rv", "l"):
        return "'" + kind[0], 0
    if state in ("'r", "'l"):
        # Not a contraction, so the letter after the apostrophe started a new word.
        next_state, flags = pretokenizer_transition("letter", kind)
        return next_state, flags | STARTED_BEFORE
    if state in (" ", "white") and kind != "break":
        if run_class == "white":
            return start_state, 0
        # Split the last whitespace character off its run. If it is a space, it prefixes the next piece.
        return (
            (run_class, STARTED_BEFORE)
            if state == " "
            else (start_state, STARTED_BEFORE | STARTS_HERE)
        )
    if run_class != "break" and run_class == {"'": "sign"}.get(state, state):
        return run_class, 0
    return start_state, STARTS_HERE


def compose_prefixes(
    exits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the state maps of consecutive chunks using a parallel prefix scan (Hillis and Steele).

    Chunk i maps state s to `exits[i, s]` and emits `counts[i, s]`. Row i of the result is the composition of chunks 0
    to i. Composition is associative, so the scan needs only log2(n) vectorised steps.
    """
    exits, counts = exits.copy(), counts.copy()
    stride = 1
    while stride < len(exits):
        entry_states = exits[:-stride].astype(np.intp)
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_states, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], entry_states, axis=1)
        stride *= 2
    return exits, counts


class PreTokenizer:
    """A vectorised finite-state transducer that splits a batch of texts into pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.kinds = vocabulary.character_kinds
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, special_tokens)) or SPECIAL)
        transitions = [
            pretokenizer_transition(state, kind)
            for kind, state in product(CHAR_CLASSES, PRETOKENIZER_STATES)
        ]
        self.targets = np.array(
            [PRETOKENIZER_STATES.index(target) for target, _ in transitions], np.uint8
        )
        self.emitted = np.array([flags for _, flags in transitions], np.uint8)

    def piece_starts(self, stream: bytes) -> np.ndarray:
        """Return the starting byte offset of each piece. Each `END` and `SPECIAL` byte is a separate piece."""
        text = stream.decode(errors="surrogateescape")
        classes = self.kinds.take(
            np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        )
        classes = np.pad(
            classes,
            (0, -len(classes) % CHUNK_SIZE),
            constant_values=CHAR_CLASSES.index("break"),
        )
        table_offsets = np.ascontiguousarray(
            classes.reshape(-1, CHUNK_SIZE).T
        ) * np.uint8(len(PRETOKENIZER_STATES))

        # Run every chunk from every state, then use the prefix scan to resolve each chunk's actual entry state.
        state_maps = np.arange(len(PRETOKENIZER_STATES), dtype=np.uint8)[:, None]
        for offsets in table_offsets:
            state_maps = self.targets.take(offsets + state_maps)
        exits, _ = compose_prefixes(state_maps.T, np.zeros_like(state_maps.T))
        states = np.insert(exits[:-1, 0], 0, 0)

        flags = np.empty_like(table_offsets)
        for position, offsets in enumerate(table_offsets):
            transition = (offsets + states).astype(np.intp)
            states, flags[position] = self.targets[transition], self.emitted[transition]
        flags = flags.T.ravel()[: len(text)]
        is_start = (flags & STARTS_HERE) != 0
        is_start[:-1] |= (flags[1:] & STARTED_BEFORE) != 0
        character_offsets = np.flatnonzero(
            (np.frombuffer(stream, np.uint8) & 0xC0) != 0x80
        )
        return character_offsets[np.flatnonzero(is_start)]


# Token counting


class TokenCounter:
    """A deterministic transducer from bytes to token counts, compiled from a tokenizer's merges.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that it
    would remain the same two tokens if encoded in isolation. The encoding of the bytes read so far therefore ends in
    the unique token that is compatible with its predecessor. A state lists the partially matched candidate tokens as
    triples: the trie node of the bytes matched so far, the previous token, and the count at the candidate's start minus
    the current count. The number of such states is finite.

    A transition emits the count delta: 1 when a new token starts, 0 when the last token is extended, and a negative
    value when a longer token replaces several. The full transducer is too large to precompute, so transitions are
    compiled lazily and cached in an open-addressing hash table that supports vectorised lookups across chunks.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.splitter = PreTokenizer(vocabulary)
        self.ranks = vocabulary.ranks
        self.parts = {
            vocabulary.merged_ids[rank]: (rank, *pair)
            for pair, rank in vocabulary.ranks.items()
        }
        self.children: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        # A token is unreachable if either part is unreachable, or if an earlier merge crosses their boundary.
        reachable = set(vocabulary.byte_ids)
        for token, (rank, left, right) in self.parts.items():
            if (
                left in reachable
                and right in reachable
                and self.stay_apart(left, right, rank - 1)
            ):
                reachable.add(token)
        for token in reachable:
            node = 0
            for byte in vocabulary.spellings[token]:
                node = self.children.setdefault(
                    node << 8 | byte, len(self.children) + 1
                )
            self.token_at[node] = token
        self.inner_nodes = {edge >> 8 for edge in self.children}
        self.may_follow = lru_cache(MAX_CACHE_ENTRIES)(self.stay_apart)
        self.forget_states()

    def stay_apart(
        self, left: int, right: int, max_rank: int = sys.maxsize - 1
    ) -> bool:
        """Return whether two adjacent tokens are compatible, meaning that no merge crosses their boundary.

        Their merges are undone in reverse rank order. For two equal pairs, the left one merges first.
        """
        while self.ranks.get((left, right), sys.maxsize) > max_rank:
            left_parts = self.parts.get(left)
            right_parts = self.parts.get(right)
            if right_parts and (not left_parts or right_parts[0] >= left_parts[0]):
                max_rank, right = right_parts[0], right_parts[1]
            elif left_parts:
                max_rank, left = left_parts[0] - 1, left_parts[2]
            else:
                return True
        return False

    def forget_states(self) -> None:
        """Clear the state and transition caches, keeping only state 0, the start of a piece."""
        self.states: list[tuple[int, ...]] = [(0, -1, 0)]
        self.state_ids = {self.states[0]: 0}
        self.forget_transitions(22)

    def forget_transitions(self, table_bits: int) -> None:
        self.table_bits, self.n_transitions = table_bits, 0
        self.keys = np.full(1 << table_bits, -1, np.int32)
        self.targets = np.zeros(1 << table_bits, np.int32)
        self.emitted = np.zeros(1 << table_bits, np.int16)

    def state_id(self, state: tuple[int, ...]) -> int:
        id_ = self.state_ids.setdefault(state, len(self.states))
        if id_ == len(self.states):
            self.states.append(state)
        return id_

    def compile_transition(self, key: int) -> tuple[int, int]:
        """Return the target state and count delta for the state and byte packed into `key`."""
        fields = iter(self.states[key >> 8])
        byte = key & 255
        candidates, last_token, delta = [], None, 0
        for node, prev_token, offset in zip(fields, fields, fields):
            node = self.children.get(node << 8 | byte)
            if node in self.inner_nodes:
                candidates.append((node, prev_token, offset))
            if (
                last_token is None
                and node in self.token_at
                and self.may_follow(prev_token, self.token_at[node])
            ):
                last_token, delta = self.token_at[node], offset + 1
        target = [
            field
            for node, prev_token, offset in candidates
            for field in (node, prev_token, offset - delta)
        ]
        return self.state_id((*target, 0, last_token, 0)), (
            0 if byte == END[0] else delta
        )

    def find_transitions(self, keys: np.ndarray) -> np.ndarray:
        """Return the hash table slot for each transition key, compiling transitions on a cache miss."""
        while 2 * (self.n_transitions + len(keys)) > len(self.keys):
            self.forget_transitions(self.table_bits + 1)
        slots = (
            (keys.view(np.uint32) * np.uint32(0x9E3779B1)) >> (32 - self.table_bits)
        ).astype(np.intp)
        pending = np.flatnonzero(self.keys[slots] != keys)
        while len(pending):
            misses = pending[self.keys[slots[pending]] < 0]
            if len(misses):
                inserts = dict(zip(slots[misses].tolist(), keys[misses].tolist()))
                new_slots = list(inserts)
                self.keys[new_slots] = list(inserts.values())
                self.targets[new_slots], self.emitted[new_slots] = zip(
                    *map(self.compile_transition, inserts.values())
                )
                self.n_transitions += len(inserts)
            pending = pending[self.keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return slots

    def run(
        self, states: np.ndarray, chunks: np.ndarray, continues: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its entry state. `continues` is false at a piece's last byte, which resets the state."""
        counts = np.zeros(len(states), np.int64)
        for bytes_, keep_state in zip(
            np.ascontiguousarray(chunks.T), np.ascontiguousarray(continues.T)
        ):
            slots = self.find_transitions(states << 8 | bytes_)
            counts += self.emitted[slots]
            states = self.targets[slots] * keep_state
        return states, counts

    def scan(
        self, entry_state: int, chunks: np.ndarray, continues: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Return the final state after consecutive chunks, and the cumulative token count at the end of each.

        A chunk's state map covers only its candidate entry states. The first is predicted from the preceding bytes,
        which is correct unless a very long piece extends into the chunk. An exit state missing from the next chunk's
        map is added to all maps with the same prediction, so a long periodic piece needs only one run per phase.
        """
        predicted, _ = self.run(
            np.zeros(len(chunks), np.int32),
            chunks[:, -LOOK_BACK:],
            continues[:, -LOOK_BACK:],
        )
        predicted = np.insert(predicted[:-1], 0, entry_state)
        entries = predicted[:, None]
        exits, counts = (
            column[:, None] for column in self.run(predicted, chunks, continues)
        )
        while True:
            # State maps identify a state by its column index in the next chunk's entry states.
            state_maps = np.full(exits.shape, -1, np.int32)
            state_maps[-1] = np.arange(exits.shape[1])
            for column in range(exits.shape[1]):
                state_maps[:-1][exits[:-1] == entries[1:, column, None]] = column
            state_maps[entries < 0] = 0
            chunk, column = np.nonzero(state_maps < 0)
            if not len(chunk):
                break
            missing_states = dict(
                zip(predicted[chunk + 1].tolist(), exits[chunk, column].tolist())
            )
            new_entries = np.array(
                [missing_states.get(state, -1) for state in predicted.tolist()],
                np.int32,
            )
            new_entries[chunk + 1] = exits[chunk, column]
            entries = np.column_stack([entries, new_entries])
            exits = np.pad(exits, ((0, 0), (0, 1)))
            counts = np.pad(counts, ((0, 0), (0, 1)))
            rerun = new_entries >= 0
            exits[rerun, -1], counts[rerun, -1] = self.run(
                new_entries[rerun], chunks[rerun], continues[rerun]
            )

        state_maps, counts = compose_prefixes(state_maps, counts)
        return int(exits[-1, state_maps[-1, 0]]), counts[:, 0]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        raw_texts = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        masked = [self.splitter.special.sub(SPECIAL, text) for text in raw_texts]
        padded = [text + END * (CHUNK_SIZE - len(text) % CHUNK_SIZE) for text in masked]
        stream = b"".join(padded)
        continues = np.ones(len(stream), bool)
        continues[self.splitter.piece_starts(stream) - 1] = False
        chunks = np.frombuffer(stream, np.uint8).reshape(-1, CHUNK_SIZE)
        continues = continues.reshape(-1, CHUNK_SIZE)

        state = self.states[0]
        totals = [np.zeros(1, np.int64)]
        for start in range(0, len(chunks), CHUNKS_PER_SCAN):
            if len(self.states) > MAX_STATES:
                self.forget_states()
            chunk_slice = slice(start, start + CHUNKS_PER_SCAN)
            exit_state, counts = self.scan(
                self.state_id(state), chunks[chunk_slice], continues[chunk_slice]
            )
            state = self.states[exit_state]
            totals.append(totals[-1][-1] + counts)
        return np.diff(
            np.concatenate(totals)[np.cumsum([0, *map(len, padded)]) // CHUNK_SIZE]
        )


def count_tokens(
    rows: DataFrame, tokenizer_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of each text without truncation.

    Null and empty texts count as 0. A special token in the text counts as one token, and no BOS or EOS tokens are
    added. Invalid UTF-8 is replaced with U+FFFD. Each row is counted independently, including duplicates.
    """
    # Python workers reuse broadcast values across tasks, so the compiled transitions cached here are reused too.
    broadcast = rows.sparkSession.sparkContext.broadcast(
        {"tables": tuple(load_vocabulary(tokenizer_path))}
    )

    @arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if "counter" not in broadcast.value:
                broadcast.value["counter"] = TokenCounter(
                    Vocabulary(*broadcast.value["tables"])
                )
            for row_slice in slice_texts(texts, CHUNK_SIZE * CHUNKS_PER_SCAN * 7 // 8):
                yield pa.array(broadcast.value["counter"].count(texts[row_slice]))

    return rows.withColumn("n_tokens", n_tokens(make_valid_utf8(text)))


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_path: str | None = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of `limit` tokens."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    texts = repartition_small_scan(documents.select("doc_id", "text"), "doc_id")
    return count_tokens(texts, tokenizer_path).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


# Encoding and decoding


def encode_piece(vocabulary: Vocabulary, piece: bytes) -> bytes:
    """Encode one piece in O(n log n) time and return its token ids packed as 32-bit integers.

    Leaf i of a segment tree holds the rank and position of the pair starting at byte i, and each internal node holds
    the minimum of its children. The root is therefore the leftmost lowest-rank pair. Each merge updates three leaves.
    """
    ranks, no_pair = vocabulary.ranks, sys.maxsize
    # The trailing None is a sentinel for both ends: it follows the last token and, as index -1, precedes the first.
    tokens = [*map(vocabulary.byte_ids.__getitem__, piece), None]
    next_pos = array("i", range(1, len(tokens) + 1))
    prev_pos = array("i", range(-1, len(piece)))

    n_leaves = len(piece)
    tree = array("q", [no_pair]) * n_leaves
    tree.extend(
        ranks[pair] * n_leaves + pos if pair in ranks else no_pair
        for pos, pair in enumerate(pairwise(tokens))
    )
    for node in range(n_leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != no_pair:
        rank, left = divmod(tree[1], n_leaves)
        right = next_pos[left]
        tokens[left], tokens[right] = vocabulary.merged_ids[rank], None
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (right, left, prev_pos[left]) if left else (right, left):
            rank = ranks.get((tokens[pos], tokens[next_pos[pos]]))
            node = n_leaves + pos
            min_value = no_pair if rank is None else rank * n_leaves + pos
            while node and tree[node] != min_value:
                tree[node] = min_value
                if tree[node ^ 1] < min_value:
                    min_value = tree[node ^ 1]
                node >>= 1
    return array("i", [token for token in tokens if token is not None]).tobytes()


class PieceEncoder:
    """A vectorised version of `encode_piece` for batches of short pieces. Each step applies one merge per piece."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.merged_ids = np.array(vocabulary.merged_ids, np.int32)
        self.ranked_pairs = pd.Index(
            [left << 32 | right for left, right in vocabulary.ranks], np.int64
        )

    def leaves(
        self, left: np.ndarray, right: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Pack each pair's rank and position into a uint32. Unmergeable pairs have rank -1, which wraps to sort last."""
        ranks = self.ranked_pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return (ranks * SHORT_PIECE_BYTES + places).astype(np.uint32)

    def merge_side_by_side(self, pieces: pa.Array, n_leaves: int) -> pa.Array:
        """Return the packed ids of pieces shorter than `n_leaves` bytes, merging each in a row padded with -1."""
        data, bounds = flatten_bytes(pieces)
        tokens = np.full(len(pieces) * n_leaves, -1, np.int32)
        tokens[(np.arange(n_leaves) < np.diff(bounds)[:, None]).ravel()] = (
            self.byte_ids[data]
        )
        indices = np.arange(len(tokens))
        next_pos, prev_pos = indices + 1, indices - 1

        trees = np.empty((len(pieces), 2 * n_leaves), np.uint32)
        trees[:, n_leaves:] = self.leaves(
            tokens, np.roll(tokens, -1), indices % n_leaves
        ).reshape(-1, n_leaves)
        for node in range(n_leaves - 1, 0, -1):
            np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1], out=trees[:, node])

        flat_trees = trees.ravel()
        row_starts = indices[::n_leaves]
        while len(
            row_starts := row_starts[
                flat_trees[2 * row_starts + 1]
                < len(self.merged_ids) * SHORT_PIECE_BYTES
            ]
        ):
            ranks, positions = np.divmod(
                flat_trees[2 * row_starts + 1], SHORT_PIECE_BYTES
            )
            left = row_starts + positions
            right = next_pos[left]
            tokens[left], tokens[right] = self.merged_ids[ranks], -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left

            changed = np.concatenate([right, left, prev_pos[left[positions > 0]]])
            positions = changed & (n_leaves - 1)
            tree_offset = 2 * (changed - positions)
            node = n_leaves + positions
            flat_trees[tree_offset + node] = self.leaves(
                tokens[changed], tokens[next_pos[changed]], positions
            )
            for _ in range(n_leaves.bit_length() - 1):
                child, node = tree_offset + node, node >> 1
                flat_trees[tree_offset + node] = np.minimum(
                    flat_trees[child], flat_trees[child ^ 1]
                )

        n_tokens = (tokens >= 0).reshape(-1, n_leaves).sum(axis=1)
        return unflatten_bytes(
            tokens[tokens >= 0], tokens.itemsize * np.append(0, np.cumsum(n_tokens))
        )

    def encode(self, pieces: pa.Array) -> np.ndarray:
        """Return the concatenated token ids of `pieces`, which are deduplicated and bucketed by size for merging."""
        dict_encoded = pieces.dictionary_encode()
        tree_sizes = 2 << np.log2(
            pc.binary_length(dict_encoded.dictionary).to_numpy()
        ).astype(np.int64)
        order = np.argsort(tree_sizes, kind="stable")
        packed = []
        for n_leaves in np.unique(tree_sizes).tolist():
            bucket = dict_encoded.dictionary.filter(tree_sizes == n_leaves)
            if n_leaves <= SHORT_PIECE_BYTES:
                batch_size = LEAVES_PER_BATCH // n_leaves
                for start in range(0, len(bucket), batch_size):
                    packed.append(
                        self.merge_side_by_side(
                            bucket[start : start + batch_size], n_leaves
                        )
                    )
            else:
                long_piece_ids = [
                    encode_piece(self.vocabulary, piece) for piece in bucket.to_pylist()
                ]
                packed.append(pa.array(long_piece_ids, bucket.type))
        ordered_ids = pa.concat_arrays(packed).take(
            np.argsort(order)[dict_encoded.indices.to_numpy()]
        )
        return flatten_bytes(ordered_ids)[0].view(np.int32)


def encode_slices(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Encode batches of texts into arrays of token ids, yielding one small slice at a time."""
    pre_tokenizer = PreTokenizer(vocabulary)
    encoder = PieceEncoder(vocabulary)
    for texts in batches:
        for row_slice in slice_texts(texts, SLICE_BYTES // 4):
            raw_texts = (
                texts[row_slice]
                .cast(pa.large_binary())
                .fill_null(b"")
                .to_numpy(zero_copy_only=False)
            )
            stream = END.join(raw_texts) + END
            special_ids = [
                vocabulary.special_ids[token]
                for token in pre_tokenizer.special.findall(stream)
            ]
            stream = pre_tokenizer.special.sub(SPECIAL, stream)
            ids = encoder.encode(
                unflatten_bytes(
                    stream, np.append(pre_tokenizer.piece_starts(stream), len(stream))
                )
            )

            ends = np.flatnonzero(ids == vocabulary.byte_ids[END[0]])
            ids = np.delete(ids, ends)
            ids[ids == vocabulary.byte_ids[SPECIAL[0]]] = special_ids
            yield pa.ListArray.from_arrays(
                np.append(0, ends - np.arange(len(ends))), ids
            )


def detokenize(id_to_bytes: pa.Array, arrays: pa.Array) -> pa.Array:
    """Decode each array of token ids. The last entry of `id_to_bytes` is empty and is used for null and unknown ids."""
    unknown_id = len(id_to_bytes) - 1
    ids = arrays.flatten().fill_null(unknown_id).to_numpy()
    data, offsets = flatten_bytes(
        id_to_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    bounds = offsets[
        np.append(0, np.cumsum(arrays.value_lengths().fill_null(0)))
    ].tolist()
    return pa.array(
        [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(bounds)
        ],
        pa.utf8(),
    )


def encode_texts(
    rows: DataFrame, tokenizer_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add `token_ids`, the token ids of each text without truncation.

    Null and empty texts give an empty array. A special token in the text is encoded as its id, and no BOS or EOS tokens
    are added. Invalid UTF-8 is replaced with U+FFFD. Each row is encoded independently, including duplicates.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    @arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_slices(vocabulary, batches)

    return rows.withColumn("token_ids", token_ids(make_valid_utf8(text)))


def decode_ids(
    rows: DataFrame, tokenizer_path: str | None = None, ids: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, the text decoded from each array of token ids, including special tokens.

    A null or empty array gives an empty string. Null and unknown ids are skipped, and invalid UTF-8 sequences are
    replaced with U+FFFD.
    """
    id_to_bytes = pa.array(
        [*load_vocabulary(tokenizer_path).spellings, b""], pa.large_binary()
    )

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in batches:
            for row_slice in slice_by_weight(
                arrays.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES // 4
            ):
                yield detokenize(id_to_bytes, arrays[row_slice])

    return rows.withColumn("decoded", decoded(ids))


def encode_and_decode(
    rows: DataFrame, tokenizer_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add a `bpe` struct with `token_ids` as from `encode_texts` and `decoded` as from `decode_ids`.

    Unlike chaining those two functions, this uses one Python worker per task and serialises the ids only once.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    id_to_bytes = pa.array([*vocabulary.spellings, b""], pa.large_binary())

    @arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode_slices(vocabulary, batches):
            yield pa.StructArray.from_arrays(
                [ids, detokenize(id_to_bytes, ids)], ["token_ids", "decoded"]
            )

    return rows.withColumn("bpe", bpe(make_valid_utf8(text)))


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text to audit both steps."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    texts = repartition_small_scan(documents.select("doc_id", "text"), "doc_id")
    return encode_and_decode(texts, tokenizer_path).select(
        "doc_id",
        size("bpe.token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("bpe.token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )
