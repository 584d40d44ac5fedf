"""Compare token counting, encoding and decoding with the `tokenizers` library."""

import json
import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from drugweave.llm import tokens
from tests.llm.corpus import EDGE_CASE_ROWS, read_pairs, write_corpus
from tests.support import assert_rows

# Contractions, whitespace variants, a special token and its fragments, and letters from very recent Unicode versions.
FRAGMENTS = [
    *"'stmdrvel1!=é漢😀 \n\t\x00\x1c\x85\xa0\u3000\u0558\u088f\u0301",
    "re",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.load_vocabulary()


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, small_folder, vocabulary):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [
        b"".join(rng.choices(vocabulary.spellings, k=9)).decode(errors="ignore")
        for _ in range(1000)
    ]
    texts += [text.replace(" ", "") for text in texts[-1000:]]
    texts += [
        "a" * 20_001,
        "x" + "=" * 9001,
        " " * 3000 + "a",
        "".join(rng.choices("acgt", k=9000)),
    ]
    rows = [*EDGE_CASE_ROWS, *read_pairs(small_folder), *enumerate(texts, start=1000)]
    return write_corpus(tmp_path_factory.mktemp("tokens"), rows)


@pytest.fixture(scope="module")
def encoded(corpus, library):
    rows = [(doc_id, text or "") for doc_id, text in read_pairs(corpus)]
    return [
        (doc_id, text, library.encode(text, add_special_tokens=False).ids)
        for doc_id, text in rows
    ]


def test_token_counts_match_reference_tokenizer(spark, corpus, encoded):
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in encoded
    ]
    assert_rows(tokens.token_counts(spark, corpus), expected)


def test_token_ids_match_reference_tokenizer_and_round_trip(spark, corpus, encoded):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in encoded
    ]
    assert_rows(tokens.bpe_round_trip(spark, corpus), expected)


def test_state_eviction_and_table_resizing_do_not_change_counts(
    monkeypatch, vocabulary, encoded
):
    monkeypatch.setattr(tokens, "MAX_STATES", 50)
    monkeypatch.setattr(tokens, "CHUNKS_PER_SCAN", 30)
    counter = tokens.TokenCounter(vocabulary)
    counter.forget_transitions(4)
    samples = [(text, ids) for _, text, ids in encoded if 8500 < len(text) < 10_000]
    assert counter.count(pa.array([text for text, _ in samples])).tolist() == [
        len(ids) for _, ids in samples
    ]


def test_prefix_scan_matches_sequential_chunk_processing():
    rng = np.random.default_rng(1)
    exit_states, counts = rng.integers(5, size=(2, 37, 5))
    scanned_states, scanned_counts = tokens.compose_prefixes(exit_states, counts)
    states, totals = np.arange(5), np.zeros(5, int)
    for chunk in range(37):
        states, totals = exit_states[chunk, states], totals + counts[chunk, states]
        assert (scanned_states[chunk].tolist(), scanned_counts[chunk].tolist()) == (
            states.tolist(),
            totals.tolist(),
        )


def test_decodes_malformed_sequences_and_unknown_ids(spark, library):
    rng = random.Random(2)
    id_sequences = [rng.choices([*range(256), 50256, 70_000], k=8) for _ in range(300)]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None, [], [None, -1, 64]]],
        "token_ids array<int>",
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ] + ["", "", "a"]
    assert [
        row.decoded for row in tokens.decode_ids(df.coalesce(1)).collect()
    ] == expected


def test_invalid_utf8_is_read_as_replacement_characters(spark, library):
    df = spark.createDataFrame([(b"a\xff\xfeb",)], "text binary").coalesce(1)
    df = df.withColumn("text", df.text.cast("string"))
    assert (
        tokens.encode_texts(df).first().token_ids
        == library.encode("a\ufffd\ufffdb").ids
    )


def test_rejects_unsupported_tokenizer(tmp_path, library):
    config = json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        tokens.load_vocabulary(str(tmp_path / "lower.json"))


@pytest.mark.parametrize("job", [tokens.token_counts, tokens.bpe_round_trip])
def test_empty_corpus(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).collect() == []
