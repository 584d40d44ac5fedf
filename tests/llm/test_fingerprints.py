"""Compare chunking with a byte-by-byte gear hash, and check containment scores against known edits."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, length, substring

from drugweave.llm.fingerprints import (
    GEAR_TABLE,
    chunk_texts,
    compare_texts,
    containment,
    fingerprint,
    with_next_text,
    write_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, read_pairs, write_corpus
from tests.support import assert_rows


def brute_force(content, target_size):
    gear = GEAR_TABLE.tolist()
    chunks = []
    start = 0
    rolling_hash = 0
    for end, byte in enumerate(content, start=1):
        rolling_hash = (2 * rolling_hash + gear[byte]) % 65536
        size = end - start
        threshold = (
            0
            if size < target_size // 4
            else (
                65536 // target_size // 4
                if size < target_size
                else 65536 // target_size * 4
            )
        )
        if rolling_hash < threshold or size == 4 * target_size or end == len(content):
            chunks.append(content[start:end])
            start, rolling_hash = end, 0
    return chunks


@pytest.mark.parametrize("usual", [64, 512])
def test_chunks_match_brute_force(usual):
    texts = (
        [text for _, text in EDGE_CASE_ROWS]
        + ["a" * 5000]
        + [random_text(n, n) for n in range(80)]
    )
    assert list(chunk_texts(pa.array(texts), usual)) == [
        brute_force((text or "").encode(), usual) for text in texts
    ]


def test_containment_measures_overlap_regardless_of_offset(spark):
    text = random_text(1, 3000)
    other = random_text(2, 3000)
    cases = [
        (text, text, 1.0),
        (text, f"A few words in front. {text} {other}", pytest.approx(1.0, abs=0.03)),
        (text, other[:777] + text[len(text) // 2 :], pytest.approx(0.5, abs=0.03)),
        (text, other, 0.0),
        (None, "", 1.0),
        ("", text, 0.0),
        (text, None, 0.0),
    ]
    pairs = spark.createDataFrame(
        [case[:2] for case in cases], "own string, other string"
    ).coalesce(1)
    scores = pairs.select(containment(fingerprint("own"), fingerprint("other")))
    assert [score for (score,) in scores.collect()] == [case[2] for case in cases]


def compute_containment(text, other_text):
    chunks, other_chunks = (
        set(brute_force(value.encode(), 64)) for value in (text, other_text)
    )
    return (
        sum(map(len, chunks & other_chunks)) / sum(map(len, chunks))
        if chunks
        else float(not other_chunks)
    )


def test_similarity_to_next_and_revised_text_matches_brute_force(
    spark, tmp_path, small_folder
):
    rows = [
        *sorted(read_pairs(small_folder)),
        *EDGE_CASE_ROWS[:5],
        (950, random_text(1, 300)),
        (951, random_text(1, 200)),
    ]
    rows.append((None, "no id comes last"))
    texts = [text or "" for _, text in rows]
    expected = [
        (
            doc_id,
            len(text),
            compute_containment(text, next_text),
            compute_containment(text, text[:200] + next_text),
        )
        for (doc_id, _), text, next_text in zip(rows, texts, texts[1:] + texts[:1])
    ]
    documents = with_next_text(
        spark.read.parquet(f"{write_corpus(tmp_path, rows)}/documents.parquet")
    )
    revised = documents.withColumn(
        "revised_text", concat(substring("text", 1, 200), "next_text")
    )
    compared = compare_texts(revised, ["next", "revised"])
    assert_rows(
        compared.select("doc_id", "n_chars", "near_next", "near_revised"), expected
    )


def test_fingerprints_do_not_depend_on_adjacent_rows(spark):
    texts = [random_text(1, 50), "x", random_text(1, 50), None, ""]
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    first, other, duplicate, null, empty = (
        digest for (digest,) in df.select(fingerprint("text")).collect()
    )
    assert first == duplicate != other and null == empty == ""


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["none", "odd"])
def test_writes_all_distinct_chunks_for_every_row(spark, tmp_path, rows):
    write_fingerprints(spark, write_corpus(tmp_path, rows), f"{tmp_path}/fingerprints")
    written = spark.read.parquet(f"{tmp_path}/fingerprints").select(
        "doc_id", length("fingerprint")
    )
    assert_rows(
        written,
        [
            (doc_id, 20 * len(set(brute_force((text or "").encode(), 64))))
            for doc_id, text in rows
        ],
    )
