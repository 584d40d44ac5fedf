"""Compare the Jaccard similarity join with a brute-force comparison of all document pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from drugweave.llm import near_duplicates
from drugweave.llm.texts import split_words, hash_word_ngrams
from drugweave.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    random_text,
    read_pairs,
    words_of,
    write_corpus,
)
from tests.support import assert_rows


def brute_force(rows, threshold=0.8):
    shingle_sets = []
    for _, text in rows:
        words = words_of(text)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else {text or ""}
        )
    n_links, labels = [0] * len(rows), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if (
            n_shared / (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
            >= threshold
        ):
            n_links[a] += 1
            n_links[b] += 1
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), doc_label, link_count in zip(rows, labels, n_links):
        member_ids = [row[0] for row, label in zip(rows, labels) if label == doc_label]
        yield doc_id, min(set(member_ids) - {None}, default=None), link_count, len(
            member_ids
        )


def perturb_text(text, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(rng.randint(1, 3)):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows(small_folder):
    base = random_text("base", 120)
    chain = [f"w{n}" for n in range(400)]
    texts = (
        [base] * 40
        + [base.title().replace(" ", ", ")]
        + [perturb_text(base, seed) for seed in range(70)]
    )
    # Adjacent texts in this chain share exactly 80 of 100 shingles; the last pair is just below that threshold.
    texts += [
        " ".join(chain[start : start + 94]) for start in (*range(0, 200, 10), 201)
    ]
    texts += ["one two", "One, two!", "one two three", "la " * 5, "la " * 50]
    return [
        *read_pairs(small_folder),
        *EDGE_CASE_ROWS,
        (None, base),
        *enumerate(texts, start=1000),
    ]


@pytest.mark.parametrize(("threshold", "block_nodes"), [(0.8, 384), (0.6, 9)])
def test_classes_and_link_counts_match_brute_force(
    spark, tmp_path, monkeypatch, rows, threshold, block_nodes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", block_nodes)
    documents = spark.read.parquet(f"{write_corpus(tmp_path, rows)}/documents.parquet")
    joined = near_duplicates.jaccard_join(documents, threshold, block_nodes=block_nodes)
    assert_rows(
        joined.select("doc_id", "class_id", "n_links", "class_size"),
        list(brute_force(rows, threshold)),
    )


@pytest.fixture
def tile_counts(monkeypatch):
    """Record the number of tiles in each pass of a join."""
    counts = []
    original_prune = near_duplicates.prune_candidates

    def prune_spy(tiles, *args):
        counts.append(tiles.count())
        return original_prune(tiles, *args)

    monkeypatch.setattr(near_duplicates, "prune_candidates", prune_spy)
    return counts


def test_classes_without_link_counts_match_brute_force_with_skewed_buckets(
    spark, tmp_path, monkeypatch, tile_counts
):
    # All texts share most of their words, so they collide in the same buckets. Only each text and its
    # suffixed copy are linked, as are the perturbed copies of the passage.
    passage = random_text("passage", 100)
    texts = [
        f"{passage} {random_text(n, 22)}{suffix}"
        for n in range(40)
        for suffix in ("", " twin")
    ]
    texts += [perturb_text(passage, seed) for seed in range(30)]
    rows = list(enumerate(texts))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 4)
    documents = spark.read.parquet(f"{write_corpus(tmp_path, rows)}/documents.parquet")
    joined = near_duplicates.jaccard_join(documents, block_nodes=4, count_links=False)
    expected = [
        (doc_id, class_id, None, size)
        for doc_id, class_id, _, size in brute_force(rows)
    ]
    assert_rows(joined.select("doc_id", "class_id", "n_links", "class_size"), expected)
    assert len(tile_counts) == 2


def test_tile_count_scales_linearly_with_class_size(spark, tile_counts):
    text = random_text("common", 600)
    for n_copies in (150, 600):
        documents = spark.createDataFrame(
            [(n, perturb_text(text, n)) for n in range(n_copies)],
            "doc_id long, text string",
        )
        joined = near_duplicates.jaccard_join(
            documents, block_nodes=10, count_links=False
        )
        assert_rows(joined.select("class_id", "class_size"), [(0, n_copies)] * n_copies)
    small_class_tiles, large_class_tiles = tile_counts
    assert large_class_tiles < 5 * small_class_tiles


def test_deduplication_keeps_one_row_per_class(spark, tmp_path):
    text = random_text(1, 300)
    duplicate = random_text(2, 50)
    other = random_text(3, 50)
    rows = [
        (5, text),
        (3, perturb_text(text, 1)),
        (None, text),
        (7, duplicate),
        (7, duplicate),
        (7, other),
        (8, None),
        (9, ""),
    ]
    documents = spark.read.parquet(f"{write_corpus(tmp_path, rows)}/documents.parquet")
    deduplicated = near_duplicates.drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [rows[1], (7, duplicate), (7, other), (8, None)],
    )


def test_min_required_matches_is_where_posterior_reaches_tolerance():
    similarity = np.linspace(0, 1, 200_001)
    min_matches = near_duplicates.min_required_matches(64, 0.8, 1e-4)
    for matches in (min_matches - 1, min_matches):
        likelihood = similarity**matches * (1 - similarity) ** (64 - matches)
        assert (likelihood[similarity >= 0.8].sum() / likelihood.sum() >= 1e-4) == (
            matches == min_matches
        )


def test_pruning_drops_pairs_that_only_share_a_passage():
    passage = random_text("passage", 60)
    texts = [f"{passage} {random_text(n, 90)}" for n in range(30)]
    hashes = hash_word_ngrams(
        split_words(pa.array([*texts, f"{texts[4]} and more"])), 5
    )
    min_matches = [
        near_duplicates.min_required_matches(n, 0.8, 1e-7) for n in range(16, 129, 16)
    ]
    left, right = near_duplicates.find_candidate_pairs(
        near_duplicates.compute_minhash_signatures(*hashes, 128), 31, 0, min_matches
    )
    assert list(zip(left, right)) == [(4, 30)]


def test_empty_corpus(spark, tmp_path):
    assert (
        near_duplicates.near_duplicate_classes(
            spark, write_corpus(tmp_path, [])
        ).collect()
        == []
    )
