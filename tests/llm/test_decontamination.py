"""Compare the suffix automaton with a brute-force n-gram lookup over all benchmark items."""

from collections import defaultdict
from difflib import SequenceMatcher
from hashlib import sha256

from drugweave.llm.decontamination import (
    benchmark_contamination,
    find_benchmark_overlap,
    remove_benchmark_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    random_text,
    read_pairs,
    words_of,
    write_corpus,
)
from tests.support import assert_rows


def brute_force(rows, items, get_ngram_size=lambda n_words: min(n_words, 10)):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(len(words) - get_ngram_size(len(words)) + 1 if words else 0):
            ngram_index[tuple(words[start : start + get_ngram_size(len(words))])].add(
                item_id
            )
    for doc_id, text in rows:
        words, hit_positions, matched_ids = words_of(text), set(), set()
        for ngram_size in set(map(len, ngram_index)):
            for start, ngram in enumerate(
                zip(*(words[shift:] for shift in range(ngram_size)))
            ):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids |= ngram_index[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def test_hit_counts_and_item_ids_match_brute_force(spark, tmp_path, small_folder):
    items = read_pairs(small_folder, "benchmark")
    items += [(1000, None), (1001, "?!"), (1002, "漢字 😀"), (None, "zero")]
    items += [(9, random_text("repeated row", 30)), items[0]]
    rows = [
        *read_pairs(small_folder),
        *EDGE_CASE_ROWS,
        (950, f"{items[9][1].upper()}, {items[10][1]}"),
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(matched_ids),
            sha256(",".join(matched_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, matched_ids in brute_force(rows, items)
    ]
    assert sum(row[-1] for row in expected) > 4
    assert_rows(
        benchmark_contamination(spark, write_corpus(tmp_path, rows, items)).drop(
            "longest_match"
        ),
        expected,
    )


def test_sharded_benchmark_with_similar_items_and_coverage_threshold(spark):
    items = [
        (n, " ".join(random_text(n, 5 + n % 6, "a b").replace(" ", "")))
        for n in range(40)
    ]
    rows = [
        (
            n,
            " ".join(
                random_text(f"document {n}", 12, "a b a b a b c").replace(" ", "")
            ),
        )
        for n in range(150)
    ]
    result = find_benchmark_overlap(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1),
        spark.createDataFrame(items, "item_id bigint, text string").coalesce(1),
        min_words=9,
        item_coverage=0.5,
        max_shard_bytes=700,
    )
    expected_longest = [
        max(
            SequenceMatcher(None, text.split(), item.split(), False)
            .find_longest_match()
            .size
            for _, item in items
        )
        for _, text in rows
    ]
    expected = list(
        brute_force(rows, items, lambda n_words: min((n_words + 1) // 2, 9))
    )
    overlaps = [row.overlap for row in result.orderBy("doc_id").collect()]
    assert [
        (n, overlap.n_words, overlap.n_hit, overlap.item_ids)
        for n, overlap in enumerate(overlaps)
    ] == expected
    assert [overlap.longest_match for overlap in overlaps] == expected_longest


def test_removes_passages_and_drops_heavily_contaminated_documents(spark, tmp_path):
    item = random_text("item", 12)
    before = random_text("before", 20)
    after = random_text("after", 20)
    nine_words = " ".join(item.split()[:9])
    rows = [
        (1, f"{before} ({item.title()}) {after}"),
        (2, f"so {item}"),
        (3, nine_words),
        (4, None),
        (5, ""),
    ]
    folder = write_corpus(tmp_path, rows, [(1, item)])
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    cleaned = remove_benchmark_passages(
        documents, spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    assert cleaned.dtypes == documents.dtypes
    assert_rows(
        cleaned.select("doc_id", "text"), [(1, f"{before} () {after}"), *rows[2:]]
    )


def test_empty_benchmark(spark, tmp_path):
    result = benchmark_contamination(
        spark, write_corpus(tmp_path, [(1, "two words"), (2, None)])
    )
    assert_rows(
        result.select("doc_id", "n_words", "contaminated"),
        [(1, 2, False), (2, 0, False)],
    )


def test_empty_corpus(spark, tmp_path):
    assert (
        benchmark_contamination(
            spark, write_corpus(tmp_path, [], [(1, "an item")])
        ).collect()
        == []
    )
