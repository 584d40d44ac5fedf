"""Compare the distributed algorithms with naive implementations on small inputs spread over many partitions."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    md5,
    nullif,
    substring,
    when,
    xxhash64,
)

from drugweave.operators import matching, skew
from drugweave.plans import affinity, connectivity, search
from tests import brute_force
from tests.support import assert_rows, rows_of


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(autouse=True)
def many_partitions(settings):
    """Disable AQE partition coalescing so that small tables span several partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_salted_join_does_not_drop_or_duplicate_rows(spark, rng):
    left, right = (
        [(rng.choice([0, 0, 0, 1, 2, rng.randint(3, 30)]), i) for i in range(90)]
        for _ in range(2)
    )
    input_dfs = spark.createDataFrame(left, "key int, a int"), spark.createDataFrame(
        right, "key int, b int"
    )
    joined_df = skew.salted_join(*input_dfs, ["key"], rows_per_salt=4)
    assert_rows(
        joined_df,
        [(key, a, b) for key, a in left for right_key, b in right if key == right_key],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "bound, n_words",
    [(1000, 8), (0, 8), (0, 1)],
    ids=["broadcast", "filtered", "too_full"],
)
def test_join_wide_rows_matches_plain_join_for_every_strategy(
    spark, monkeypatch, how, bound, n_words
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", bound)
    monkeypatch.setattr(skew, "FILTER_WORDS", n_words)
    key = nullif(col("id") % 300, lit(9)).alias("key")
    left_df = spark.range(0, 400, 1, 2).select(col("id").alias("filter_word"), key)
    right_df = spark.range(0, 360, 3, 2).select(
        key.cast("int"), col("id").alias("filter_bits")
    )
    joined_df = skew.join_wide_rows(left_df, right_df, ["key"], how, 120)
    expected_df = left_df.join(right_df, "key", how)
    assert joined_df.dtypes == expected_df.dtypes
    assert_rows(joined_df, rows_of(expected_df))


def test_unmatched_rows_bypass_shuffle(spark, monkeypatch, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "FILTER_WORDS", 1000)

    def count_shuffled_rows(plan):
        child_total = sum(
            count_shuffled_rows(plan.children().apply(index))
            for index in range(plan.children().size())
        )
        return child_total + (
            plan.nodeName() == "Exchange"
            and plan.metrics().apply("shuffleRecordsWritten").value()
        )

    joined_df = skew.join_wide_rows(
        spark.range(40_000), spark.range(0, 40_000, 10), ["id"], "left", 4000
    )
    assert len(joined_df.collect()) == 40_000
    assert (
        2 * 4000
        <= count_shuffled_rows(joined_df._jdf.queryExecution().executedPlan())
        < 2 * 4000 + 0.02 * 36_000
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(200_000).select(xxhash64("id").alias("anchor"))
    bloom_filter = matching._build_bloom_filter(
        hashes_df.filter(col("id") < 50_000), 15
    )
    probes = hashes_df.toArrow()[0].to_numpy()
    hits = bloom_filter[matching._top_bits(probes, 15)] & matching._bloom_bits(
        probes
    ) == matching._bloom_bits(probes)
    assert hits[:50_000].all()
    assert hits.sum() < 50_500


def test_large_name_list_with_common_words_matches_automaton_with_few_candidates(
    spark, monkeypatch
):
    def make_name(id_col):
        code = substring(md5(id_col.cast("string")), 1, 7)
        variants = [
            concat(lit("chronic pain factor "), code),
            concat(code, lit(" in children")),
            code,
        ]
        return array(*variants)[(id_col % 3).cast("int")]

    drugs_df = spark.range(500_000).select(make_name(col("id")).alias("name"))
    title = concat_ws(
        " ",
        lit("a chronic pain factor in children:"),
        make_name(col("id") * 37),
        make_name(col("id")),
    )
    titles_df = spark.range(20_000).withColumn("title", title)
    join_rows = rows_of(matching.tag_drugs(titles_df, drugs_df, ["id"]))
    monkeypatch.setattr(matching, "MAX_LIST_BYTES", 1 << 30)
    assert_rows(
        matching.tag_drugs(titles_df.coalesce(1), drugs_df, ["id"], max_names=500_000),
        join_rows,
    )

    title_bytes_df = titles_df.select("id", col("title").cast("binary").alias("bytes"))
    patterns_df = drugs_df.select(col("name").cast("binary").alias("piece"))
    n_candidates = matching.find_candidate_positions(
        title_bytes_df, patterns_df
    ).count()
    n_mentions = sum(len(row[-1]) for row in join_rows)
    assert 30_000 < n_mentions <= n_candidates < 3 * n_mentions


def test_row_numbers_are_consecutive(spark, rng):
    values = rng.sample(range(-(10**12), 10**12), 500)
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    assert_rows(
        skew.with_row_number(df, ["value"], start=7),
        [(value, i) for i, value in enumerate(sorted(values), 7)],
    )
    assert_rows(skew.with_row_number(df.limit(0), ["value"], start=7), [])


def test_ties_share_a_rank(spark, rng):
    rows = [
        (rng.randint(1, 3), rng.choice([0, 3, 9, 10, 11, 99, 10**4, 10**15]))
        for _ in range(60)
    ]
    df = spark.createDataFrame(rows, "year int, n bigint")
    assert_rows(
        skew.with_rank(df, "n"),
        [(year, n, 1 + sum(m > n for _, m in rows)) for year, n in rows],
    )
    expected_by_year = [
        (year, n, 1 + sum(m > n for other_year, m in rows if other_year == year))
        for year, n in rows
    ]
    assert_rows(skew.with_rank(df, "n", ["year"]), expected_by_year)


@pytest.mark.parametrize(
    "max_names", [matching.MAX_NAMES, 5], ids=["automaton", "joins"]
)
def test_tag_drugs_finds_overlapping_terms(spark, rng, max_names):
    texts = [
        "".join(rng.choices("aab é𝛽%\0", k=rng.randint(0, 40))) for _ in range(200)
    ] + [None, "b" * 20_000 + "end"]
    terms = [
        text[rng.randrange(10) :][: rng.randint(1, 20)] for text in texts[:120]
    ] + ["a", "a", "bend", "", None]
    drugs_df = spark.createDataFrame([(term,) for term in terms], "name string")
    titles_df = spark.createDataFrame(list(enumerate(texts)), "id int, title string")
    tagged_df = matching.tag_drugs(titles_df, drugs_df, ["id"], max_names)
    expected = [
        (i, text, sorted({t for t in terms if t and t in (text or "")}))
        for i, text in enumerate(texts)
    ]
    assert_rows(tagged_df, expected)


@pytest.mark.parametrize(
    "terms", [[], ["ab" * matching.MAX_NAME_BYTES]], ids=["none", "overlong"]
)
def test_tag_drugs_handles_empty_list_and_overlong_term(spark, terms):
    drugs_df = spark.createDataFrame([(term,) for term in terms], "name string")
    titles_df = spark.createDataFrame(
        [(1, "ab" * 600), (2, "ab" * 500)], "id int, title string"
    )
    assert_rows(
        matching.tag_drugs(titles_df, drugs_df, ["id"]).drop("title"),
        [(1, terms), (2, [])],
    )


def test_tag_drugs_finds_overlong_and_short_terms_together(spark):
    overlong_term = "ab" * matching.MAX_NAME_BYTES
    drugs_df = spark.createDataFrame([("b",), (overlong_term,), ("a",)], "name string")
    titles_df = spark.createDataFrame(
        [(1, "ab" * 600), (2, "b"), (3, None)], "id int, title string"
    )
    expected = [(1, ["a", overlong_term, "b"]), (2, ["b"]), (3, [])]
    assert_rows(matching.tag_drugs(titles_df, drugs_df, ["id"]).drop("title"), expected)


def test_edit_distance_counts_characters_not_bytes(spark):
    candidates = ["a𝛽cd", "acd", "a𝛽𝛽cd", "aécd", "a𝛽cde", "𝛽acd", "a𝛽", "a" * 50_000]
    pairs_df = matching.find_one_edit_pairs(
        spark.createDataFrame([(word,) for word in candidates], "word string"),
        spark.createDataFrame([("a𝛽cd",)], "name string"),
    )
    assert_rows(pairs_df, [(word, "a𝛽cd") for word in candidates[1:5]])


def test_pair_counts_for_basket_split_across_tasks(spark):
    baskets = [list(range(150)), list(range(0, 130, 2)), [1, 2], [1, 2], [5], []]
    baskets_df = spark.createDataFrame(
        [(items,) for items in baskets], "drugs array<int>"
    )
    pairs_df = affinity.count_drug_pairs(baskets_df.withColumn("n", lit(1)), ["n"])
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert_rows(pairs_df, [(*pair, n) for pair, n in counts.items()])


def test_frequent_itemsets(spark, rng):
    baskets = [
        (sorted(rng.sample(range(12), rng.randint(1, 8))), rng.randint(1, 3))
        for _ in range(60)
    ]
    counts = Counter()
    for items, weight in baskets:
        counts.update(
            {
                subset: weight
                for size in (2, 3, 4)
                for subset in combinations(items, size)
            }
        )
    itemsets_df = affinity.find_frequent_itemsets(
        spark.createDataFrame(baskets, "drugs array<int>, n_documents int"), 9, 4
    )
    assert_rows(
        itemsets_df,
        [(subset, support) for subset, support in counts.items() if support >= 9],
    )


def test_top_k_overlaps_across_tiles_and_tasks(spark, rng):
    groups = {
        item: {0, *rng.sample(range(40), rng.randint(0, 12))} for item in range(37)
    }
    excluded_pairs = {(rng.randrange(37), rng.randrange(37)) for _ in range(200)}
    expected = []
    for item, item_groups in groups.items():
        candidates = (
            other
            for other in groups
            if other != item and (item, other) not in excluded_pairs
        )
        ranked = sorted(
            (-len(item_groups & groups[other]), other) for other in candidates
        )
        expected += [
            (item, other, -n, rank)
            for rank, (n, other) in enumerate(ranked[:3], 1)
            if -n >= 2
        ]
    rows = [(item, group) for item in groups for group in groups[item]]
    members_df = spark.createDataFrame(rows, "item bigint, group int")
    excluded_df = spark.createDataFrame(
        list(excluded_pairs), "item bigint, other bigint"
    )
    assert_rows(
        affinity.find_top_k_overlaps(
            members_df, 3, 2, excluded_df, tile_size=16, lists_per_task=40
        ),
        expected,
    )


def make_similar_sets(rng, n_sets, sizes):
    """Generate groups of near-duplicate sets, all of which contain the item 0."""
    sets = []
    while len(sets) < n_sets:
        base = rng.sample(range(-50_000, 50_000, 700), rng.choice(sizes))
        sets += [{0, *base[rng.randint(0, len(base) // 3) :]} for _ in range(4)]
    return sets


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(4, 5)])
def test_similarity_join_finds_all_pairs_meeting_jaccard_threshold(
    spark, rng, threshold
):
    sets = make_similar_sets(rng, 160, [1, 3, 4, 5, 9, 14, 40, 47, 55, 90])
    similar_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    sets_df = spark.createDataFrame(
        [(i, list(items)) for i, items in enumerate(sets)],
        "id bigint, items array<bigint>",
    )
    members_df = sets_df.select(col("id").alias("set"), explode("items").alias("item"))
    expected = [row for row in similar_pairs if min(len(sets[i]) for i in row[:2]) >= 3]
    assert_rows(affinity.find_similar_sets(members_df, threshold, 3), expected)

    cross_source_pairs = [
        (*sorted((a, b), key=lambda i: i % 2), overlap / union)
        for a, b, overlap, union in similar_pairs
        if (a + b) % 2
    ]
    source = when(col("id") % 2 == 0, "clinical_trial").otherwise("publication")
    titles_df = sets_df.select(
        source.alias("source"), col("id").alias("row_no"), col("items").alias("words")
    )
    for n_ranked in (10, 140, 1000):
        assert_rows(
            search.find_similar_titles(titles_df, threshold, n_ranked),
            cross_source_pairs,
        )


def test_connected_components_on_chains_and_hubs(spark, rng):
    shuffled_ids = rng.sample(range(1000, 1060), 60)
    edges = (
        [(i, i + 1) for i in range(60)]
        + list(zip(shuffled_ids, shuffled_ids[1:]))
        + [(-5, -i) for i in range(5, 300)]
    )
    labels_df = connectivity.connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    nodes = {node for edge in edges for node in edge}
    assert_rows(
        labels_df,
        brute_force.components(brute_force.build_adjacency(nodes, edges)).items(),
    )


def test_coalesce_batches_bounds_chunk_size():
    batches = pa.table({"src": range(95)}).to_batches(max_chunksize=10)
    assert [
        chunk.num_rows
        for chunk in connectivity.coalesce_batches(iter(batches), size=30)
    ] == [30, 30, 30, 5]


@pytest.fixture
def chained(spark, rng, settings):
    """Build a clique around node 0 with an attached cycle, path and triangle strip, each hundreds of edges long."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    ids = rng.sample(range(10, 10_000), 1200)
    cycle = [0, *ids[:401], 0]
    path = [1, *ids[401:800]]
    strip = [2, *ids[800:]]
    links = [
        *combinations(range(6), 2),
        *pairwise(cycle),
        *pairwise(path),
        *pairwise(strip),
        *zip(strip, strip[2:]),
    ]
    edges_df = spark.createDataFrame(
        links + [link[::-1] for link in links], "src bigint, dst bigint"
    ).checkpoint()
    return edges_df, brute_force.build_adjacency([*range(6), *ids], links)


def test_hop_distances_on_long_chains(spark, chained):
    edges_df, adjacency = chained
    hops = brute_force.distances(adjacency, [0])
    predecessors = {
        node: [other for other in adjacency[node] if hops[other] < n]
        for node, n in hops.items()
    }
    expected = [
        (node, min(predecessors[node], default=None), n) for node, n in hops.items()
    ]
    assert_rows(
        connectivity.compute_hop_distances(spark.range(1), edges_df, plain_levels=2),
        expected,
    )


def test_core_numbers_on_long_chains(chained):
    edges_df, adjacency = chained
    assert_rows(
        connectivity.compute_core_numbers(edges_df, plain_steps=5),
        brute_force.cores(adjacency).items(),
    )
