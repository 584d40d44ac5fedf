"""Compare the iterative graph jobs with textbook reference algorithms run on the same links."""

from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest

from drugweave.plans import centrality, connectivity
from tests import brute_force
from tests.support import (
    assert_rows,
    rows_of,
    run_reference_query,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def graph(folder):
    nodes = read_table_rows(folder, "saved_nodes")
    links = run_reference_query(folder, "load_saved_links")
    types = {node[0]: node[1] for node in nodes}
    weights = {node: {} for node in types if types[node] == 4}
    for drug, neighbour, weight in run_reference_query(folder, "drug_neighbours"):
        weights[drug][neighbour] = weight
    return SimpleNamespace(
        types=types,
        adjacent=brute_force.build_adjacency(types, [link[4:6] for link in links]),
        coverage=[link[4:6] for link in links if link[3] == "journal"],
        weights=weights,
        drugs_named=lambda names: [
            node[0] for node in nodes if node[1] == 4 and node[2] in names
        ],
    )


def test_connected_components(spark, folder, graph):
    labels = brute_force.components(graph.adjacent)
    sizes = Counter(labels.values())
    drug_counts = Counter(labels[drug] for drug in graph.weights)
    expected = [
        (node, label, sizes[label], drug_counts[label])
        for node, label in labels.items()
    ]
    assert_rows(connectivity.graph_components(spark, folder), expected)


def test_hop_distances(spark, folder, graph):
    hops = brute_force.distances(
        graph.adjacent, graph.drugs_named(connectivity.START_DRUGS)
    )
    predecessors = {
        node: [other for other in graph.adjacent[node] if hops[other] < n]
        for node, n in hops.items()
    }
    expected = [
        (node, graph.types[node], n, min(predecessors[node], default=None))
        for node, n in hops.items()
    ]
    assert_rows(connectivity.drug_hop_distances(spark, folder), expected)


def test_neighbourhood_estimates(spark, folder, graph):
    estimates = {
        row[:2]: row[2]
        for row in rows_of(centrality.approx_drug_neighbourhoods(spark, folder))
    }
    assert len(estimates) == 3 * len(graph.weights)
    for drug in graph.weights:
        hops = brute_force.distances(graph.adjacent, [drug]).values()
        exact = [sum(n <= limit for n in hops) for limit in (2, 3, 4)]
        estimated = [estimates[drug, limit] for limit in (2, 3, 4)]
        assert estimated == sorted(estimated) == pytest.approx(exact, rel=0.15)


def test_documents_do_not_propagate_sketches_after_second_hop(spark, tmp_path):
    """Ten drugs form a chain via documents that each mention two of them; 3,000 more mention only the first drug."""
    nodes = [(n, 4, f"drug {n}") for n in range(10)] + [
        (n, 1) for n in (*range(10, 19), *range(100, 3100))
    ]
    edges = [(n + step, 10 + n) for n in range(9) for step in (0, 1)] + [
        (0, n) for n in range(100, 3100)
    ]
    folder = write_tables(
        tmp_path,
        saved_nodes=nodes,
        saved_links=[(n, 2, *pair) for n, pair in enumerate(edges)],
    )

    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    shuffle_bytes = []
    for hops in (3, 6):
        bytes_before = get_shuffle_write_bytes()
        estimates = rows_of(
            centrality.approx_drug_neighbourhoods(spark, folder, [hops])
        )
        shuffle_bytes.append(get_shuffle_write_bytes() - bytes_before)
        assert {(9, hops, hops + 1), (5, hops, 2 * hops + 1)} <= set(estimates)
    assert shuffle_bytes[1] < 1.5 * shuffle_bytes[0]


def test_pagerank_matches_closed_form_solution(spark, folder, graph):
    node_index = {node: i for i, node in enumerate(graph.types)}
    n = len(node_index)
    transition_matrix = np.zeros((n, n))
    for node, neighbours in graph.adjacent.items():
        targets = [node_index[other] for other in neighbours or node_index]
        transition_matrix[targets, node_index[node]] = 1 / len(targets)
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n)
    ).tolist()
    expected = [(node, graph.types[node], scores[i]) for node, i in node_index.items()]
    assert_rows(centrality.graph_pagerank(spark, folder), expected, rel_tol=1e-3)


def test_random_walk_with_restart(spark, folder, graph):
    expected = []
    for seed in graph.drugs_named(centrality.WALK_SEED_DRUGS):
        probs = {seed: 1.0}
        for _ in range(10):
            previous_probs, probs = probs, defaultdict(float, {seed: 0.15})
            for node, prob in previous_probs.items():
                targets = graph.adjacent[node] or {node}
                for target in targets:
                    probs[target] += 0.85 * prob / len(targets)
        expected += [
            (seed, node, graph.types[node], probs[node])
            for node in probs
            if graph.types[node] > 2
        ]
    assert_rows(centrality.related_nodes_by_walk(spark, folder), expected)


def test_hits_authority_scores(spark, folder, graph):
    def propagate_scores(scores, edges):
        sums = Counter()
        for source, target in edges:
            sums[target] += scores[source]
        return {node: score / sums.total() for node, score in sums.items()}

    drug_scores = {drug: 1.0 for drug, _ in graph.coverage}
    for _ in range(10):
        journal_scores = propagate_scores(drug_scores, graph.coverage)
        drug_scores = propagate_scores(
            journal_scores, [pair[::-1] for pair in graph.coverage]
        )
    expected = [
        (node, graph.types[node], score)
        for node, score in (drug_scores | journal_scores).items()
    ]
    assert_rows(centrality.journal_drug_authority(spark, folder), expected)


def test_core_numbers(spark, folder, graph):
    expected = [
        (drug, len(graph.weights[drug]), core)
        for drug, core in brute_force.cores(graph.weights).items()
    ]
    assert_rows(connectivity.drug_core_numbers(spark, folder), expected)


def test_label_propagation_communities(spark, folder, graph):
    def choose_next_label(drug, labels):
        votes = Counter({labels[drug]: max(graph.weights[drug].values(), default=0)})
        for neighbour, weight in graph.weights[drug].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    labels = {drug: drug for drug in graph.weights}
    for _ in range(10):
        labels = {drug: choose_next_label(drug, labels) for drug in labels}
    sizes = Counter(labels.values())
    expected = [(drug, label, sizes[label]) for drug, label in labels.items()]
    assert_rows(connectivity.drug_communities(spark, folder), expected)


def test_record_clusters(spark, folder):
    records = {
        row[1]: row[2:4]
        for row in run_reference_query(folder, "clean_text_fields")
        if row[0] == "publication"
    }
    pairs = [
        (a, b)
        for a in records
        for b in records
        if any(x and x == y for x, y in zip(records[a], records[b]))
    ]
    labels = brute_force.components(brute_force.build_adjacency(records, pairs))
    expected = []
    for row_no, cluster in labels.items():
        members = [records[other] for other in labels if labels[other] == cluster]
        expected.append(
            (
                row_no,
                cluster,
                len(members),
                *(len(set(values) - {None}) for values in zip(*members)),
            )
        )
    assert_rows(connectivity.publication_record_clusters(spark, folder), expected)
