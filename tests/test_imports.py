"""Tests for importing a graph from a single JSON file. The graph and its invalid variants are synthetic."""

import datetime as dt
import json

import pytest

from drugweave import cli
from drugweave.plans.imports import import_json_graph
from drugweave.sources.folders import Manifest
from tests.support import assert_rows

DAY = dt.date(2020, 1, 3)
ISO_DAY = "2020-01-03T00:00:00.000Z"
TITLE = 'A "b", ]c, }\\ \n𝛽 "links":[{'

DRUG_NODE = {"id": 7, "type": 4, "name": "\u3000Velquorin\\xc3 ", "atccode": " a01"}
JOURNAL_NODE = {
    "id": 2,
    "type": 3,
    "name": " Ward Notes",
    "title": "no field of a journal",
}
DOCUMENT_NODE = {"id": 40, "type": 1, "title": TITLE, "date": ISO_DAY, "base_id": 12}
UNKNOWN_TYPE_NODE = {"id": -1, "type": 9, "name": "no field of an unknown type"}


def link(link_type, node_a, node_b, date=None):
    return {
        "id": "never read",
        "type": link_type,
        "node_a": node_a,
        "node_b": node_b,
        "date": date,
    }


GRAPH = {
    "_seen": [f"{n}_{n}" for n in range(50)],
    "links": [
        link(2, DRUG_NODE, JOURNAL_NODE, ISO_DAY),
        link(1, JOURNAL_NODE, DOCUMENT_NODE),
        link(2, DRUG_NODE, JOURNAL_NODE),
        link(2, DRUG_NODE, DOCUMENT_NODE),
    ],
    "_by_name": {"nodes": [1, 2], "id_state": 999, "a, b": JOURNAL_NODE},
    "id_state": 50,
    "nodes": [DRUG_NODE, JOURNAL_NODE, DOCUMENT_NODE, UNKNOWN_TYPE_NODE],
}


def test_import_preserves_order_across_input_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "100000"})
    documents = [DOCUMENT_NODE | {"id": 100 + n * 7919 % 3000} for n in range(3000)]
    large_graph = {
        "nodes": [*documents, JOURNAL_NODE],
        "links": [link(1, JOURNAL_NODE, document) for document in documents],
    }
    (tmp_path / "graph.json").write_text(json.dumps(large_graph))
    elements_df = import_json_graph(
        spark, f"{tmp_path}/graph.json", f"{tmp_path}/graph"
    )
    expected = [
        ("node", position, node["id"], None)
        for position, node in enumerate(large_graph["nodes"])
    ]
    expected += [
        ("link", position, None, node["id"]) for position, node in enumerate(documents)
    ]
    expected.append(("id_state", 0, 3100, None))
    assert_rows(
        elements_df.select("element", "position", "node_id", "node_b_id"), expected
    )


@pytest.mark.parametrize(
    "text, complaint",
    [
        (None, "FileNotFoundError"),
        ("", "empty"),
        (json.dumps(GRAPH)[:-1], "malformed"),
        (json.dumps(GRAPH)[:-1] + ", }", "malformed"),
        (json.dumps(GRAPH | {"links": {}}), "malformed"),
        ('{"nodes": []}', "is no graph"),
        (
            json.dumps(
                GRAPH | {"nodes": [DRUG_NODE, JOURNAL_NODE, DOCUMENT_NODE, DRUG_NODE]}
            ),
            "Node 7 is repeated",
        ),
        (
            json.dumps(GRAPH | {"nodes": [DRUG_NODE, JOURNAL_NODE]}),
            "2_40 is illegal: missing_node",
        ),
        (
            json.dumps(GRAPH | {"links": [link(1, DRUG_NODE, DOCUMENT_NODE)]}),
            "7_40 is illegal: bad_node_a",
        ),
        (
            json.dumps(
                GRAPH | {"links": [link(2, DRUG_NODE, DOCUMENT_NODE | {"type": 4})]}
            ),
            "7_40 is illegal: bad_node_b",
        ),
    ],
    ids=lambda value: (value or "none")[-12:],
)
def test_invalid_file_exits_with_code_1_and_commits_nothing(
    spark, tmp_path, caplog, text, complaint
):
    if text is not None:
        (tmp_path / "graph.json").write_text(text)
    assert (
        cli.main(
            [
                "import",
                "--json",
                f"{tmp_path}/graph.json",
                "--graph",
                f"{tmp_path}/graph",
            ]
        )
        == 1
    )
    assert complaint in caplog.text.strip().splitlines()[-1]
    assert Manifest(spark, f"{tmp_path}/graph").commit_id is None
