"""Compare line deduplication with a brute-force index of all lines and with a reference SQL query."""

import re
from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest

from drugweave.llm import lines
from drugweave.operators import skew
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, read_pairs, write_corpus
from tests.support import assert_rows, get_final_plan

BOILERPLATE_LINE = "This notice has exactly forty characters"


def brute_force(rows):
    def normalize_line(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    ranks_by_line = defaultdict(set)
    ranked = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    for _, rank, doc_lines in ranked:
        for line in doc_lines:
            ranks_by_line[normalize_line(line)].add(rank)
    max_rank_by_line = {
        key: max(ranks)
        for key, ranks in ranks_by_line.items()
        if len(key) >= 40 and len(ranks) >= 5
    }
    for doc_id, rank, doc_lines in ranked:
        retained_lines = [
            line
            for line in doc_lines
            if max_rank_by_line.get(normalize_line(line), rank) == rank
        ]
        yield doc_id, len(doc_lines), len(doc_lines) - len(retained_lines), sha256(
            "\n".join(retained_lines).encode()
        ).hexdigest()


def test_sample_corpus_matches_reference_sql(spark, medium_folder):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{medium_folder}/documents.parquet'"
    )
    expected = connection.sql(lines.COMMON_LINES)
    result = lines.common_lines(spark, medium_folder)
    assert result.columns == expected.columns and any(
        row[2] for row in expected.fetchall()
    )
    assert_rows(result, expected.fetchall())
    assert not re.search(
        "Python|Arrow|Pandas|ShuffleQueryStage", get_final_plan(result)
    )


@pytest.mark.parametrize("bound", [skew.MAX_BROADCAST_ROWS, 3])
def test_edge_cases_match_brute_force(
    spark, tmp_path, small_folder, monkeypatch, bound
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", bound)
    texts = [
        f"{BOILERPLATE_LINE}\n",
        f"\n \t{BOILERPLATE_LINE.upper()}\r\nown",
        f"{BOILERPLATE_LINE}\n\v{BOILERPLATE_LINE}\f",
        f"\xa0{BOILERPLATE_LINE}",
        BOILERPLATE_LINE,
    ]
    texts += [f"{BOILERPLATE_LINE[:39]} \n{'😀' * 39}\n{'😀' * 40}"] * 5
    texts += [
        f"{letter} in only four documents, whatever the case\n" * 3
        for letter in "ÉÉÉÉéééé"
    ]
    texts += [
        "".join(f"{BOILERPLATE_LINE}\n{n}\n" for n in range(100_000)),
        f"{BOILERPLATE_LINE}\nkeeps both\n{BOILERPLATE_LINE}",
    ]
    rows = [
        *read_pairs(small_folder),
        *EDGE_CASE_ROWS,
        *enumerate(texts, start=1000),
        (1002, texts[2]),
        (1002, BOILERPLATE_LINE),
    ]
    rows += [
        (doc_id, random_text("with a null id", 20)) for doc_id in (1, 2, 3, 4, None)
    ]
    assert_rows(
        lines.common_lines(spark, write_corpus(tmp_path, rows)), list(brute_force(rows))
    )


def test_keeps_common_line_in_last_document_and_preserves_other_columns(
    spark, tmp_path
):
    rows = [
        (1, "a\nFooter\nb"),
        (2, " footer"),
        (3, "FOOTER\r\nc\nfooter"),
        (4, None),
        (5, "a\n"),
    ]
    documents = spark.read.parquet(f"{write_corpus(tmp_path, rows)}/documents.parquet")
    documents = documents.withColumns(
        dict.fromkeys(["lines", "dropped", "n_lines", "n_dropped"], documents.source)
    )
    cleaned = lines.drop_common_lines(documents, min_chars=2, min_documents=2)
    assert cleaned.columns == documents.columns
    assert_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped", "dropped"),
        [
            (1, "a\nb", 3, 1, "test"),
            (2, "", 1, 1, "test"),
            (3, rows[2][1], 3, 0, "test"),
            (4, None, 1, 0, "test"),
            (5, "a\n", 2, 0, "test"),
        ],
    )


def test_empty_corpus(spark, tmp_path):
    assert lines.common_lines(spark, write_corpus(tmp_path, [])).collect() == []
