"""Check that every job with a reference SQL query returns the same result as that query in DuckDB."""

import re
from collections import Counter
from pathlib import Path

import pytest

from drugweave.cli import JOBS
from drugweave.plans.reports import journals_to_follow
from tests.support import (
    REFERENCE_QUERIES,
    assert_rows,
    run_sql,
    run_reference_query,
    write_tables,
)

JOBS_WITH_REFERENCE_SQL = sorted(set(JOBS) & set(REFERENCE_QUERIES))


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_query(spark, folder, no_checkpoint_dir, name):
    result_df = JOBS[name](spark, folder)
    expected_columns, expected_rows = run_sql(folder, REFERENCE_QUERIES[name])
    assert result_df.columns == expected_columns
    assert_rows(result_df, expected_rows)


def test_every_reference_query_returns_rows_on_edge_case_tables(odd_folder):
    assert [
        name
        for name in JOBS_WITH_REFERENCE_SQL
        if not run_reference_query(odd_folder, name)
    ] == []


def test_long_title_is_fully_indexed(spark, tmp_path):
    title = " ".join(f"w{position % 700}" for position in range(1000)) + " last"
    folder = write_tables(
        tmp_path, raw_publications=[(0, None, title), (1, None, "w1 last w1")]
    )
    assert_rows(
        JOBS["title_word_index"](spark, folder),
        run_reference_query(folder, "title_word_index"),
    )


def test_every_job_is_documented():
    text = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^### (\w+)", text, re.MULTILINE)) == sorted(JOBS)


def test_journals_to_follow_matches_greedy_set_cover(spark, folder):
    pairs = [row[:2] for row in run_reference_query(folder, "journal_mentions")]
    covered, expected = set(), []
    while len(expected) < 10 and (
        gains := Counter(journal for drug, journal in pairs if drug not in covered)
    ):
        best_journal = min(gains, key=lambda journal: (-gains[journal], journal))
        covered |= {drug for drug, journal in pairs if journal == best_journal}
        expected.append(
            (len(expected) + 1, best_journal, gains[best_journal], len(covered))
        )
    assert_rows(journals_to_follow(spark, folder), expected)


def test_journals_to_follow_prefers_marginal_gain_over_total_coverage(spark, tmp_path):
    titles = {"broad": "abcd", "copycat": "abc", "narrow": "e", None: "fghijk"}
    folder = write_tables(
        tmp_path,
        raw_drugs=[(row_no, None, name) for row_no, name in enumerate("abcdefghijk")],
        raw_publications=[
            (row_no, None, titles[journal], None, journal)
            for row_no, journal in enumerate(titles)
        ],
    )
    assert_rows(
        journals_to_follow(spark, folder), [(1, "broad", 4, 4), (2, "narrow", 1, 5)]
    )
