"""Compare sketch estimates with exact counts, on the input tables and on data large enough to force approximation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from drugweave.plans import estimates
from tests.support import (
    assert_rows,
    rows_of,
    run_reference_query,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def mentions(folder):
    return [
        (drug, date, journal)
        for drug, _, _, date, journal in run_reference_query(
            folder, "document_mentions"
        )
        if journal
    ]


def assert_estimates_close(rows, values_by_key):
    """Check the exact counts and distinct-count estimates in `(*key, count, estimate)` rows against `values_by_key`."""
    assert sorted(row[:-1] for row in rows) == sorted(
        (*key, len(values)) for key, values in values_by_key.items()
    )
    for *key, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(values_by_key[tuple(key)])), rel=0.05, abs=1
        )


def test_journal_ranking(spark, folder, mentions):
    drugs_by_journal = defaultdict(list)
    for drug, _, journal in mentions:
        drugs_by_journal[(journal,)].append(drug)
    rows = rows_of(estimates.approx_journal_ranking(spark, folder))
    assert_estimates_close([row[:3] for row in rows], drugs_by_journal)
    assert all(row[3] == 1 + sum(other[2] > row[2] for other in rows) for row in rows)


def test_reach_rollup(spark, folder, mentions):
    journals_by_key = defaultdict(list)
    for drug, date, journal in mentions:
        for period in [f"{date.year:04d}", "all"] if date else []:
            journals_by_key[drug, period].append(journal)
    assert_estimates_close(
        rows_of(estimates.approx_drug_reach_rollup(spark, folder)), journals_by_key
    )


def test_sketch_size_is_bounded_at_high_cardinality(spark, tmp_path):
    publications = [
        (i, None, f"d {i}", f"2020-0{i % 7 + 1}-01", str(i % 100_000))
        for i in range(300_000)
    ]
    folder = write_tables(
        tmp_path, raw_drugs=[(0, None, "d")], raw_publications=publications
    )
    reach = rows_of(
        estimates.approx_drug_reach_rollup(spark, folder, f"{tmp_path}/summaries")
    )
    assert (
        spark.read.parquet(f"{tmp_path}/summaries")
        .agg(F.max(length("journals")))
        .first()[0]
        < 9000
    )
    assert [row[3] for row in reach] == pytest.approx([100_000] * 2, rel=0.05)


def test_frequent_pairs_are_exact_for_small_input(spark, folder, mentions):
    counts = Counter((drug, journal) for drug, _, journal in mentions)
    expected = [(*pair, n, len(mentions)) for pair, n in counts.items()]
    assert_rows(estimates.approx_frequent_drug_journals(spark, folder), expected)


def test_frequent_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    total = 3_000_000
    row_id = col("id")
    journal = when(row_id % 5000 == 0, "just enough").when(
        row_id % 10007 == 1, "too rare"
    )
    mentions_df = spark.range(total, numPartitions=1).select(
        lit("d").alias("drug"),
        journal.otherwise(row_id.cast("string")).alias("journal"),
    )
    assert rows_of(estimates.estimate_frequent_pairs(mentions_df)) == [
        ("d", "just enough", pytest.approx(600, abs=300), total)
    ]


def test_delay_quantiles(spark, folder):
    fetch_times = {
        row[0]: row[-1] for row in read_table_rows(folder, "raw_publications")
    }
    delays = defaultdict(list)
    for row_no, _, _, date, journal in run_reference_query(
        folder, "curate_publications"
    ):
        if journal and date and fetch_times[row_no]:
            delays[journal].append((fetch_times[row_no].date() - date).days)
    rows = rows_of(estimates.approx_fetch_delay_quantiles(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(
        (journal, len(days)) for journal, days in delays.items()
    )
    for journal, n, *quantiles in rows:
        for probability, estimate in zip(estimates.QUANTILES.values(), quantiles):
            assert estimate in delays[journal]
            assert (
                sum(days < estimate for days in delays[journal])
                <= (probability + 0.005) * n
            )
            assert (
                sum(days <= estimate for days in delays[journal])
                >= (probability - 0.005) * n
            )
