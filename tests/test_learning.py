"""Test that the models beat their baselines on held-out data, avoid data leakage, and handle edge-case input."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from drugweave.plans import prediction
from tests.support import rows_of, run_reference_query, read_table_rows, write_tables


@pytest.fixture(scope="module")
def titled(medium_folder):
    return [
        row for row in run_reference_query(medium_folder, "curated_documents") if row[3]
    ]


@pytest.fixture(scope="module")
def mentions(medium_folder):
    return run_reference_query(medium_folder, "document_mentions")


@pytest.fixture(scope="module")
def groups(medium_folder):
    atc_prefixes = {
        name: (code or " ")[0]
        for name, code, *_ in run_reference_query(medium_folder, "curate_drugs")
    }
    return {
        name: prefix.upper() if prefix.isascii() and prefix.isalpha() else None
        for name, prefix in atc_prefixes.items()
    }


def is_training_date(date):
    return date is not None and date.year < 2024


def area_under_curve(positives, negatives):
    ranks = pd.Series([*positives, *negatives]).rank()[: len(positives)]
    return (ranks.mean() - (len(positives) + 1) / 2) / len(negatives)


def test_journal_prediction_beats_majority_baseline(
    spark, medium_folder, titled, tmp_path
):
    rows = rows_of(
        prediction.predict_missing_journal(spark, medium_folder, str(tmp_path))
    )
    held_out = [
        (*row[:2], row[5])
        for row in titled
        if not (row[5] and is_training_date(row[4]))
    ]
    assert Counter(row[:3] for row in rows) == Counter(held_out)
    train_label_counts = Counter(
        row[5] for row in titled if row[5] and is_training_date(row[4])
    )
    assert {row[3] for row in rows} <= set(train_label_counts)
    majority_label = max(train_label_counts, key=train_label_counts.get)
    accuracy = np.mean([row[2] == row[3] for row in rows if row[2]])
    baseline = np.mean([row[2] == majority_label for row in rows if row[2]])
    assert accuracy >= 3 * baseline
    report = spark.read.json(f"{tmp_path}/report").first()
    assert [
        report.held_out_accuracy,
        report.accuracy_of_commonest_journal,
    ] == pytest.approx([accuracy, baseline])


def test_source_classifier_meets_auc_threshold(spark, medium_folder, titled):
    rows = rows_of(prediction.classify_document_source(spark, medium_folder))
    assert sorted(row[:2] for row in rows) == sorted(
        row[:2] for row in titled if not is_training_date(row[4])
    )
    assert all(0 <= row[2] <= 1 for row in rows)
    scores = (
        [row[2] for row in rows if row[0] == source]
        for source in ("clinical_trial", "publication")
    )
    assert area_under_curve(*scores) >= 0.85


def test_drug_group_prediction_beats_majority_baseline(
    spark, medium_folder, mentions, groups
):
    rows = rows_of(prediction.predict_drug_group(spark, medium_folder))
    counts = Counter(row[0] for row in mentions)
    assert sorted(row[:3] for row in rows) == sorted(
        (drug, n, groups[drug]) for drug, n in counts.items() if n >= 5
    )
    assert sum(row[2] == row[3] for row in rows) >= 5 * max(
        Counter(row[2] for row in rows if row[2]).values()
    )


def test_own_atc_code_does_not_leak_into_drug_group_prediction(spark):
    titles = {"a": "red fever", "b": "red fever", "c": "red cough", "d": "unrelated"}
    rows = 5 * [([drug], title, None) for drug, title in titles.items()]
    tagged_df = spark.createDataFrame(
        rows, "drugs array<string>, title string, journal string"
    )

    def predict_groups(**atc_codes):
        drugs_df = spark.createDataFrame(
            [(drug, atc_codes.get(drug)) for drug in titles],
            "name string, atccode string",
        )
        return {
            row[0]: row[3]
            for row in rows_of(prediction.infer_drug_groups(tagged_df, drugs_df))
        }

    assert {predict_groups(a=code, b="B", c="C")["a"] for code in ("A", "C", None)} == {
        "B"
    }
    assert predict_groups(a="A") == {"a": None, "b": "A", "c": "A", "d": "A"}


def test_suggestions_recover_held_out_drugs(
    spark, medium_folder, mentions, groups, tmp_path
):
    names = sorted({row[0] for row in mentions if row[0].isalpha() and len(row[0]) > 7})
    held_out = set(names[::15])
    drugs = [
        (row_no, code, name)
        for name, code, row_no, _ in run_reference_query(medium_folder, "curate_drugs")
    ]
    documents = {
        name: read_table_rows(medium_folder, name)
        for name in ("raw_publications", "raw_trials")
    }
    folder = write_tables(
        tmp_path,
        raw_drugs=[drug for drug in drugs if drug[2] not in held_out],
        **documents,
    )
    suggestions_df = prediction.suggest_unlisted_drugs(spark, folder)
    suggested_names = {row[0] for row in rows_of(suggestions_df)}
    assert len(suggested_names & held_out) >= 0.8 * len(held_out)
    assert len(suggested_names) <= 3 * len(held_out)
    assert suggested_names & set(groups) <= held_out
