"""Check that each model recovers the structure planted in synthetic data: three groups sharing only filler words."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count
from drugweave.plans import prediction
from tests.support import rows_of, write_tables

# Every drug, journal and condition name starts with the letter of its drug group.
DRUG_GROUPS = "bkz"
STEMS = [f"{vowel}{consonant}" * 2 for vowel in "aeiou" for consonant in "dlmnprst"]
UNLISTED_DRUGS = {"b": "bixixumazet", "k": "kzet"}


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rng = random.Random(2)
    drugs = [
        (f"{group}01AA", f"{group}{stem}mazet")
        for group in DRUG_GROUPS
        for stem in STEMS
    ]
    journals = [f"{group} journal {i}" for group in DRUG_GROUPS for i in range(12)]

    def make_record(row_no, template):
        group = rng.choice(DRUG_GROUPS)
        journal_no = rng.randrange(12)
        drug = (
            UNLISTED_DRUGS[group]
            if group in UNLISTED_DRUGS and rng.random() < 0.03
            else f"{group}{rng.choice(STEMS)}mazet"
        )
        conditions = " or ".join(
            f"{group}{stem}{rng.choice(['itis', 'oma'])}"
            for stem in rng.sample(STEMS, 2)
        )
        title = f"{template.format(drug, conditions)} at site {group}{journal_no}"
        date = rng.choice(
            ["2020-01-01", "2021-01-01", "2022-01-01", "2024-01-01", None]
        )
        return row_no, None, title, date, f"{group} journal {journal_no}"

    edge_cases = [
        (-1, None, None, None, None),
        (-2, None, "?!", "2020-01-01", None),
        (-3, None, " ", "never", "NA"),
    ]
    nodes = [(i, 4, name) for i, (_, name) in enumerate(drugs)] + [
        (-i, 3, name) for i, name in enumerate(journals, 1)
    ]
    links = [
        (2, a[0], b[0])
        for a in nodes
        for b in nodes
        if a[2][0] == b[2][0] and rng.random() < 0.6
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        raw_drugs=[
            (row_no, *drug) for row_no, drug in enumerate([*drugs, (None, None)])
        ],
        raw_publications=[
            make_record(row_no, "a review of {} in {}") for row_no in range(1000)
        ]
        + edge_cases,
        raw_trials=[
            make_record(row_no, "randomised study of {} in {}") for row_no in range(400)
        ]
        + edge_cases,
        saved_nodes=nodes,
        saved_links=[(link_no, *link) for link_no, link in enumerate(links)],
    )


def test_predicts_journal_from_site_token(spark, planted):
    rows = rows_of(prediction.predict_missing_journal(spark, planted))
    assert all(predicted == journal for _, _, journal, predicted in rows if journal)
    assert all(row[3] for row in rows)


def test_classifies_trials_from_title_wording(spark, planted):
    rows = rows_of(prediction.classify_document_source(spark, planted))
    assert rows and all(
        (score > 0.5) == (source == "clinical_trial") for source, _, score in rows
    )


def test_predicts_planted_drug_group(spark, planted):
    rows = rows_of(prediction.predict_drug_group(spark, planted))
    assert rows and all(predicted == drug[0].upper() for drug, _, _, predicted in rows)


def test_suggests_only_unlisted_drugs_including_short_names(spark, planted):
    assert {
        row[0] for row in rows_of(prediction.suggest_unlisted_drugs(spark, planted))
    } == set(UNLISTED_DRUGS.values())


def test_suggests_unlisted_drugs_after_session_observes_metrics(spark, planted):
    """The clean and build steps observe metrics while writing, after which the session cannot be serialized."""
    spark.range(1).observe(Observation(), count("*")).collect()
    assert {
        row[0] for row in rows_of(prediction.suggest_unlisted_drugs(spark, planted))
    } == set(UNLISTED_DRUGS.values())
