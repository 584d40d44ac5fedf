"""Evaluate the language classifier on held-out documents."""

import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from drugweave.llm import language
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, write_corpus
from tests.support import assert_rows

# Two synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne su ra té vo", "bb": "sch ung ei ber ich zu pf ö"}
LABELLED_ROWS = [
    (n, random_text(n, 40, SYLLABLES[lang]), lang)
    for n, lang in enumerate(["aa", "bb"] * 40)
]


def is_held_out(doc_id):
    return doc_id is not None and crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy_and_calibration(spark, medium_folder):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{medium_folder}/documents.parquet").to_pylist()
    }
    predictions = language.language_predictions(spark, medium_folder).collect()
    assert sorted((row.doc_id, row.held_out) for row in predictions) == [
        (n, is_held_out(n)) for n in sorted(true_labels)
    ]
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)


def test_handles_edge_cases_and_scores_full_text_without_label_leakage(spark, tmp_path):
    rows = [
        (n, text, "secret" if is_held_out(n) else lang)
        for n, text, lang in LABELLED_ROWS
    ]
    mixed_language_row = (
        999,
        f"{random_text(1, 2000)} {random_text(2, 300_000, SYLLABLES['bb'])}",
    )
    folder = write_corpus(tmp_path, [*rows, *EDGE_CASE_ROWS, mixed_language_row])
    predictions = language.language_predictions(spark, folder).collect()
    assert len(predictions) == len(rows) + len(EDGE_CASE_ROWS) + 1
    assert all(
        0 <= row.score <= 1 and row.held_out == is_held_out(row.doc_id)
        for row in predictions
    )
    assert sorted(row.doc_id or 0 for row in predictions if row.lang_pred == "und") == [
        0,
        900,
        901,
        902,
        903,
    ]
    predicted = {row.doc_id: row.lang_pred for row in predictions}
    assert [predicted[n] for n, _, _ in LABELLED_ROWS] == [
        lang for _, _, lang in LABELLED_ROWS
    ]
    assert (predicted[-907], predicted[999]) == ("aa", "bb")


def test_filter_drops_documents_with_unidentified_language(spark, tmp_path):
    rows = [*LABELLED_ROWS, (100, None), (101, "12 + 34"), (102, "漢字漢字")]
    documents = spark.read.parquet(f"{write_corpus(tmp_path, rows)}/documents.parquet")
    filtered = language.filter_by_language_score(
        documents, language.train_language_model(documents), min_score=0.8
    )
    assert filtered.dtypes == documents.dtypes
    assert_rows(filtered.select("doc_id", "text", "lang"), LABELLED_ROWS)


def test_learns_rare_language_despite_one_oversized_document(spark):
    rows = [(random_text(n, 40), "aa") for n in range(2000)]
    rows += [
        (random_text(n, n_words, SYLLABLES["bb"]), "bb")
        for n, n_words in enumerate([40, 40, 40, 100_000])
    ]
    documents = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    model = language.train_language_model(
        documents, max_sample_rows=50, max_sample_bytes=20_000
    )
    assert_rows(
        language.predict_language(documents, model).select(
            "text", "language.lang_pred"
        ),
        rows,
    )


def test_ngrams_do_not_depend_on_adjacent_rows():
    offsets, features, counts = language.count_ngrams(
        pa.array(["xy", None, "AbAb", "z"])
    )
    _, expected_features, expected_counts = language.count_ngrams(pa.array(["abab"]))
    assert features[offsets[2] : offsets[3]].tolist() == expected_features.tolist()
    assert counts[offsets[2] : offsets[3]].tolist() == expected_counts.tolist()
    assert expected_counts.sum() == 6 + 5 + 4


def test_l1_penalty_zeroes_uninformative_feature():
    examples = [
        (np.array([label, 2]), np.ones(2, np.float32), label) for label in [0, 1] * 50
    ]
    _, weights = language.fit_ftrl(examples, 2, l1=1.0, l2=0.1, rate=1.0, epochs=1)
    assert weights[0, 0] > 0 > weights[0, 1] and not weights[2].any()


def expected_ngram_counts(text):
    padded, counts = f" {text.lower()} ", Counter()
    for start in range(len(padded)):
        ngram_hash = 0
        for char in padded[start : start + 3]:
            ngram_hash = (ngram_hash ^ ord(char)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 14] += 1
    return counts


def expected_feature_vector(text, corpus):
    doc_frequencies = Counter(
        ngram for document in corpus for ngram in expected_ngram_counts(document)
    )
    vector = {
        ngram: (1 + math.log(count))
        * (1 + math.log((1 + len(corpus)) / (1 + doc_frequencies[ngram])))
        for ngram, count in sorted(expected_ngram_counts(text).items())
    }
    return {
        ngram: value / math.hypot(*vector.values()) for ngram, value in vector.items()
    }


def expected_probabilities(vector, get_weight, temperature=1.0):
    exp_logits = [
        math.exp(
            sum(value * get_weight(ngram, k) for ngram, value in vector.items())
            / temperature
        )
        for k in (0, 1)
    ]
    return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]


def test_scores_match_pure_python_reference(spark):
    corpus = [text for _, text, _ in LABELLED_ROWS]
    labelled = spark.createDataFrame(
        LABELLED_ROWS, "doc_id int, text string, lang string"
    ).coalesce(2)
    model = language.train_language_model(labelled)
    weights = dict(zip(model.features.tolist(), model.weights.T.tolist()))
    expected = []
    for text in ("Kalo schung", "zu", "Ö té 😀 mine", corpus[0]):
        vector = expected_feature_vector(text, corpus)
        probs = expected_probabilities(
            vector, lambda ngram, k: weights.get(ngram, (0, 0))[k], model.temperature
        )
        expected.append((text, model.languages[probs[1] > probs[0]], max(probs)))
    texts = spark.createDataFrame(
        [row[:1] for row in expected], "text string"
    ).coalesce(1)
    assert_rows(
        language.predict_language(texts, model).select("text", "language.*"),
        expected,
        rel_tol=1e-4,
    )


def test_ftrl_weights_match_published_update_rule():
    l1, l2, learning_rate = 0.02, 0.01, 10.0
    corpus = [text for _, text, _ in LABELLED_ROWS[:12]]
    examples = [
        (expected_feature_vector(text, corpus), n % 2) for n, text in enumerate(corpus)
    ]
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(*key):
        return -math.copysign(max(abs(z[key]) - l1, 0), z[key]) / (
            (1 + math.sqrt(n[key])) / learning_rate + l2
        )

    for vector, label in examples * 2:
        for k, prob in enumerate(expected_probabilities(vector, get_weight)):
            for ngram, value in vector.items():
                gradient = (prob - (k == label)) * value
                sigma = (
                    math.sqrt(n[ngram, k] + gradient**2) - math.sqrt(n[ngram, k])
                ) / learning_rate
                z[ngram, k], n[ngram, k] = (
                    z[ngram, k] + gradient - sigma * get_weight(ngram, k),
                    n[ngram, k] + gradient**2,
                )

    arrays = [
        (np.array([*vector]), np.array([*vector.values()], np.float32), label)
        for vector, label in examples
    ]
    features, weights = language.fit_ftrl(arrays, 2, l1, l2, learning_rate, epochs=2)
    assert features.tolist() == sorted({ngram for ngram, _ in z})
    assert weights == pytest.approx(
        np.array([[get_weight(ngram, k) for k in (0, 1)] for ngram in features]),
        abs=1e-4,
    )


def test_learns_300_languages_and_fills_missing_labels(spark):
    scripts = {
        f"l{n:03d}": " ".join(chr(0x4E00 + 3 * n + k) for k in range(3))
        for n in range(300)
    }
    rows = [
        (random_text(n, 12, script), lang if n else None, lang)
        for lang, script in scripts.items()
        for n in range(7)
    ]
    documents = spark.createDataFrame(
        rows, "text string, lang string, truth string"
    ).coalesce(2)
    filtered = language.filter_by_language_score(
        documents, language.train_language_model(documents)
    )
    assert_rows(
        filtered, [(text, true_label, true_label) for text, _, true_label in rows]
    )


def test_missing_labels_raise_descriptive_errors(spark):
    documents = spark.createDataFrame(
        [("no label", None)], "text string, lang string"
    ).coalesce(1)
    with pytest.raises(ValueError, match="knows no language"):
        language.filter_by_language_score(
            documents, language.train_language_model(documents)
        )
    with pytest.raises(ValueError, match="column 'lang'"):
        language.train_language_model(documents.drop("lang"))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(5000, 3))
    labels = [rng.choice(3, p=probs) for probs in language.softmax(logits)]
    assert language.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


@pytest.mark.parametrize("rows", [[], [(1, "no label")]])
def test_predicts_undetermined_without_training_data(spark, tmp_path, rows):
    result = language.language_predictions(spark, write_corpus(tmp_path, rows))
    assert_rows(result.select("lang_pred", "score"), [("und", 0.0)] * len(rows))
