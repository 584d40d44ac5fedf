"""Identify document languages with a classifier trained on the labelled part of the corpus.

The model is a sparse multinomial logistic regression on TF-IDF weights of hashed character n-grams. It is fitted with
FTRL-Proximal (McMahan et al.) using L1 and L2 regularisation, and calibrated with temperature scaling.

Document frequencies are computed over all labelled documents. Only the weights are fitted on a size-limited sample.
"""

import sys
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    desc,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    map_from_arrays,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from drugweave.llm.texts import slice_texts
from drugweave.sources.folders import ensure_checkpoint_dir

UNDETERMINED_LANGUAGE = "und"

MAX_NGRAM_SIZE = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

# N-grams are counted by sorting, which is fastest on slices that fit in the CPU cache.
NGRAM_SLICE_BYTES = 1 << 18

MAX_SAMPLE_ROWS = 4000
MAX_SAMPLE_BYTES = 16 << 20
EXCERPT_WORDS = (3, 12)

# Every Nth sampled document of each language is held out of training to calibrate the temperature.
CALIBRATION_INTERVAL = 5

# Each row holds the number of labelled documents for either a label or a feature.
DOC_FREQUENCY_SCHEMA = pa.schema(
    {"lang": pa.string(), "feature": pa.int64(), "n_documents": pa.int64()}
)


class SparseRows(NamedTuple):
    """A CSR matrix with the features and values of row i at `bounds[i]:bounds[i + 1]`. No row is empty."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray


class LanguageModel(NamedTuple):
    """A fitted classifier. `weights` has one row per language and one column per active feature in `features`."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams in each text, after lowercasing it and padding it with spaces."""
    padded_texts = [
        f" {text.lower()} "
        for text in texts.fill_null("").to_numpy(zero_copy_only=False)
    ]
    lengths = np.fromiter(map(len, padded_texts), np.int64, len(padded_texts))
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    row_keys = np.arange(len(padded_texts) + 1, dtype=np.uint32) << FEATURE_BITS
    char_row_keys = np.repeat(row_keys[:-1], lengths)
    text_ends = np.cumsum(lengths)

    # Each key packs a row and a feature. N-grams that cross the end of a text get a sentinel key past the last row.
    keys = np.empty((MAX_NGRAM_SIZE, len(code_points)), np.uint32)
    hashes = np.zeros(len(code_points), np.uint32)
    for offset in range(MAX_NGRAM_SIZE):
        hashes[: len(code_points) - offset] ^= code_points[offset:]
        hashes *= np.uint32(0x9E3779B1)
        np.bitwise_or(hashes >> (32 - FEATURE_BITS), char_row_keys, out=keys[offset])
        if offset:
            keys[offset, (text_ends[:, None] - np.arange(1, offset + 1)).clip(0)] = (
                row_keys[-1]
            )
    keys = keys.ravel()
    keys.sort()

    run_ends = np.flatnonzero(keys[:-1] != keys[1:])
    unique_keys = keys[run_ends]
    counts = np.diff(run_ends, prepend=-1).astype(np.float32)
    return SparseRows(
        np.searchsorted(unique_keys, row_keys),
        (unique_keys % N_FEATURES).astype(np.intp),
        counts,
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequency."""
    bounds, features, counts = count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[features]
    norms = np.sqrt(np.add.reduceat(values * values, bounds[:-1]))
    return SparseRows(bounds, features, values / np.repeat(norms, np.diff(bounds)))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    n_classes: int,
    l1: float,
    l2: float,
    rate: float,
    epochs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on (features, values, class) examples and return the observed features and their per-class weights.

    Uses follow-the-regularised-leader (FTRL): each weight has its own learning rate and is exactly zero while its
    accumulated gradient stays within `l1`. Optimiser state is stored only for features that occur in the examples.
    """
    is_seen = np.zeros(N_FEATURES, bool)
    for features, _, _ in examples:
        is_seen[features] = True
    feature_to_row = np.cumsum(is_seen) - 1
    gradient_sums = np.zeros((is_seen.sum(), n_classes), np.float32)
    gradient_norms = np.zeros_like(gradient_sums)

    def compute_weights(gradient_sum: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return (gradient_sum.clip(-l1, l1) - gradient_sum) / ((1 + norm) / rate + l2)

    for features, values, label in examples * epochs:
        rows = feature_to_row[features]
        gradient_sum, norm = gradient_sums.take(rows, axis=0), gradient_norms.take(
            rows, axis=0
        )
        weights = compute_weights(gradient_sum, norm)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_norm = np.sqrt(norm * norm + gradient * gradient)
        gradient_sums[rows] = (
            gradient_sum + gradient - (new_norm - norm) / rate * weights
        )
        gradient_norms[rows] = new_norm
    return np.flatnonzero(is_seen), compute_weights(gradient_sums, gradient_norms)


def fit_temperature(logits: np.ndarray, labels: list[int]) -> float:
    """Grid-search for the softmax temperature that minimises cross-entropy.

    Targets are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive the temperature to 0.
    """
    if not labels:
        return 1.0
    n_classes = logits.shape[1]
    targets = (len(labels) * np.eye(n_classes)[labels] + 1) / (len(labels) + n_classes)
    candidates = np.geomspace(0.01, 10, 121)
    losses = [
        -(targets * np.log(softmax(logits / candidate) + sys.float_info.min)).sum()
        for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])


def has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def train_language_model(
    labelled_df: DataFrame,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    l1: float = 0.02,
    l2: float = 0.01,
    rate: float = 10.0,
    epochs: int = 2,
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with no label or no letters. No id column is required.

    The weights are fitted on a stratified sample of at most `max_sample_rows` documents and `max_sample_bytes` in
    total, with an equal budget per language. Sampling is by text hash, so the model does not depend on row order, and
    duplicate texts count once. Each document is augmented with two short excerpts, since short texts are the hardest
    to classify. The sample size also limits the model: if it cannot hold one document per label, only the most
    frequent labels are learned.

    If no rows are usable, the model has no languages. Raises `ValueError` if the `lang` column is missing.
    """
    if "lang" not in labelled_df.columns:
        raise ValueError(
            "Languages are learned from the column 'lang', which this table lacks."
        )
    ensure_checkpoint_dir(labelled_df.sparkSession)
    labelled_df = labelled_df.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    labelled_df = labelled_df.where(col("lang").isNotNull() & has_letter("text"))

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        feature_counts = np.zeros(N_FEATURES, np.int64)
        label_counts = Counter()
        for batch in batches:
            label_counts.update(batch["lang"].to_pylist())
            for chunk in slice_texts(batch["text"], NGRAM_SLICE_BYTES):
                np.add.at(
                    feature_counts, count_ngrams(batch["text"][chunk]).features, 1
                )
        seen = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            [pa.nulls(len(seen), pa.string()), seen, feature_counts[seen]],
            DOC_FREQUENCY_SCHEMA,
        )
        yield pa.RecordBatch.from_pylist(
            [{"lang": lang, "n_documents": n} for lang, n in label_counts.items()],
            DOC_FREQUENCY_SCHEMA,
        )

    frequencies_df = (
        labelled_df.mapInArrow(
            count_document_frequencies, from_arrow_schema(DOC_FREQUENCY_SCHEMA)
        )
        .groupBy("lang", "feature")
        .agg(F.sum("n_documents").alias("n_documents"))
        .checkpoint()
    )
    label_counts_df = frequencies_df.where(isnull("feature")).drop("feature")
    class_sizes = dict(
        label_counts_df.orderBy(desc("n_documents"), "lang")
        .limit(max_sample_rows)
        .collect()
    )
    languages, (n_labelled,) = (
        sorted(class_sizes),
        label_counts_df.agg(zeroifnull(F.sum("n_documents"))).first(),
    )
    feature_table = frequencies_df.where(isnull("lang")).toArrow()
    doc_frequencies = np.zeros(N_FEATURES)
    doc_frequencies[feature_table["feature"].to_numpy()] = feature_table[
        "n_documents"
    ].to_numpy()
    idf = (1 + np.log((1 + n_labelled) / (1 + doc_frequencies))).astype(np.float32)

    # Each document gets an equal share of its language's budget. A document that costs n times its share is sampled
    # with probability 1/n, using its hash scaled to the range 0 to 1.
    size_map = map_from_arrays(
        lit(list(class_sizes)), lit(list(class_sizes.values()))
    ).cast("map<string, bigint>")
    n_shares = size_map[col("lang")] * len(class_sizes)
    cost = greatest(lit(1 / max_sample_rows), octet_length("text") / max_sample_bytes)
    sample_df = (
        labelled_df.withColumn(
            "draw", (xxhash64("text") / 2.0**64 + 0.5) * cost * n_shares
        )
        .where((col("draw") <= 1) & (cost <= 1))
        .distinct()
        .orderBy("draw", "lang")
        .limit(max_sample_rows)
    )

    rng = np.random.default_rng(0)
    train_set = []
    calibration_set = []
    sample_counts = dict.fromkeys(languages, 0)
    for language, text, _ in sample_df.toLocalIterator():
        if (n_bytes := len(text.encode())) > max_sample_bytes:
            continue
        max_sample_bytes -= n_bytes
        sample_counts[language] += 1
        words = text.split()
        excerpts = [
            " ".join(words[rng.integers(len(words)) :][:n_words])
            for n_words in EXCERPT_WORDS
        ]
        bounds, features, values = tf_idf(pa.array([text, *excerpts]), idf)
        examples = (
            train_set
            if sample_counts[language] % CALIBRATION_INTERVAL
            else calibration_set
        )
        for start, end in pairwise(bounds):
            examples.append(
                (features[start:end], values[start:end], languages.index(language))
            )

    shuffled = [train_set[index] for index in rng.permutation(len(train_set))]
    seen_features, weights = fit_ftrl(shuffled, len(languages), l1, l2, rate, epochs)
    is_active = weights.any(axis=1)
    model = LanguageModel(
        languages,
        idf,
        seen_features[is_active],
        np.ascontiguousarray(weights[is_active].T),
        1.0,
    )
    feature_to_column, weights = build_weight_lookup(model)
    logits = np.array(
        [
            weights[:, feature_to_column[features]] @ values
            for features, values, _ in calibration_set
        ],
        np.float64,
    )
    return model._replace(
        temperature=fit_temperature(logits, [label for _, _, label in calibration_set])
    )


def build_weight_lookup(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature-to-column index and the weights, padded with a trailing zero column for inactive features."""
    feature_to_column = np.full(N_FEATURES, len(model.features))
    feature_to_column[model.features] = np.arange(len(model.features))
    return feature_to_column, np.pad(
        model.weights, ((0, 0 if model.languages else 1), (0, 1))
    )


def predict_language(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a `language` struct with the prediction `lang_pred` and its probability `score`, using only the full `text`.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Identical texts get identical results.
    """

    @arrow_udf("struct<lang_pred: string, score: double>")
    def classify_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
        letter_pattern = regex.compile(r"\p{L}")
        feature_to_column, weights = build_weight_lookup(model)
        for texts in batches:
            for chunk in slice_texts(texts, NGRAM_SLICE_BYTES):
                bounds, features, values = tf_idf(texts[chunk], model.idf)
                columns = feature_to_column[features]
                logits = np.array(
                    [
                        np.add.reduceat(row[columns] * values, bounds[:-1])
                        for row in weights
                    ],
                    np.float64,
                )
                probs = softmax(logits.T / model.temperature)
                is_classifiable = [
                    bool(model.languages and letter_pattern.search(text or ""))
                    for text in texts[chunk].to_pylist()
                ]
                predictions = labels.take(
                    np.where(
                        is_classifiable, probs.argmax(axis=1), len(model.languages)
                    )
                )
                yield pa.StructArray.from_arrays(
                    [predictions, pa.array(probs.max(axis=1) * is_classifiable)],
                    ["lang_pred", "score"],
                )

    # The UDF is marked nondeterministic only to stop Spark from evaluating it twice when the result is filtered.
    return documents_df.withColumn(
        "language", classify_texts.asNondeterministic()(make_valid_utf8("text"))
    )


def filter_by_language_score(
    documents_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose predicted language scores at least `min_score`. Texts with no letters are dropped.

    Probabilities are relative to the trained languages, so a language closely related to one of them may pass.
    A null `lang` is filled with the prediction. Raises `ValueError` if the model has no languages, since every row
    would be dropped.
    """
    if not model.languages:
        raise ValueError(
            "The model knows no language: no document with a letter had a value in 'lang'."
        )
    predictions_df = predict_language(
        documents_df.select(struct("*").alias("document"), "text"), model
    )
    is_identified = (col("language.lang_pred") != UNDETERMINED_LANGUAGE) & (
        col("language.score") >= min_score
    )
    document = col("document")
    if ("lang", "string") in documents_df.dtypes:
        document = document.withField(
            "lang", coalesce("document.lang", "language.lang_pred")
        )
    return (
        predictions_df.where(is_identified)
        .select(document.alias("document"))
        .select("document.*")
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the language of every document, holding a quarter out of training so accuracy can be measured.

    Documents with a null id are in neither the holdout set nor the training set.
    """
    documents_df = spark.read.parquet(f"{input_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(documents_df.where(~is_held_out))
    return predict_language(documents_df, model).select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "language.lang_pred",
        "language.score",
    )
