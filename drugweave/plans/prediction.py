"""Models for imputation and error detection: missing journals, misclassified trials, ATC codes and unlisted drugs.

Each model is evaluated on held-out data and reports its metric alongside a baseline.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    least,
    lit,
    log1p,
    min_by,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    right,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    year,
)

from drugweave import model
from drugweave.functions.columns import WORD_PATTERN
from drugweave.operators.matching import find_one_edit_pairs, tag_drugs
from drugweave.plans.cleaning import curated_documents, curated_drugs
from drugweave.sources.folders import ensure_checkpoint_dir, make_scratch_path

log = logging.getLogger(__name__)

# Models train only on documents dated before this year. Undated documents are also held out.
HOLDOUT_START_YEAR = 2024

N_HASHED_FEATURES = 1 << 16

# Pseudocount added to each word's total, to discount words seen only once or twice.
SMOOTHING = 2

# Minimum number of documents required to predict a drug's group.
MIN_DRUG_DOCUMENTS = 5

# Votes are weighted by feature purity raised to this power, so a few discriminative features outweigh many weak ones.
VOTE_EXPONENT = 3

# Votes are scaled to integers so that their sum does not depend on row order.
VOTE_SCALE = 1_000_000

# Sentinel feature present in every document. Provides document counts and a fallback vote for the most frequent group.
ANY_DOCUMENT = ""

# Features of a candidate drug name: its suffixes, and the words adjacent to at least 10% of its occurrences.
SUFFIX_LENGTHS = (2, 3, 4, 5)
MIN_CONTEXT_SHARE = 0.1
MIN_NAME_SCORE = 0.5


def predict_missing_journal(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on earlier titles and predict a journal for each titled document that is held out or has no journal.

    The model is a decision list (Yarowsky, 1994): each word maps to the journal that uses it most, and a title is
    classified by its most reliable word. This needs one row per word, whereas a multinomial model would need a weight
    per word and journal. Writes the model (`rules` and `fallback`) and the evaluation `report` under `output`.
    """
    ensure_checkpoint_dir(spark)
    output = output or make_scratch_path(spark, "journal-model")
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )

    is_training = (
        coalesce(year("date") < HOLDOUT_START_YEAR, lit(False))
        & col("journal").isNotNull()
    )
    documents = (
        curated_documents(raw_publications, raw_trials)
        .withColumn(
            "words", array_distinct(regexp_extract_all("title", lit(WORD_PATTERN), 0))
        )
        .select(
            "source", "row_no", "journal", "words", is_training.alias("is_training")
        )
        .checkpoint()
        .filter(col("words").isNotNull())
    )
    training = documents.filter(col("is_training"))
    held_out = documents.filter(~col("is_training"))

    # A word only becomes a rule if it beats the baseline of always predicting the most frequent journal.
    top_journal = min_by("journal", struct(-col("count"), "journal"))
    (
        training.groupBy("journal")
        .count()
        .agg(
            top_journal.alias("journal"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
        .write.parquet(f"{output}/fallback")
    )
    fallback = spark.read.parquet(f"{output}/fallback").first()
    (
        training.select("journal", explode("words").alias("word"))
        .groupBy("word", "journal")
        .count()
        .groupBy("word")
        .agg(
            top_journal.alias("suggestion"),
            (F.max("count") / (F.sum("count") + SMOOTHING)).alias("reliability"),
        )
        .filter(col("reliability") > lit(fallback.share))
        .write.parquet(f"{output}/rules")
    )

    rule_sort_key = when(
        col("suggestion").isNotNull(), struct(-col("reliability"), "suggestion")
    )
    predictions = (
        held_out.select("source", "row_no", "journal", explode("words").alias("word"))
        .join(spark.read.parquet(f"{output}/rules"), "word")
        # Add a row with no rule for every document, so that documents matching no rule get the fallback.
        .unionByName(
            held_out.select("source", "row_no", "journal"), allowMissingColumns=True
        )
        .groupBy("row_no", "source", "journal")
        .agg(
            coalesce(min_by("suggestion", rule_sort_key), lit(fallback.journal)).alias(
                "predicted_journal"
            )
        )
        .select("source", "row_no", "journal", "predicted_journal")
        .checkpoint()
    )
    predictions.agg(
        avg((col("journal") == col("predicted_journal")).cast("int")).alias(
            "held_out_accuracy"
        ),
        avg((col("journal") == lit(fallback.journal)).cast("int")).alias(
            "accuracy_of_commonest_journal"
        ),
    ).write.json(f"{output}/report")
    return predictions


def classify_document_source(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a trial classifier on earlier titles and score each recent or undated title from 0 to 1.

    Publications with a high `trial_score` are probably trial reports. The model is a logistic regression on hashed
    title words; if the training set is empty, every score is 0.5. Writes the `model` and `report` under `output`.
    """
    ensure_checkpoint_dir(spark)
    output = output or make_scratch_path(spark, "source-model")
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )

    documents = (
        curated_documents(raw_publications, raw_trials)
        .select(
            "source",
            "row_no",
            regexp_extract_all("title", lit(WORD_PATTERN), 0).alias("words"),
            (col("source") == model.TRIAL).cast("double").alias("label"),
            coalesce(year("date") < HOLDOUT_START_YEAR, lit(False)).alias(
                "is_training"
            ),
        )
        .checkpoint()
        .filter(col("words").isNotNull())
    )
    training = documents.filter(col("is_training"))
    held_out = documents.filter(~col("is_training"))
    if training.isEmpty():
        return held_out.select("source", "row_no", lit(0.5).alias("trial_score"))

    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=N_HASHED_FEATURES,
                binary=True,
            ),
            LogisticRegression(family="binomial", maxIter=15, regParam=0.05),
        ]
    )
    pipeline.fit(training).save(f"{output}/model")
    scores = (
        PipelineModel.load(f"{output}/model")
        .transform(held_out)
        .select(
            "source",
            "row_no",
            vector_to_array(col("probability"))[1].alias("trial_score"),
            "label",
        )
        .checkpoint()
    )
    if not scores.isEmpty():
        area_under_roc = BinaryClassificationEvaluator(
            rawPredictionCol="trial_score"
        ).evaluate(scores)
        report = scores.agg(
            count("*").alias("n_held_out"),
            lit(area_under_roc).alias("held_out_area_under_roc"),
        )
        report.write.json(f"{output}/report")
    return scores.drop("label")


def predict_drug_group(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each drug's ATC main group from the titles and journals mentioning it, to impute and validate codes."""
    ensure_checkpoint_dir(spark)
    raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs.parquet"
    )
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    drugs = curated_drugs(raw_drugs)
    predictions = infer_drug_groups(
        tag_drugs(curated_documents(raw_publications, raw_trials), drugs), drugs
    ).checkpoint()

    is_correct = col("predicted_group") == col("drug_group")
    accuracy, baseline = (
        predictions.filter(col("drug_group").isNotNull())
        .groupBy("drug_group")
        .agg(count("*").alias("n_drugs"), count_if(is_correct).alias("n_right"))
        .agg(F.sum("n_right") / F.sum("n_drugs"), F.max("n_drugs") / F.sum("n_drugs"))
        .first()
    )
    log.info(
        "Leave-one-out accuracy %s; always naming the commonest group gives %s",
        accuracy,
        baseline,
    )
    return predictions


def infer_drug_groups(documents: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return the actual `drug_group` and leave-one-out `predicted_group` of each drug with enough mentions.

    Each title word and journal of a drug is a feature (`clue`) that votes for the most frequent group among the other
    drugs with that feature. The drug itself is subtracted from every count, so each prediction is exactly that of a
    model trained without it.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    words = array_distinct(regexp_extract_all("title", lit(WORD_PATTERN), 0))
    features = concat(words, array(lit(ANY_DOCUMENT), concat(lit("in "), "journal")))
    feature_counts = (
        documents.filter(size("drugs") > 0)
        .select("drugs", explode(features).alias("clue"))
        .filter(col("clue").isNotNull())
        .select(explode("drugs").alias("drug"), "clue")
        .groupBy("drug", "clue")
        .agg(count("*").alias("n_documents"))
        .checkpoint()
    )
    atc_group = nullif(upper(regexp_extract("atccode", r"\A[A-Za-z]", 0)), lit(""))
    eligible_drugs = (
        feature_counts.filter(
            (col("clue") == ANY_DOCUMENT) & (col("n_documents") >= MIN_DRUG_DOCUMENTS)
        )
        .join(
            drugs.select(col("name").alias("drug"), atc_group.alias("drug_group")),
            "drug",
        )
        .select("drug", "n_documents", "drug_group")
        .checkpoint()
    )
    drug_features = feature_counts.join(
        eligible_drugs.select("drug", "drug_group"), "drug"
    )

    # Negate counts so that an ascending sort puts the largest first and breaks ties by group. Leaving out one drug
    # can only promote the second-ranked group, so the top two groups per feature are enough.
    sort_key = struct(
        (-col("count")).alias("minus_count"), col("drug_group").alias("group")
    )
    top_groups = (
        drug_features.filter(col("drug_group").isNotNull())
        .groupBy("clue", "drug_group")
        .count()
        .groupBy("clue")
        .agg(
            F.sum("count").alias("n_drugs"),
            F.slice(sort_array(collect_list(sort_key)), 1, 2).alias("leaders"),
        )
    )

    def exclude_current_drug(candidate: Column) -> Column:
        is_own_group = candidate["group"].eqNullSafe(col("drug_group"))
        return candidate.withField(
            "minus_count", candidate["minus_count"] + is_own_group.cast("int")
        )

    support = -col("winner.minus_count")
    purity = support / (col("n_drugs") - col("drug_group").isNotNull().cast("int") + 1)
    predictions = (
        drug_features.join(top_groups, "clue")
        .withColumn("winner", array_min(transform("leaders", exclude_current_drug)))
        .filter(support > 0)
        .groupBy("drug", col("winner.group").alias("group"))
        .agg(
            F.sum(
                ceil(purity**VOTE_EXPONENT * log1p("n_documents") * VOTE_SCALE)
            ).alias("votes")
        )
        .groupBy("drug")
        .agg(min_by("group", struct(-col("votes"), "group")).alias("predicted_group"))
    )
    return eligible_drugs.join(predictions, "drug", "left")


def suggest_unlisted_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """Return title words of any length that are likely drug names missing from the drug list, highest score first.

    A classifier separates words of listed names from all other words using their suffixes and frequent `contexts`,
    such as `of _` and `_ versus`. Unlisted words are split into two folds and scored out of fold, so no model scores
    a word that it saw as a negative example. Words that contain a listed name, or are one edit away from a word of a
    listed name, are excluded.
    """
    ensure_checkpoint_dir(spark)
    raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs.parquet"
    )
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    drugs = curated_drugs(raw_drugs).select("name").checkpoint()
    listed_words = drugs.select(
        explode(regexp_extract_all("name", lit(WORD_PATTERN), 0)).alias("name")
    ).distinct()

    previous_word = coalesce(get("words", col("place") - 1), lit("^"))
    next_word = coalesce(get("words", col("place") + 1), lit("$"))
    contexts = array(concat(previous_word, lit(" _")), concat(lit("_ "), next_word))
    context_counts = (
        curated_documents(raw_publications, raw_trials)
        .select(regexp_extract_all("title", lit(WORD_PATTERN), 0).alias("words"))
        .select("words", posexplode_outer("words").alias("place", "word"))
        .filter(col("word").isNotNull())
        .select("word", explode(contexts).alias("context"))
        .groupBy("word", "context")
        .count()
        .checkpoint()
    )
    totals = (
        context_counts.groupBy("word")
        .agg((F.sum("count") / 2).cast("bigint").alias("n_occurrences"))
        .checkpoint()
    )

    is_frequent = col("count") >= MIN_CONTEXT_SHARE * col("n_occurrences")
    # Short words repeat their longest proper suffix, so every word has the same number of suffix features.
    suffixes = array(
        *(
            right("word", least(lit(length), F.length("word") - 1))
            for length in SUFFIX_LENGTHS
        )
    )
    word_features = (
        # A null-safe join lets Spark split skewed partitions for common words despite the groupBy on word that follows.
        context_counts.join(
            totals.withColumnRenamed("word", "counted"),
            col("word").eqNullSafe(col("counted")),
        )
        .groupBy("word", "n_occurrences")
        .agg(
            sort_array(collect_list(when(is_frequent, col("context")))).alias(
                "contexts"
            )
        )
        .join(listed_words, col("word") == col("name"), "left")
        .withColumns(
            {
                "label": col("name").isNotNull().cast("double"),
                "traits": concat(suffixes, "contexts"),
            }
        )
        .checkpoint()
    )
    if word_features.filter(col("label") == 1).isEmpty():
        return word_features.select(
            "word", col("label").alias("score"), "n_occurrences", "contexts"
        )

    hashed = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=N_HASHED_FEATURES
    ).transform(word_features)
    estimator = LogisticRegression(
        family="binomial", maxIter=30, regParam=1e-4, standardization=False
    )

    def score_fold(in_fold: Column) -> DataFrame:
        # Save and reload to drop the training summary, which references the session and is not always serializable.
        path = make_scratch_path(spark, "name-model")
        estimator.fit(hashed.filter((col("label") == 1) | ~in_fold)).save(path)
        return LogisticRegressionModel.load(path).transform(hashed.filter(in_fold))

    in_first_fold = xxhash64("word") < 0
    candidates = (
        score_fold(in_first_fold)
        .unionByName(score_fold(~in_first_fold))
        .filter(col("label") == 0)
        .select(
            "word",
            vector_to_array(col("probability"))[1].alias("score"),
            "n_occurrences",
            "contexts",
        )
        .filter(col("score") >= MIN_NAME_SCORE)
        .checkpoint()
    )
    return (
        tag_drugs(candidates.withColumn("title", col("word")), drugs, keys=["word"])
        .filter(size("drugs") == 0)
        .join(
            find_one_edit_pairs(candidates.select("word"), listed_words),
            "word",
            "left_anti",
        )
        .select(candidates.columns)
        .orderBy(desc("score"), "word")
    )
