"""Corpus preprocessing pipeline: filter documents by language, deduplicate, decontaminate and tokenize.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input directory must contain `documents.parquet` and `benchmark.parquet`. Each stage's output is written as Parquet
to the shared checkpoint directory and read back, so losing an executor never triggers recomputation of earlier stages.

Every stage loads document texts in full, so each text must fit in a task's memory. Empty input yields an empty
DataFrame. Each stage also limits the session's Arrow batch size to a few megabytes and leaves that setting in place,
because its result is evaluated lazily; `run` restores the original value when it finishes.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from drugweave.llm.decontamination import remove_benchmark_passages
from drugweave.llm.language import (
    LanguageModel,
    has_letter,
    filter_by_language_score,
    train_language_model,
)
from drugweave.llm.near_duplicates import drop_near_duplicates
from drugweave.llm.repeats import SHORT_PASSAGE_BYTES, remove_later_copies
from drugweave.llm.texts import ARROW_BATCH_BYTES, ARROW_BATCH_CONFIG_KEY, small_batches
from drugweave.llm.tokens import encode_and_decode
from drugweave.sources.folders import make_scratch_path

log = logging.getLogger(__name__)


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Filter out documents that cannot be confidently classified as one of the model's languages.

    If `model` is not provided, one is trained on the labelled documents. Texts that are null, empty or contain no
    letters are dropped. Duplicate rows get the same result. A null `lang` is filled with the predicted language, with
    ties broken alphabetically, and other columns are preserved. If there are no labelled documents to train on, a
    warning is logged and all texts containing a letter are kept.
    """
    spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    model = model or train_language_model(docs)
    if not model.languages:
        log.warning(
            "No document has both a letter and a value in 'lang', so languages are not checked."
        )
        return docs.filter(has_letter("text"))
    return filter_by_language_score(docs, model)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest ID in each cluster and preserving all columns.

    Null IDs sort last, ties are broken by text hash, and duplicate rows are reduced to one. Null text is treated as
    empty, and texts with no words are deduplicated by exact match only.
    """
    spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage, and drop documents reduced to whitespace as a result.

    Null IDs sort last, and ties are broken by text hash. Identical rows are not deduplicated against each other, and
    null, empty and short texts are kept. `n_chars` is recomputed from the remaining text; other columns are preserved.
    """
    spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    return remove_later_copies(docs, SHORT_PASSAGE_BYTES).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents where more than half the words are contaminated.

    Each row is evaluated on its own text, regardless of ID, and null and empty texts are kept. Nothing is removed if
    the benchmark is empty. `n_chars` is recomputed from the remaining text; other columns are preserved.
    """
    spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return remove_benchmark_passages(docs, benchmark_df).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and whether decoding reproduces the original text.

    Every row is encoded, regardless of ID. Null or empty text yields no tokens. `doc_id` is the only input column kept.
    """
    spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    return encode_and_decode(docs.select("doc_id", "text")).select(
        "doc_id",
        "bpe.token_ids",
        size("bpe.token_ids").cast("bigint").alias("n_tokens"),
        (col("bpe.decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's materialized output."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with small_batches(spark):
        for stage_name, stage_fn in STAGES:
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(f"{scratch_dir}/{stage_name}")
            docs = spark.read.schema(result_df.schema).parquet(
                f"{scratch_dir}/{stage_name}"
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), arguments.input
    ).write.parquet(arguments.output)
