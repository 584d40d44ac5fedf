"""Find drug mentions in documents and journals directly from the raw tables, and report matching errors."""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    min_by,
    regexp_extract_all,
    size,
    when,
)

from drugweave import model
from drugweave.functions.columns import WORD_PATTERN
from drugweave.operators.matching import find_one_edit_pairs, tag_drugs
from drugweave.operators.skew import with_rank
from drugweave.plans.cleaning import clean_documents, curated_documents, curated_drugs
from drugweave.plans.quality import get_preferred_journal_names
from drugweave.sources.folders import ensure_checkpoint_dir, make_scratch_path

# Shorter names are within edit distance 1 of too many ordinary words.
MIN_MISSPELLED_LENGTH = 7


def document_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every drug name found in each curated title. Matching is by substring: `methanol` mentions `ethanol`."""
    raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs.parquet"
    )
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    documents = tag_drugs(
        curated_documents(raw_publications, raw_trials), curated_drugs(raw_drugs)
    )
    return documents.select(
        explode("drugs").alias("drug"), "source", "row_no", "date", "journal"
    )


def journal_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per drug and journal that mentions it, with the date of the first mentioning document."""
    raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs.parquet"
    )
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    documents = tag_drugs(
        curated_documents(raw_publications, raw_trials), curated_drugs(raw_drugs)
    )
    return aggregate_mentions_by_journal(documents.withColumn("drug", explode("drugs")))


def aggregate_mentions_by_journal(mentions: DataFrame) -> DataFrame:
    """Aggregate by drug and journal, using the first document's date: publications before trials, then by `row_no`.

    The first document is tracked separately for each source. This keeps every aggregate fixed-width, which lets
    Spark use hash aggregation.
    """
    publication_row_no = when(col("source") == model.PUBLICATION, col("row_no"))
    trial_row_no = when(col("source") == model.TRIAL, col("row_no"))
    has_publication = F.min(publication_row_no).isNotNull()
    return (
        mentions.filter(col("journal").isNotNull())
        .groupBy("drug", "journal")
        .agg(
            when(has_publication, min_by("date", publication_row_no))
            .otherwise(min_by("date", trial_row_no))
            .alias("date"),
            when(has_publication, model.PUBLICATION)
            .otherwise(model.TRIAL)
            .alias("first_source"),
            coalesce(F.min(publication_row_no), F.min(trial_row_no)).alias(
                "first_row_no"
            ),
            count("*").alias("n_documents"),
            F.min("date").alias("earliest_date"),
            F.max("date").alias("latest_date"),
        )
    )


def top_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the journal that mentions the most distinct drugs, including ties."""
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
    documents = tag_drugs(
        curated_documents(raw_publications, raw_trials), curated_drugs(raw_drugs)
    )

    drug_counts = (
        documents.filter(col("journal").isNotNull())
        .select("journal", explode("drugs").alias("drug"))
        .groupBy("journal")
        .agg(count_distinct("drug").alias("n_drugs"))
        .checkpoint()
    )
    return drug_counts.filter(
        col("n_drugs") == drug_counts.agg(F.max("n_drugs")).scalar()
    )


def journal_mentions_lost_to_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the journal mentions that are lost when documents are deduplicated by title.

    Rows are grouped by title and journal. A group is `kept` if it contains the title's first row, which only needs to
    be looked up for titles that appear in multiple journals.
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

    trials = clean_documents(raw_trials, model.TRIAL).filter(col("title").isNotNull())
    title_journal_groups = (
        clean_documents(raw_publications, model.PUBLICATION)
        .unionByName(trials, allowMissingColumns=True)
        # Cleaned titles are never empty, so the empty string is a safe shared key for untitled publications.
        .fillna({"title": ""})
        .groupBy("source", "title", "journal")
        .agg(F.min("row_no").alias("row_no"), count("*").alias("n_rows"))
        .checkpoint()
    )
    multi_journal_titles = (
        title_journal_groups.groupBy("source", "title")
        .agg(F.min("row_no").alias("first_row_no"), count("*").alias("n_journals"))
        .filter(col("n_journals") > 1)
        .checkpoint()
    )
    flagged_groups = (
        title_journal_groups.filter(col("journal").isNotNull())
        .join(multi_journal_titles, ["source", "title"], "left")
        .withColumn("kept", col("row_no") == coalesce("first_row_no", "row_no"))
    )

    # Titles with no mentions get a null drug. These rows only determine whether their journal survives deduplication.
    drug_journal_pairs = (
        tag_drugs(flagged_groups, curated_drugs(raw_drugs))
        .withColumn("drug", explode_outer("drugs"))
        .groupBy("drug", "journal")
        .agg(F.sum("n_rows").alias("n_rows"), bool_or("kept").alias("kept"))
        .checkpoint()
    )
    journals = drug_journal_pairs.groupBy("journal").agg(
        (~bool_or("kept")).alias("journal_lost")
    )
    return (
        drug_journal_pairs.filter(col("drug").isNotNull() & ~col("kept"))
        .join(journals, "journal")
        .select("drug", "journal", "n_rows", "journal_lost")
    )


def mention_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return every occurrence of a drug name in a title, flagging those inside a longer word or a longer drug name."""
    raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs.parquet"
    )
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    documents = tag_drugs(
        curated_documents(raw_publications, raw_trials), curated_drugs(raw_drugs)
    )
    spans = _find_drug_occurrences(documents, keep=["source", "row_no"])
    return spans.select(
        "drug", "source", "row_no", "start", "whole_word", "inside_longer_name"
    )


def _find_drug_occurrences(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per occurrence of a document's `drugs` in its title, including overlapping matches.

    `start` is a 1-based code point offset. `keep` lists the document columns to pass through.
    """

    def find_title_spans(
        title: str, names: list[str]
    ) -> list[tuple[str, int, bool, bool]]:
        occurrences = []
        for name in names:
            start = title.find(name)
            while start >= 0:
                occurrences.append((start, start + len(name), name))
                start = title.find(name, start + 1)

        # Sorted by start, longest first, a match is nested if an earlier match ends at or after its end.
        spans, max_end = [], 0
        for start, end, name in sorted(
            occurrences, key=lambda span: (span[0], -span[1])
        ):
            adjacent_chars = title[max(start - 1, 0) : start] + title[end : end + 1]
            is_whole_word = not any(
                unicodedata.category(char)[0] in "LN" for char in adjacent_chars
            )
            spans.append((name, start + 1, is_whole_word, end <= max_end))
            max_end = max(max_end, end)
        return spans

    @arrow_udf(
        "array<struct<drug: string, start: int, whole_word: boolean, inside_longer_name: boolean>>"
    )
    def find_spans_udf(titles: pa.Array, drugs: pa.Array) -> pa.Array:
        span_fields = {
            "drug": pa.string(),
            "start": pa.int32(),
            "whole_word": pa.bool_(),
            "inside_longer_name": pa.bool_(),
        }
        return pa.array(
            map(find_title_spans, titles.to_pylist(), drugs.to_pylist()),
            pa.list_(pa.struct(span_fields)),
        )

    return documents.filter(size("drugs") > 0).select(
        *keep, inline(find_spans_udf("title", "drugs"))
    )


def strict_journal_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank journals by distinct drugs, counting only whole-word mentions and merging journal name variants.

    `n_doubtful_drugs` counts the additional drugs that plain substring matching attributes to a journal.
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
    documents = tag_drugs(
        curated_documents(raw_publications, raw_trials), curated_drugs(raw_drugs)
    )
    published_documents = (
        documents.select("journal", "title", "drugs")
        .filter(col("journal").isNotNull())
        .checkpoint()
    )

    drug_counts = (
        _find_drug_occurrences(published_documents, keep=["journal"])
        .groupBy("journal", "drug")
        .agg(bool_or(col("whole_word") & ~col("inside_longer_name")).alias("certain"))
        .join(get_preferred_journal_names(published_documents), "journal")
        .groupBy(col("preferred").alias("journal"), "drug")
        .agg(bool_or("certain").alias("certain"))
        .groupBy("journal")
        .agg(
            count_if("certain").alias("n_drugs"),
            count_if(~col("certain")).alias("n_doubtful_drugs"),
        )
    )
    return with_rank(drug_counts, "n_drugs")


def misspelled_drug_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents whose title contains a drug name with exactly one character inserted, deleted or replaced.

    Words that are themselves drug names are excluded, as are titles that also contain the correct spelling. Each
    distinct word is compared with the names only once, however many titles contain it.
    """
    typos_path = make_scratch_path(spark, "typos")
    raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs.parquet"
    )
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    drugs = curated_drugs(raw_drugs).select("name")

    words = array_distinct(regexp_extract_all("title", lit(WORD_PATTERN), 0))
    long_words = F.filter(words, lambda word: length(word) >= MIN_MISSPELLED_LENGTH - 1)
    occurrences = (
        tag_drugs(curated_documents(raw_publications, raw_trials), drugs)
        .select("source", "row_no", "drugs", long_words.alias("words"))
        .checkpoint()
        .withColumn("word", explode("words"))
    )
    vocabulary = (
        occurrences.select("word")
        .distinct()
        .join(drugs, col("word") == col("name"), "left_anti")
    )

    # Materialize the typos so Spark has accurate size statistics and can broadcast them if the table is small.
    find_one_edit_pairs(
        vocabulary, drugs.filter(length("name") >= MIN_MISSPELLED_LENGTH)
    ).write.parquet(typos_path)
    return (
        occurrences.join(spark.read.parquet(typos_path), "word")
        .filter(~array_contains("drugs", col("name")))
        .select(col("name").alias("drug"), "source", "row_no", "word")
    )
