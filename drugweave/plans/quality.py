"""Data quality reports for auditing the rows that cleaning drops and the values it leaves ambiguous."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    day,
    lit,
    make_date,
    min_by,
    month,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    when,
    year,
)

from drugweave import model
from drugweave.functions.columns import (
    WHITE_SPACE,
    WORD_PATTERN,
    clean_text,
    parse_date,
    utc_date,
)
from drugweave.operators.skew import repartition_small_scan
from drugweave.plans.cleaning import clean_documents, curated_documents
from drugweave.sources.folders import ensure_checkpoint_dir, make_scratch_path


def dropped_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each raw row dropped by curation, with the reason and the row kept in its place.

    Also writes these rows, including their raw fields, to `output`.
    """
    ensure_checkpoint_dir(spark)
    output = output or make_scratch_path(spark, "dropped-rows")
    raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs.parquet"
    )
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )

    drugs = raw_drugs.withColumns(
        {
            "source": lit(model.DRUG),
            "key": btrim(clean_text(col("drug")), lit(WHITE_SPACE)),
        }
    )
    publications = repartition_small_scan(raw_publications, "row_no").withColumns(
        {
            "source": lit(model.PUBLICATION),
            "key": clean_text(col("title")),
        }
    )
    trials = repartition_small_scan(raw_trials, "row_no").withColumns(
        {
            "source": lit(model.TRIAL),
            "key": clean_text(col("scientific_title")),
        }
    )
    rows = (
        drugs.unionByName(publications, allowMissingColumns=True)
        .unionByName(trials, allowMissingColumns=True)
        .checkpoint()
    )

    is_null_key = col("key").isNull()
    reason = (
        when(is_null_key & (col("source") == model.DRUG), "no_name")
        .when(is_null_key & (col("source") == model.TRIAL), "no_title")
        .otherwise("duplicate")
    )
    null_or_duplicate_keys = (
        rows.groupBy("source", "key")
        .agg(count("*").alias("n_rows"), F.min("row_no").alias("first_row_no"))
        .filter(is_null_key | (col("n_rows") > 1))
        .select(
            col("source").alias("losing_source"),
            col("key").alias("losing_key"),
            reason.alias("reason"),
            when(reason == "duplicate", col("first_row_no")).alias("kept_row_no"),
        )
    )
    join_condition = (col("source") == col("losing_source")) & col("key").eqNullSafe(
        col("losing_key")
    )
    (
        rows.join(null_or_duplicate_keys, join_condition)
        .filter(~col("row_no").eqNullSafe(col("kept_row_no")))
        .drop("key", "losing_source", "losing_key")
        .write.parquet(output)
    )
    return spark.read.parquet(output).select(
        "source", "row_no", "reason", "kept_row_no"
    )


def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count records with missing fields, ambiguous dates or duplicate titles in each publication source file.

    Rows are first aggregated by file and title. The first row of each group is either kept or duplicates a row in
    another file; the remaining rows are duplicates within the file.
    """
    ensure_checkpoint_dir(spark)
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )

    is_ambiguous = (
        col("raw_date").contains("/")
        & (day("date") <= 12)
        & (day("date") != month("date"))
    )
    file_title_counts = (
        clean_documents(raw_publications, model.PUBLICATION)
        .groupBy("source_file", "title")
        .agg(
            F.min("row_no").alias("row_no"),
            count("*").alias("n_rows"),
            count_if(col("base_id").isNull()).alias("n_no_id"),
            count_if(col("title").isNull()).alias("n_no_title"),
            count_if(col("journal").isNull()).alias("n_no_journal"),
            count_if(col("date").isNull()).alias("n_no_date"),
            count_if(is_ambiguous).alias("n_ambiguous_dates"),
        )
        .checkpoint()
    )
    kept_counts = (
        file_title_counts.groupBy("title")
        .agg(min_by("source_file", "row_no").alias("source_file"))
        .groupBy("source_file")
        .agg(count("*").alias("n_kept"))
    )
    count_columns = [
        "n_rows",
        "n_no_id",
        "n_no_title",
        "n_no_journal",
        "n_no_date",
        "n_ambiguous_dates",
    ]
    return (
        file_title_counts.groupBy("source_file")
        .agg(
            count("*").alias("n_titles"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .join(kept_counts, "source_file", "left")
        .fillna(0, "n_kept")
        .withColumn("n_repeats_in_file", col("n_rows") - col("n_titles"))
        .withColumn("n_repeats_elsewhere", col("n_titles") - col("n_kept"))
        .drop("n_titles")
    )


def misread_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents whose fetch time shows that cleaning wrongly parsed their date as month-first.

    The month-first date is after the fetch date, while the day-first date is on or before it.
    """
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )

    day_first_date = when(
        day("date") <= 12, make_date(year("date"), day("date"), month("date"))
    )
    return (
        raw_publications.withColumn("source", lit(model.PUBLICATION))
        .unionByName(
            raw_trials.withColumn("source", lit(model.TRIAL)), allowMissingColumns=True
        )
        .filter(col("date").contains("/"))
        .withColumns({"raw_date": col("date"), "date": parse_date(col("date"))})
        .withColumns(
            {"likely_date": day_first_date, "fetched_on": utc_date(col("fetched_at"))}
        )
        .filter(
            (col("date") > col("fetched_on"))
            & (col("likely_date") <= col("fetched_on"))
        )
        .select("source", "row_no", "raw_date", "date", "likely_date", "fetched_on")
    )


def consolidate_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Merge records with duplicate titles, taking each field's first non-null value and counting distinct values."""
    ensure_checkpoint_dir(spark)
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )

    records = (
        clean_documents(raw_publications, model.PUBLICATION)
        .unionByName(clean_documents(raw_trials, model.TRIAL), allowMissingColumns=True)
        .select("source", "row_no", "base_id", "title", "date", "journal")
        .checkpoint()
        .filter(col("title").isNotNull())
    )
    # Multiple distinct aggregates expand their input rows, so filter out the many unique titles first.
    duplicate_titles = (
        records.groupBy("source", "title").count().filter(col("count") > 1).checkpoint()
    )
    first_non_null_values = [
        min_by(name, when(col(name).isNotNull(), col("row_no"))).alias(name)
        for name in ("base_id", "date", "journal")
    ]
    return (
        records.join(duplicate_titles, ["source", "title"], "left_semi")
        .groupBy("source", "title")
        .agg(
            F.min("row_no").alias("first_row_no"),
            count("*").alias("n_rows"),
            *first_non_null_values,
            count_distinct("base_id").alias("n_ids"),
            count_distinct("date").alias("n_dates"),
            count_distinct("journal").alias("n_journals"),
        )
    )


def journal_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the preferred name for each journal name variant, since variants split a journal's counts."""
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    return get_preferred_journal_names(curated_documents(raw_publications, raw_trials))


def get_preferred_journal_names(documents: DataFrame) -> DataFrame:
    """Map each journal to the most frequent variant with the same normalized name.

    Normalization keeps only the words, drops a leading `the` and replaces `&` with `and`.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    words = regexp_extract_all(
        replace("journal", lit("&"), lit(" and ")), lit(WORD_PATTERN), 0
    )
    normalized_name = regexp_replace(array_join(words, " "), r"\Athe( |\z)", "")
    journals = (
        documents.filter(col("journal").isNotNull())
        .groupBy("journal")
        .agg(count("*").alias("n_documents"))
        # A name with no words gets its own key. Normalized names never start with a space, so the keys cannot collide.
        .withColumn(
            "spelling",
            coalesce(nullif(normalized_name, lit("")), concat(lit(" "), "journal")),
        )
        .checkpoint()
    )
    preferred_names = (
        journals.groupBy("spelling")
        .agg(
            min_by("journal", struct(-col("n_documents"), "journal")).alias(
                "preferred"
            ),
            count("*").alias("n_variants"),
        )
        .checkpoint()
    )
    return journals.join(preferred_names, "spelling").select(
        "journal", "n_documents", "preferred", "n_variants"
    )
