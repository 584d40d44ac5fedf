"""Clean and deduplicate raw drugs, publications, trials and delivered files into curated tables.

Cleaning normalises each field. Curation then deduplicates by name or title, keeping the first record in input order.
Deduplication always uses a `min_by` aggregation, so map-side partial aggregation reduces a hot key such as the title
"Erratum" to one row per task before the shuffle.

The first five functions are shared transformations that most other jobs build on. The jobs follow.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    col,
    concat,
    lit,
    min_by,
    struct,
    trim,
    when,
    xxhash64,
)

from drugweave import model
from drugweave.functions.columns import (
    MIDNIGHT_UTC,
    MISSING_MARKERS,
    MONTH_FIRST_PATTERN,
    WHITE_SPACE,
    clean_text,
    parse_date,
)
from drugweave.operators.skew import with_row_number, repartition_small_scan
from drugweave.sources.files import (
    few_files_at_a_time,
    explode_file_records,
    parse_files,
)
from drugweave.sources.folders import ensure_checkpoint_dir, make_scratch_path

log = logging.getLogger(__name__)


def clean_drugs(raw_drugs: DataFrame) -> DataFrame:
    """Return the cleaned `name, atccode, row_no` of every raw row. The ATC code keeps its case and padding.

    Unlike titles, names are trimmed again after cleaning, because leftover whitespace would prevent them from matching.
    """
    return raw_drugs.select(
        btrim(clean_text(col("drug")), lit(WHITE_SPACE)).alias("name"),
        when(~col("atccode").isin(MISSING_MARKERS), col("atccode")).alias("atccode"),
        "row_no",
    )


def curated_drugs(raw_drugs: DataFrame) -> DataFrame:
    """Return `name, atccode, row_no` of the first row for each cleaned name. Rows with a null name are dropped."""
    return (
        clean_drugs(raw_drugs)
        .filter(col("name").isNotNull())
        .groupBy("name")
        .agg(
            min_by("atccode", "row_no").alias("atccode"),
            F.min("row_no").alias("row_no"),
        )
    )


def clean_documents(raw_documents: DataFrame, source: str) -> DataFrame:
    """Clean raw publications or trials, producing `source`, `base_id`, `title`, `date`, `journal` and `raw_date`.

    Other columns pass through unchanged. Trial ids come from a registry, so they keep their case and padding.
    """
    raw_documents = repartition_small_scan(raw_documents, "row_no")
    if source == model.TRIAL:
        raw_documents = raw_documents.withColumnRenamed("scientific_title", "title")
        base_id = when(~col("id").isin(MISSING_MARKERS), col("id"))
    else:
        base_id = clean_text(col("id"))
    return raw_documents.withColumns(
        {
            "source": lit(source),
            "base_id": base_id,
            "title": clean_text(col("title")),
            "raw_date": col("date"),
            "date": parse_date(col("date")),
            "journal": clean_text(col("journal")),
        }
    ).drop("id")


def curated_documents(raw_publications: DataFrame, raw_trials: DataFrame) -> DataFrame:
    """`source, row_no, base_id, title, date, journal` of the first row of each cleaned title in each source.

    Untitled trials are dropped. Among publications null counts as one title, so one untitled row survives.
    """
    publications = clean_documents(raw_publications, model.PUBLICATION)
    trials = clean_documents(raw_trials, model.TRIAL).filter(col("title").isNotNull())
    return (
        publications.unionByName(trials, allowMissingColumns=True)
        # String values force a sort-based aggregation, which is fastest when the leading key has distinct prefixes.
        .groupBy(xxhash64("title"), "source", "title")
        .agg(
            F.min("row_no").alias("row_no"),
            *(
                min_by(name, "row_no").alias(name)
                for name in ("base_id", "date", "journal")
            ),
        )
        .select("source", "row_no", "base_id", "title", "date", "journal")
    )


def clean_file_records(parsed_files: DataFrame) -> DataFrame:
    """Clean the records of accepted files, keeping duplicates. The reader has already handled missing-value markers."""
    return explode_file_records(parsed_files).select(
        "file_no",
        "record_no",
        clean_text(col("id"), markers_are_null=False).alias("base_id"),
        clean_text(col("title"), markers_are_null=False).alias("title"),
        parse_date(col("date")).alias("date"),
        clean_text(col("journal"), markers_are_null=False).alias("journal"),
        col("date").alias("raw_date"),
    )


def clean_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned id, title and journal of every raw publication and trial."""
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    return (
        clean_documents(raw_publications, model.PUBLICATION)
        .unionByName(clean_documents(raw_trials, model.TRIAL), allowMissingColumns=True)
        .select("source", "row_no", "base_id", "title", "journal")
    )


def parse_document_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the date of every raw publication and trial, adding the matched format (`reading`) and an ISO string."""
    ensure_checkpoint_dir(spark)
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )

    matched_format = (
        when(col("date").isNull(), "none")
        .when(col("raw_date").contains("-"), "iso")
        .when(col("raw_date").rlike(MONTH_FIRST_PATTERN), "month_first")
        .when(col("raw_date").contains("/"), "day_first")
        .otherwise("named_month")
    )
    publications = raw_publications.select(
        lit(model.PUBLICATION).alias("source"), "row_no", "date"
    )
    trials = raw_trials.select(lit(model.TRIAL).alias("source"), "row_no", "date")
    dates = (
        repartition_small_scan(publications, "row_no")
        .unionByName(repartition_small_scan(trials, "row_no"))
        .withColumns({"raw_date": trim("date"), "date": parse_date(col("date"))})
        .select("source", "row_no", matched_format.alias("reading"), "date")
        .checkpoint()
    )
    log.info(
        "%d dates are missing or unreadable", dates.filter(col("date").isNull()).count()
    )
    return dates.withColumn(
        "iso_date", concat(col("date").cast("string"), lit(MIDNIGHT_UTC))
    )


def curate_drugs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the distinct cleaned drug names with their ATC code and their position in the list."""
    raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs.parquet"
    )
    return curate_drug_list(raw_drugs, output or make_scratch_path(spark, "drugs"))


def curate_drug_list(raw_drugs: DataFrame, output: str) -> DataFrame:
    """Like `curate_drugs`, but take raw rows from any reader, such as `read_export` on a CSV file."""
    drugs = with_row_number(curated_drugs(raw_drugs), ["row_no"])
    drugs.write.parquet(output)
    return raw_drugs.sparkSession.read.parquet(output)


def curate_publications(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write cleaned publications deduplicated by title, keeping the first row. Null titles form one group."""
    output = output or make_scratch_path(spark, "publications")
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    publications = (
        clean_documents(raw_publications, model.PUBLICATION)
        .groupBy(xxhash64("title"), "title")
        .agg(
            *(
                min_by(name, "row_no").alias(name)
                for name in ("row_no", "base_id", "date", "journal")
            )
        )
        .select("row_no", "base_id", "title", "date", "journal")
    )
    publications.write.parquet(output)
    return spark.read.parquet(output)


def curate_trials(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write cleaned trials deduplicated by title, keeping the first row. Trials with a null title are dropped."""
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    return curate_trial_register(
        raw_trials, output or make_scratch_path(spark, "trials")
    )


def curate_trial_register(raw_trials: DataFrame, output: str) -> DataFrame:
    """Like `curate_trials`, but take raw rows from any reader, such as `read_export` on a CSV file."""
    trials = (
        clean_documents(raw_trials, model.TRIAL)
        .filter(col("title").isNotNull())
        .groupBy("title")
        .agg(
            *(
                min_by(name, "row_no").alias(name)
                for name in ("row_no", "base_id", "date", "journal")
            )
        )
        .select("row_no", "base_id", "title", "date", "journal")
    )
    trials.write.parquet(output)
    return raw_trials.sparkSession.read.parquet(output)


def journal_dimension(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the sorted, distinct journals of the curated documents. Journals found only in dropped rows are omitted."""
    output = output or make_scratch_path(spark, "journals")
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )

    names = (
        curated_documents(raw_publications, raw_trials)
        .select(col("journal").alias("name"))
        .dropna()
        .distinct()
    )
    with_row_number(names, ["name"]).write.parquet(output)
    return spark.read.parquet(output)


def documents_with_journal_id(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write publications and trials as one `documents` table with a foreign key to a `journals` table."""
    ensure_checkpoint_dir(spark)
    output = output or make_scratch_path(spark, "relational")
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    documents = curated_documents(raw_publications, raw_trials).checkpoint()

    names = documents.select(col("journal").alias("name")).dropna().distinct()
    with_row_number(names, ["name"], "journal_id").write.parquet(f"{output}/journals")
    journals = spark.read.parquet(f"{output}/journals")
    (
        documents.join(journals, col("journal") == col("name"), "left")
        .select("source", "row_no", "base_id", "title", "date", "journal_id")
        .write.parquet(f"{output}/documents")
    )

    written = spark.read.parquet(f"{output}/documents")
    orphan = (
        written.select("journal_id")
        .dropna()
        .distinct()
        .join(journals, "journal_id", "left_anti")
        .first()
    )
    if orphan:
        raise ValueError(
            f"Documents refer to journal {orphan.journal_id}, which does not exist"
        )
    return written


def check_publication_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each file's format, status and record count. Write rejected files with their content to `output`."""
    ensure_checkpoint_dir(spark)
    output = output or make_scratch_path(spark, "refused-files")
    files = spark.read.schema(model.PUBLICATION_FILES_SCHEMA).parquet(
        f"{folder}/publication_files.parquet"
    )

    with few_files_at_a_time(spark):
        file_statuses = (
            parse_files(repartition_small_scan(files, "file_no"))
            .select(
                "file_no",
                "format",
                "status",
                array_size("records").cast("bigint").alias("n_records"),
            )
            .checkpoint()
        )
    rejected_files = file_statuses.filter(col("status") != "ok").join(files, "file_no")
    rejected_files.select("file_no", "file_name", "status", "content").write.parquet(
        output
    )
    return file_statuses


def read_publication_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records of the parseable CSV files, each with its position in its file."""
    files = spark.read.schema(model.PUBLICATION_FILES_SCHEMA).parquet(
        f"{folder}/publication_files.parquet"
    )
    return explode_file_records(
        parse_files(repartition_small_scan(files, "file_no"), formats=["csv"])
    )


def read_publication_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records of the JSON files that parse once trailing commas are removed."""
    files = spark.read.schema(model.PUBLICATION_FILES_SCHEMA).parquet(
        f"{folder}/publication_files.parquet"
    )
    return extract_and_log_records(
        parse_files(repartition_small_scan(files, "file_no"), formats=["json"])
    )


def extract_and_log_records(parsed_files: DataFrame) -> DataFrame:
    """Return the records of the parsed files, and log how many files of a known format failed to parse."""
    ensure_checkpoint_dir(parsed_files.sparkSession)
    with few_files_at_a_time(parsed_files.sparkSession):
        parsed_files = parsed_files.checkpoint()
    unreadable_files = parsed_files.filter(
        col("format").isNotNull() & (col("status") != "ok")
    )
    log.info("%d files are unreadable", unreadable_files.count())
    return explode_file_records(parsed_files)


def ingest_publication_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest all delivered files into a cleaned `publications` table, and list rejected files in `refused_files`."""
    files = spark.read.schema(model.PUBLICATION_FILES_SCHEMA).parquet(
        f"{folder}/publication_files.parquet"
    )
    parsed_files = parse_files(repartition_small_scan(files, "file_no"))
    return ingest_parsed_files(
        parsed_files, output or make_scratch_path(spark, "ingested")
    )


def ingest_parsed_files(parsed_files: DataFrame, output: str) -> DataFrame:
    """Like `ingest_publication_files`, but take any parsed files, e.g. from `read_files` on an ordered list of paths.

    Records are deduplicated by title, keeping the first by `file_no`, then by `record_no`.
    """
    spark = parsed_files.sparkSession
    ensure_checkpoint_dir(spark)
    with few_files_at_a_time(spark):
        parsed_files = parsed_files.checkpoint()
    rejected_files = parsed_files.filter(col("status") != "ok").select(
        "file_no", "file_name", "status"
    )
    rejected_files.write.parquet(f"{output}/refused_files")

    first_record = F.min(struct("file_no", "record_no", "base_id", "date", "journal"))
    (
        clean_file_records(parsed_files)
        .groupBy("title")
        .agg(first_record.alias("first"))
        .select(
            "first.file_no",
            "first.record_no",
            "first.base_id",
            "title",
            "first.date",
            "first.journal",
        )
        .write.parquet(f"{output}/publications")
    )
    return spark.read.parquet(f"{output}/publications")
