"""Structured Streaming jobs that incrementally update the output tables as raw data arrives.

`landing` holds the raw tables, each a directory that keeps receiving Parquet files; the drug list is read once, at
startup. A stream processes the available files and stops, unless given a continuous `trigger` such as
`{"processingTime": "1 minute"}`. Late rows are never dropped, so there are no watermarks.

Spark may replay a micro-batch after a failure. Each stream commits the batch ID together with its results, so it
detects replays and applies every batch exactly once. Each batch is appended to a table as a new directory, and readers
merge the directories. Tiered compaction ensures a row is rewritten only a few times, however long a stream runs.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    isnull,
    lit,
    min_by,
    pmod,
    sha2,
    size,
    struct,
    to_json,
    trunc,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from drugweave import model
from drugweave.functions.columns import MICROS_PER_DAY, utc_date
from drugweave.operators.matching import tag_drugs
from drugweave.operators.skew import salted_join, with_rank
from drugweave.plans.cleaning import clean_documents, clean_file_records, curated_drugs
from drugweave.sources.files import parse_files
from drugweave.sources.folders import Manifest, ensure_checkpoint_dir
from drugweave.streaming.history import HistoryTable

FILES_PER_BATCH = 1000
AVAILABLE_NOW = {"availableNow": True}

# Maximum delay between fetching a trial and a publication for the publication to count as a report of that trial.
MAX_DELAY_DAYS = 365
MAX_DELAY_MICROS = MAX_DELAY_DAYS * MICROS_PER_DAY


def start_publication_files(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest CSV and JSON files as they arrive, upserting into `publications` and appending to `refused_files`.

    A late-arriving file with a lower file number supersedes existing records with the same title. Apply
    `deduplicate_by_file_order` when reading `publications`.
    """
    ensure_checkpoint_dir(spark)
    manifest = Manifest(spark, output)
    files = (
        spark.readStream.schema(model.PUBLICATION_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{landing}/publication_files.parquet")
    )

    def upsert_batch(parsed_files: DataFrame, batch_id: int) -> None:
        if batch_id <= manifest.facts.get("last_batch", -1):
            return
        parsed_files = parsed_files.checkpoint()
        rejected_files = parsed_files.filter(col("status") != "ok").select(
            "file_no", "file_name", "status"
        )
        rejected_files.write.parquet(manifest.new_folder("refused_files", append=True))
        deduplicate_by_file_order(clean_file_records(parsed_files)).write.parquet(
            manifest.new_folder("publications", append=True)
        )
        if to_compact := manifest.take_full_tiers("publications"):
            deduplicate_by_file_order(spark.read.parquet(*to_compact)).write.parquet(
                manifest.new_folder("publications", append=True)
            )
        if to_compact := manifest.take_full_tiers("refused_files"):
            spark.read.parquet(*to_compact).write.parquet(
                manifest.new_folder("refused_files", append=True)
            )
        manifest.commit(last_batch=batch_id)

    writer = (
        parse_files(files).writeStream.foreachBatch(upsert_batch).trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output}/_progress").start()


def deduplicate_by_file_order(publications: DataFrame) -> DataFrame:
    """Return the first record for each title across batches, ordered by file number and then record number."""
    return (
        publications.groupBy("title")
        .agg(
            F.min(struct("file_no", "record_no", "base_id", "date", "journal")).alias(
                "first"
            )
        )
        .select(
            "first.file_no",
            "first.record_no",
            "first.base_id",
            "title",
            "first.date",
            "first.journal",
        )
    )


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row for each previously unseen value of `keys`. The state store holds a 32-byte digest per key.

    Streaming deduplication has no map-side combine, so each task deduplicates locally first. A hot key is then shuffled
    to its state partition a few times per task rather than once per row.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    keyed_df = df.withColumn("digest", unhex(sha2(to_json(struct(*keys)), 256)))
    return (
        keyed_df.mapInArrow(deduplicate_locally, keyed_df.schema)
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def start_mention_alerts(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append one row to `alerts` per drug in each new (source, title). Duplicates are dropped before drug matching."""
    ensure_checkpoint_dir(spark)
    manifest = Manifest(spark, output)
    drugs = curated_drugs(
        spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
            f"{landing}/raw_drugs.parquet"
        )
    ).checkpoint()
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    raw_publications = reader.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{landing}/raw_publications.parquet"
    )
    raw_trials = reader.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{landing}/raw_trials.parquet"
    )

    titles = (
        clean_documents(raw_publications, model.PUBLICATION)
        .unionByName(clean_documents(raw_trials, model.TRIAL), allowMissingColumns=True)
        .select("source", "title", "row_no")
    )

    def append_alerts(new_titles: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too, since deduplication only commits its state when the batch is evaluated.
        new_titles = new_titles.checkpoint()
        if batch_id <= manifest.facts.get("last_batch", -1):
            return
        (
            tag_drugs(new_titles, drugs)
            .select(explode("drugs").alias("drug"), "source", "title", "row_no")
            .write.parquet(manifest.new_folder("alerts", append=True))
        )
        if to_compact := manifest.take_full_tiers("alerts"):
            spark.read.parquet(*to_compact).write.parquet(
                manifest.new_folder("alerts", append=True)
            )
        manifest.commit(last_batch=batch_id)

    writer = (
        deduplicate_stream(titles, ["source", "title"])
        .writeStream.foreachBatch(append_alerts)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output}/_progress").start()


def start_weekly_counts(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert publication counts per drug and UTC week of `fetched_at` into `weekly_counts`, including late data.

    A title increments `n_titles` only on its first occurrence in a week, so both counts are additive. Apply
    `aggregate_weekly_totals` when reading the table.
    """
    ensure_checkpoint_dir(spark)
    manifest = Manifest(spark, output)
    drugs = curated_drugs(
        spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
            f"{landing}/raw_drugs.parquet"
        )
    ).checkpoint()
    raw_publications = (
        spark.readStream.schema(model.RAW_PUBLICATIONS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{landing}/raw_publications.parquet")
    )

    titles = (
        clean_documents(raw_publications, model.PUBLICATION)
        .filter(col("fetched_at").isNotNull())
        .select(trunc(utc_date(col("fetched_at")), "week").alias("week_start"), "title")
    )
    increments = titles.withColumns({"n_rows": lit(1), "n_titles": lit(0)}).unionByName(
        deduplicate_stream(titles, ["week_start", "title"]).withColumns(
            {"n_rows": lit(0), "n_titles": lit(1)}
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too, since deduplication only commits its state when the batch is evaluated.
        title_counts = (
            batch_df.groupBy("week_start", "title")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_titles").alias("n_titles"))
            .checkpoint()
        )
        if batch_id <= manifest.facts.get("last_batch", -1):
            return
        mentions = tag_drugs(
            title_counts, drugs, keys=["week_start", "title"]
        ).withColumn("drug", explode("drugs"))
        aggregate_weekly_totals(mentions).write.parquet(
            manifest.new_folder("weekly_counts", append=True)
        )
        if to_compact := manifest.take_full_tiers("weekly_counts"):
            aggregate_weekly_totals(spark.read.parquet(*to_compact)).write.parquet(
                manifest.new_folder("weekly_counts", append=True)
            )
        manifest.commit(last_batch=batch_id)

    writer = increments.writeStream.foreachBatch(upsert_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{output}/_progress").start()


def aggregate_weekly_totals(counts: DataFrame) -> DataFrame:
    """Sum the row counts and distinct title counts for each week and drug across batches."""
    return counts.groupBy("week_start", "drug").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_titles").alias("n_titles")
    )


def start_journal_ranking(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert into `journal_mentions` and overwrite the journal `ranking` after each batch.

    A title is owned by the row with the lowest `row_no` so far, tracked in `title_owners` by a digest of the source and
    title. When a lower row arrives late, the title's drug mentions are retracted from the previous owner's journal and
    added to the new owner's. A journal's count changes only by the (drug, journal) pairs that the batch adds or removes.
    `journal_mentions` and `title_owners` are both a `HistoryTable`: read the mentions with the `recursiveFileLookup`
    option and apply `net_mentions`.
    """
    ensure_checkpoint_dir(spark)
    manifest = Manifest(spark, output)
    drugs = curated_drugs(
        spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
            f"{landing}/raw_drugs.parquet"
        )
    ).checkpoint()
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    raw_publications = reader.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{landing}/raw_publications.parquet"
    )
    raw_trials = reader.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{landing}/raw_trials.parquet"
    )

    records = (
        clean_documents(raw_publications, model.PUBLICATION)
        .unionByName(clean_documents(raw_trials, model.TRIAL), allowMissingColumns=True)
        .select("source", "row_no", "title", "journal")
    )
    owners = HistoryTable(
        manifest,
        "title_owners",
        "digest binary, row_no bigint, journal string",
        ["digest"],
        first_owners,
    )
    mention_keys = ["drug", "journal"]
    mention_schema = "drug string, journal string, n_documents bigint"
    mentions = HistoryTable(
        manifest, "journal_mentions", mention_schema, mention_keys, net_mentions
    )

    def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= manifest.facts.get("last_batch", -1):
            return
        first_rows = batch_df.groupBy("title", "source").agg(
            F.min("row_no").alias("row_no"),
            min_by("journal", "row_no").alias("journal"),
        )
        digest = unhex(sha2(concat_ws(":", "source", "title"), 256))
        candidates = (
            tag_drugs(first_rows, drugs)
            .filter(size("drugs") > 0)
            .select(digest.alias("digest"), "row_no", "journal", "drugs")
            .checkpoint()
        )

        new_owners = candidates.withColumn("former_journal", lit(None).cast("string"))
        if "title_owners" in manifest.folders:
            former_owners = first_owners(owners.look_up(candidates)).toDF(
                "digest", "former_row_no", "former_journal"
            )
            new_owners = (
                candidates.join(former_owners, "digest", "left")
                .filter(
                    col("former_row_no").isNull()
                    | (col("row_no") < col("former_row_no"))
                )
                .checkpoint()
            )

        additions = new_owners.select(
            explode("drugs").alias("drug"), "journal", lit(1).alias("n_documents")
        )
        retractions = new_owners.select(
            explode("drugs").alias("drug"),
            col("former_journal").alias("journal"),
            lit(-1).alias("n_documents"),
        )
        changes = net_mentions(
            additions.unionByName(retractions).filter(col("journal").isNotNull())
        ).checkpoint()

        drug_counts = changes.select("journal", lit(1).alias("n_drugs"))
        if "ranking" in manifest.folders:
            previous_mentions = net_mentions(mentions.look_up(changes))
            delta = when(isnull("n_before"), 1).when(
                col("n_before") + col("n_documents") == 0, -1
            )
            drug_counts = (
                changes.join(
                    previous_mentions.withColumnRenamed("n_documents", "n_before"),
                    mention_keys,
                    "left",
                )
                .select("journal", delta.alias("n_drugs"))
                .unionByName(
                    spark.read.schema("journal string, n_drugs bigint").parquet(
                        *manifest.folders["ranking"]
                    )
                )
            )
        journals = (
            drug_counts.groupBy("journal")
            .agg(F.sum("n_drugs").alias("n_drugs"))
            .filter(col("n_drugs") > 0)
        )
        with_rank(journals, "n_drugs").write.parquet(manifest.new_folder("ranking"))

        mentions.append(changes)
        owners.append(new_owners.select("digest", "row_no", "journal"))
        manifest.commit(last_batch=batch_id)

    writer = records.writeStream.foreachBatch(update_ranking).trigger(**trigger)
    return writer.option("checkpointLocation", f"{output}/_progress").start()


def first_owners(owners: DataFrame) -> DataFrame:
    """Return the lowest `row_no` and its journal for each title digest across batches."""
    return owners.groupBy("digest").agg(
        F.min("row_no").alias("row_no"), min_by("journal", "row_no").alias("journal")
    )


def net_mentions(changes: DataFrame) -> DataFrame:
    """Sum additions and retractions for each drug and journal across batches, dropping pairs that net to zero."""
    totals = changes.groupBy("drug", "journal").agg(
        F.sum("n_documents").alias("n_documents")
    )
    return totals.filter(col("n_documents") != 0)


def start_trial_reports(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join drug trials to publications with the same title fetched up to a year later, and append them to `pairs`.

    A pair is written as soon as both of its rows have arrived. Earlier rows are stored in the `seen_rows` table rather
    than in stream-stream join state, where all rows of a hot title would be processed by a single task.
    """
    ensure_checkpoint_dir(spark)
    manifest = Manifest(spark, output)
    drugs = curated_drugs(
        spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
            f"{landing}/raw_drugs.parquet"
        )
    ).checkpoint()
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    raw_publications = reader.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{landing}/raw_publications.parquet"
    )
    raw_trials = reader.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{landing}/raw_trials.parquet"
    )

    records = (
        clean_documents(raw_publications, model.PUBLICATION)
        .unionByName(clean_documents(raw_trials, model.TRIAL), allowMissingColumns=True)
        .filter(col("fetched_at").isNotNull())
        .select("source", "row_no", "title", unix_micros("fetched_at").alias("micros"))
    )
    seen_rows = HistoryTable(
        manifest,
        "seen_rows",
        "digest binary, source string, row_no bigint, micros bigint",
        ["digest"],
    )

    def append_pairs(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= manifest.facts.get("last_batch", -1):
            return
        new_rows = (
            tag_drugs(batch_df, drugs)
            .filter(size("drugs") > 0)
            .select(unhex(sha2("title", 256)).alias("digest"), *batch_df.columns)
            .checkpoint()
        )

        candidates = new_rows
        if "seen_rows" in manifest.folders:
            earliest, latest = new_rows.agg(
                F.min("micros") - MAX_DELAY_MICROS, F.max("micros") + MAX_DELAY_MICROS
            ).first()
            matching_history = seen_rows.look_up(
                new_rows, col("micros").between(earliest, latest)
            )
            candidates = new_rows.unionByName(
                matching_history, allowMissingColumns=True
            )

        # Bin the range join into year-long periods: a trial only joins publications in its own or the next period, and a
        # previously seen trial only joins new publications. `title` is non-null only for new rows.
        join_keys = ["digest", "period", "publication_is_new"]
        is_new = col("title").isNotNull()
        period = col("micros") - pmod("micros", lit(MAX_DELAY_MICROS))
        publications = (
            candidates.filter(col("source") == model.PUBLICATION)
            .withColumns({"period": period, "publication_is_new": is_new})
            .withColumnsRenamed({"row_no": "publication_row_no", "micros": "published"})
            .drop("source", "bucket")
        )
        trials = (
            candidates.filter(col("source") == model.TRIAL)
            .withColumn("period", explode(array(period, period + MAX_DELAY_MICROS)))
            .withColumn(
                "publication_is_new",
                explode(when(is_new, lit([True, False])).otherwise(lit([True]))),
            )
            .withColumnsRenamed(
                {
                    "row_no": "trial_row_no",
                    "micros": "registered",
                    "title": "trial_title",
                }
            )
            .drop("source", "bucket")
        )
        delay = col("published") - col("registered")
        (
            salted_join(trials, publications, join_keys)
            .filter(delay.between(0, MAX_DELAY_MICROS))
            .select(
                "trial_row_no",
                "publication_row_no",
                coalesce("title", "trial_title").alias("title"),
                floor(delay / MICROS_PER_DAY).cast("int").alias("delay_days"),
            )
            .write.parquet(manifest.new_folder("pairs", append=True))
        )

        seen_rows.append(new_rows.drop("title"))
        if to_compact := manifest.take_full_tiers("pairs"):
            spark.read.parquet(*to_compact).write.parquet(
                manifest.new_folder("pairs", append=True)
            )
        manifest.commit(last_batch=batch_id)

    writer = records.writeStream.foreachBatch(append_pairs).trigger(**trigger)
    return writer.option("checkpointLocation", f"{output}/_progress").start()
