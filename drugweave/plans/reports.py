"""Reports on drug coverage by journal and over time.

Mentions are first aggregated to one row per drug and journal, day or month, with partial aggregation before the
shuffle. Window functions only run over these aggregates, so partition size does not depend on a drug's popularity.
Totals that are joined back to their rows are checkpointed, which gives the join its own shuffle and lets Spark split
skewed partitions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    last,
    lit,
    median,
    min_by,
    month,
    nullif,
    posexplode,
    regexp_extract,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    trunc,
    unix_date,
    upper,
    when,
    year,
)

from drugweave import model
from drugweave.operators.matching import tag_drugs
from drugweave.operators.skew import with_rank
from drugweave.plans.cleaning import curated_documents, curated_drugs
from drugweave.plans.graph import get_drug_journal_links
from drugweave.sources.folders import ensure_checkpoint_dir

# Length of the ATC code prefix that identifies a class at levels 1 to 4.
ATC_PREFIX_LENGTHS = (1, 3, 4, 5)
ATC_CODE_PATTERN = r"\A *([A-Za-z][0-9]{2}[A-Za-z]{2})"

N_TOP_DRUGS = 5
N_JOURNALS_TO_FOLLOW = 10
FOLLOW_UP_DAYS = 365

# A surge month has at least SURGE_MIN_DOCUMENTS documents and exceeds SURGE_FACTOR times the previous 12 months' mean.
SURGE_MIN_DOCUMENTS = 5
SURGE_FACTOR = 3


def drug_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each drug's coverage in publications, trials and journals, including drugs with no mentions."""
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

    journal_sort_key = when(
        col("journal").isNotNull(), struct(-col("n_documents"), "journal")
    )
    coverage = (
        tag_drugs(curated_documents(raw_publications, raw_trials), drugs)
        .withColumn("drug", explode("drugs"))
        .groupBy("drug", "journal")
        .agg(
            count("*").alias("n_documents"),
            count_if(col("source") == model.TRIAL).alias("n_trials"),
            F.min("date").alias("earliest_date"),
            F.max("date").alias("latest_date"),
        )
        .groupBy("drug")
        .agg(
            F.sum(col("n_documents") - col("n_trials")).alias("n_publications"),
            F.sum("n_trials").alias("n_trials"),
            count("journal").alias("n_journals"),
            F.min("earliest_date").alias("earliest_date"),
            F.max("latest_date").alias("latest_date"),
            min_by("journal", journal_sort_key).alias("top_journal"),
        )
    )
    return (
        drugs.select(col("name").alias("drug"), "atccode")
        .join(coverage, "drug", "left")
        .fillna(0)
    )


def atc_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up drug coverage along the ATC hierarchy; drugs without a well-formed code are classed as `unknown`.

    Each document and journal counts once per class. Classes are deduplicated within each document's row, which avoids
    a distinct count of documents per class.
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

    code = nullif(upper(regexp_extract("atccode", ATC_CODE_PATTERN, 1)), lit(""))
    class_codes = [
        lit("all"),
        *(
            coalesce(substring(code, 1, width), lit("unknown"))
            for width in ATC_PREFIX_LENGTHS
        ),
    ]
    levels = lit(list(range(len(class_codes))))
    classes = arrays_zip(levels.alias("level"), array(class_codes).alias("class_code"))
    drugs = (
        curated_drugs(raw_drugs).select("name", classes.alias("classes")).checkpoint()
    )
    mentions = (
        tag_drugs(curated_documents(raw_publications, raw_trials), drugs)
        .select(explode("drugs").alias("name"), "source", "row_no", "journal")
        .checkpoint()
    )

    drug_counts = (
        drugs.join(mentions.groupBy("name").count(), "name", "left")
        .select(inline("classes"), "count")
        .groupBy("level", "class_code")
        .agg(count("*").alias("n_drugs"), count("count").alias("n_mentioned_drugs"))
    )
    coverage = (
        mentions.join(drugs, "name")
        .groupBy("row_no", "source", "journal")
        .agg(array_distinct(flatten(collect_list("classes"))).alias("classes"))
        .select(inline("classes"), "journal")
        .groupBy("level", "class_code", "journal")
        .count()
        .groupBy("level", "class_code")
        .agg(F.sum("count").alias("n_documents"), count("journal").alias("n_journals"))
    )
    return drug_counts.join(coverage, ["level", "class_code"], "left").fillna(0)


def journal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each journal's document counts, share of documents mentioning drugs, and total and exclusive drugs."""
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
    journal_documents = (
        documents.select("journal", "source", "drugs")
        .filter(col("journal").isNotNull())
        .checkpoint()
    )

    document_counts = journal_documents.groupBy("journal").agg(
        count_if(col("source") == model.PUBLICATION).alias("n_publications"),
        count_if(col("source") == model.TRIAL).alias("n_trials"),
        count_if(size("drugs") > 0).alias("n_mentioning"),
        (count_if(size("drugs") > 0) / count("*")).alias("mention_share"),
    )
    journal_drugs = journal_documents.select(
        "journal", explode("drugs").alias("drug")
    ).distinct()
    drug_counts = journal_drugs.groupBy("journal").agg(count("*").alias("n_drugs"))
    exclusive_counts = (
        journal_drugs.groupBy("drug")
        .agg(count("*").alias("n_journals"), F.min("journal").alias("journal"))
        .filter(col("n_journals") == 1)
        .groupBy("journal")
        .agg(count("*").alias("n_exclusive_drugs"))
    )
    return (
        document_counts.join(drug_counts, "journal", "left")
        .join(exclusive_counts, "journal", "left")
        .fillna(0)
    )


def top_drugs_per_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each journal's five most mentioned drugs, with their share of its documents that mention any drug."""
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

    # `n_led` counts a document only under its first drug, so it sums to the journal's distinct document count.
    mention_counts = (
        documents.filter(col("journal").isNotNull())
        .select("journal", posexplode("drugs").alias("index", "drug"))
        .groupBy("journal", "drug")
        .agg(
            count("*").alias("n_documents"), count_if(col("index") == 0).alias("n_led")
        )
        .checkpoint()
    )
    totals = mention_counts.groupBy("journal").agg(F.sum("n_led").alias("n_mentioning"))

    # Spark pushes the limit on `place` below the shuffle, so even a hot journal shuffles only a few rows per task.
    rank_window = Window.partitionBy("journal").orderBy(desc("n_documents"), "drug")
    return (
        mention_counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= N_TOP_DRUGS)
        .join(totals, "journal")
        .withColumn("share", col("n_documents") / col("n_mentioning"))
        .select("journal", "drug", "place", "n_documents", "share")
    )


def yearly_journal_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank journals within each year by distinct drugs mentioned, and include new and cumulative drug counts."""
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

    yearly_counts = (
        documents.dropna(subset=["journal", "date"])
        .withColumn("drug", explode("drugs"))
        .groupBy("drug", "journal")
        .agg(sort_array(collect_set(year("date"))).alias("years"))
        .select("journal", posexplode("years").alias("index", "year"))
        .groupBy("year", "journal")
        .agg(
            count("*").alias("n_drugs"),
            count_if(col("index") == 0).alias("n_new_drugs"),
        )
        .withColumn(
            "n_drugs_so_far",
            F.sum("n_new_drugs").over(Window.partitionBy("journal").orderBy("year")),
        )
    )
    return with_rank(yearly_counts, "n_drugs", within=["year"])


def first_reporting_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Return how often each journal is first to mention a drug, and its mean and median lag in days behind the first.

    An exact median is affordable because a journal has at most one lag value per listed drug.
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

    journal_first_dates = (
        documents.dropna(subset=["journal", "date"])
        .withColumn("drug", explode("drugs"))
        .groupBy("drug", "journal")
        .agg(F.min("date").alias("earliest_date"))
        .checkpoint()
    )
    drug_first_dates = (
        journal_first_dates.groupBy("drug")
        .agg(F.min("earliest_date").alias("first_date"))
        .checkpoint()
    )
    return (
        journal_first_dates.join(drug_first_dates, "drug")
        .withColumn("lag", datediff("earliest_date", "first_date"))
        .groupBy("journal")
        .agg(
            count("*").alias("n_drugs"),
            count_if(col("lag") == 0).alias("n_first"),
            avg("lag").alias("mean_lag_days"),
            median("lag").alias("median_lag_days"),
        )
    )


def journals_to_follow(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to ten journals by greedy maximum coverage of drugs, since the top ten by drug count mostly overlap.

    Each iteration picks the journal that adds the most uncovered drugs, breaking ties by name. This achieves at least
    63% of the optimal coverage (Nemhauser et al., 1978). Each iteration only reads the drugs that are still uncovered.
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

    uncovered = (
        documents.select("journal", explode("drugs").alias("drug")).dropna().distinct()
    )
    selected, n_covered = [], 0
    for rank in range(1, N_JOURNALS_TO_FOLLOW + 1):
        uncovered = uncovered.checkpoint()
        marginal_gains = uncovered.groupBy("journal").agg(
            count("*").alias("n_new_drugs")
        )
        best = marginal_gains.orderBy(desc("n_new_drugs"), "journal").first()
        if best is None:
            break
        n_covered += best.n_new_drugs
        selected.append((rank, best.journal, best.n_new_drugs, n_covered))
        covered = uncovered.filter(col("journal") == best.journal).select("drug")
        uncovered = uncovered.join(covered, "drug", "left_anti")
    return spark.createDataFrame(
        selected, "place int, journal string, n_new_drugs bigint, n_drugs_so_far bigint"
    )


def journal_coverage_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the drugs each journal retained, added and dropped between the saved graph and the current raw tables.

    Only drugs on both drug lists are counted, so that changes to the list are not mistaken for changes in coverage.
    """
    nodes = spark.read.schema(model.NODES_SCHEMA).parquet(
        f"{folder}/saved_nodes.parquet"
    )
    links = spark.read.schema(model.LINKS_SCHEMA).parquet(
        f"{folder}/saved_links.parquet"
    )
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
    documents = tag_drugs(curated_documents(raw_publications, raw_trials), drugs)

    shared_drugs = drugs.select("name").intersect(
        nodes.filter(col("type") == model.DRUG_NODE).select("name")
    )
    previous = get_drug_journal_links(nodes, links).select(
        "journal", "drug", lit(False).alias("now")
    )
    current = documents.select(
        "journal", explode("drugs").alias("drug"), lit(True).alias("now")
    )
    return (
        previous.unionByName(current)
        .dropna()
        .groupBy("journal", "drug")
        .agg(bool_or(~col("now")).alias("before"), bool_or("now").alias("now"))
        .join(shared_drugs, col("drug").eqNullSafe(col("name")), "left_semi")
        .groupBy("journal")
        .agg(
            count_if(col("before") & col("now")).alias("n_kept"),
            count_if(~col("before")).alias("n_taken_up"),
            count_if(~col("now")).alias("n_dropped"),
        )
    )


def drug_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count each drug's mentions per month, with previous-month, previous-12-month and running totals; flag surges."""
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

    month_window = Window.partitionBy("drug").orderBy(
        year("month") * 12 + month("month")
    )
    has_min_volume = col("n_documents") >= SURGE_MIN_DOCUMENTS
    return (
        documents.filter(col("date").isNotNull())
        .withColumn("drug", explode("drugs"))
        .groupBy("drug", trunc("date", "month").alias("month"))
        .agg(count("*").alias("n_documents"))
        .withColumns(
            {
                "n_previous_month": F.sum("n_documents").over(
                    month_window.rangeBetween(-1, -1)
                ),
                "n_previous_year": F.sum("n_documents").over(
                    month_window.rangeBetween(-12, -1)
                ),
                "n_so_far": F.sum("n_documents").over(month_window),
            }
        )
        .fillna(0)
        .withColumn(
            "is_surge",
            has_min_volume
            & (12 * col("n_documents") > SURGE_FACTOR * col("n_previous_year")),
        )
    )


def latest_trial_before_publication(spark: SparkSession, folder: str) -> DataFrame:
    """For each publication and drug it mentions, return the drug's latest trial on or before the publication date.

    This is an as-of join, with ties broken by lowest `row_no`. The latest trial is forward-filled over each drug's
    dates and publications are equi-joined on drug and date, which avoids a range join of trials and publications.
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
    mentions = documents.select(
        explode("drugs").alias("drug"), "source", "row_no", "date"
    ).checkpoint()

    trial = when(
        col("trial_row_no").isNotNull(),
        struct("trial_row_no", col("date").alias("trial_date")),
    )
    latest_trial_by_date = (
        mentions.filter(col("date").isNotNull())
        .groupBy("drug", "date")
        .agg(
            F.min(when(col("source") == model.TRIAL, col("row_no"))).alias(
                "trial_row_no"
            )
        )
        .withColumn(
            "latest",
            last(trial, ignorenulls=True).over(
                Window.partitionBy("drug").orderBy("date")
            ),
        )
        .select("drug", "date", "latest.trial_row_no", "latest.trial_date")
    )
    return (
        mentions.filter(col("source") == model.PUBLICATION)
        .join(latest_trial_by_date, ["drug", "date"], "left")
        .select(
            "drug",
            col("row_no").alias("publication_row_no"),
            col("date").alias("publication_date"),
            "trial_row_no",
            "trial_date",
            datediff("date", "trial_date").alias("gap_days"),
        )
    )


def trial_follow_up_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count a drug's publications in the year before and after each trial, and distinct journals in the year after.

    Journals are counted with a sweep line. A journal is active on days when its next publication is at most a year
    ahead, so each publication day ends an interval that starts no earlier than the journal's previous publication day.
    A running sum of the +1 start and -1 end events gives the distinct journal count.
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
    mentions = (
        documents.filter(col("date").isNotNull())
        .select(
            explode("drugs").alias("drug"),
            "source",
            "row_no",
            "journal",
            unix_date("date").alias("day"),
        )
        .checkpoint()
    )
    trials = mentions.filter(col("source") == model.TRIAL)

    previous_day = lag("day").over(Window.partitionBy("drug", "journal").orderBy("day"))
    journal_delta = col("journal").isNotNull().cast("int")
    start_event = struct(
        col("opens").alias("day"),
        lit(0).alias("n_publications"),
        journal_delta.alias("change"),
    )
    end_event = struct("day", "n_publications", (-journal_delta).alias("change"))
    events = (
        mentions.filter(col("source") == model.PUBLICATION)
        .groupBy("drug", "journal", "day")
        .agg(count("*").alias("n_publications"))
        .withColumn("opens", greatest(col("day") - FOLLOW_UP_DAYS, previous_day))
        .select("drug", inline(array(start_event, end_event)))
    )

    day_window = Window.partitionBy("drug").orderBy("day")
    trial_day_counts = (
        events.unionByName(
            trials.select("drug", "day", lit(1).alias("n_trials")),
            allowMissingColumns=True,
        )
        .groupBy("drug", "day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_publications", "change", "n_trials")
            )
        )
        .withColumns(
            {
                "n_before": F.sum("n_publications").over(
                    day_window.rangeBetween(-FOLLOW_UP_DAYS, -1)
                ),
                "n_after": F.sum("n_publications").over(
                    day_window.rangeBetween(1, FOLLOW_UP_DAYS)
                ),
                "n_journals_after": F.sum("change").over(day_window),
            }
        )
        .filter(col("n_trials") > 0)
        .fillna(0, ["n_before", "n_after", "n_journals_after"])
    )
    return trials.join(trial_day_counts, ["drug", "day"]).select(
        "drug",
        col("row_no").alias("trial_row_no"),
        date_from_unix_date("day").alias("trial_date"),
        "n_before",
        "n_after",
        "n_journals_after",
    )
