"""Approximate aggregations. Each task builds one bounded-size sketch per group, and only the sketches are shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    datediff,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lpad,
    min_by,
    percentile_approx,
    pmod,
    to_json,
    trunc,
    xxhash64,
    year,
)

from drugweave import model
from drugweave.functions.columns import utc_date
from drugweave.operators.matching import tag_drugs
from drugweave.operators.skew import with_rank
from drugweave.plans.cleaning import clean_documents, curated_documents, curated_drugs
from drugweave.sources.folders import ensure_checkpoint_dir, make_scratch_path

# HyperLogLog with 2^13 registers: at most 8 kB, nearly exact up to a few hundred values, about 1% error above that.
HLL_BITS = 13

# Minimum share of all mentions for a pair to be reported. With this many counters, the frequent-items sketch's error is
# under 0.003% of the total, so no pair above 0.02% is missed and none below 0.01% is reported.
HEAVY_HITTER_MIN_SHARE = 0.00015
HEAVY_HITTER_COUNTERS = 60_000
HEAVY_HITTER_SHARDS = 16

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_journal_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank journals by their approximate distinct drug count, using bounded memory per journal."""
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

    journals = (
        documents.filter(col("journal").isNotNull())
        .withColumn("drug", explode("drugs"))
        .groupBy("journal")
        .agg(
            count("*").alias("n_mentions"),
            hll_sketch_estimate(hll_sketch_agg("drug", HLL_BITS)).alias("est_drugs"),
        )
    )
    return with_rank(journals, "est_drugs")


def approx_drug_reach_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct journals that mention each drug, per year and overall (period `all`).

    One HLL sketch of journals per drug and month is written to `output`, and the rollup merges only those sketches.
    """
    output = output or make_scratch_path(spark, "monthly-reach")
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
    (
        documents.dropna(subset=["journal", "date"])
        .withColumn("drug", explode("drugs"))
        .groupBy("drug", trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("n_documents"),
            hll_sketch_agg("journal", HLL_BITS).alias("journals"),
        )
        .write.parquet(output)
    )

    periods = array(lpad(year("month").cast("string"), 4, "0"), lit("all"))
    return (
        spark.read.parquet(output)
        .withColumn("period", explode(periods))
        .groupBy("drug", "period")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            hll_sketch_estimate(hll_union_agg("journals")).alias("est_journals"),
        )
    )


def approx_frequent_drug_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent drug-journal pairs (heavy hitters) without keeping a count for every pair."""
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
    return estimate_frequent_pairs(
        documents.select(explode("drugs").alias("drug"), "journal")
    )


def estimate_frequent_pairs(mentions: DataFrame) -> DataFrame:
    """Return the most frequent (`drug`, `journal`) pairs, with estimated counts and the exact total.

    Pairs are hash-partitioned into shards with one sketch each, so that merging the sketches also runs in parallel.
    """
    ensure_checkpoint_dir(mentions.sparkSession)
    max_pairs_per_shard = int(1 / HEAVY_HITTER_MIN_SHARE) * 2
    top_k = call_function(
        "approx_top_k",
        col("pair"),
        lit(max_pairs_per_shard),
        lit(HEAVY_HITTER_COUNTERS),
    )
    shards = (
        mentions.filter(col("journal").isNotNull())
        .select(to_json(array("drug", "journal")).alias("pair"))
        .groupBy(pmod(xxhash64("pair"), lit(HEAVY_HITTER_SHARDS)))
        .agg(top_k.alias("top"), count("*").alias("n_mentions"))
        .checkpoint()
    )
    pair = from_json("item", "array<string>")
    return (
        shards.select(
            inline("top"), shards.agg(F.sum("n_mentions")).scalar().alias("n_total")
        )
        .filter(col("count") >= HEAVY_HITTER_MIN_SHARE * col("n_total"))
        .select(
            pair[0].alias("drug"),
            pair[1].alias("journal"),
            col("count").alias("est_documents"),
            "n_total",
        )
    )


def approx_fetch_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fetch delay quantiles per journal, to decide how long reports must accept late-arriving data.

    The delay is the number of days from a curated publication's date to the UTC date on which it was fetched.
    """
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )

    estimates = percentile_approx("delay", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        clean_documents(raw_publications, model.PUBLICATION)
        .withColumn("delay", datediff(utc_date(col("fetched_at")), "date"))
        .groupBy("title")
        .agg(
            min_by("journal", "row_no").alias("journal"),
            min_by("delay", "row_no").alias("delay"),
        )
        .dropna(subset=["journal", "delay"])
        .groupBy("journal")
        .agg(
            count("*").alias("n_publications"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
