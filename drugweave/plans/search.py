"""Text jobs on titles: inverted index, BM25 search, drug-word co-occurrence, and trial-to-publication matching.

For top-N window queries, Spark applies the limit in each task before the shuffle, so even a heavily skewed group
shuffles only a few rows per task.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    arrow_udf,
    avg,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    datediff,
    desc,
    explode,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    transform,
    when,
    xxhash64,
)

from drugweave import model
from drugweave.functions.columns import WORD_PATTERN
from drugweave.operators.matching import tag_drugs
from drugweave.operators.skew import salted_join
from drugweave.plans.cleaning import curated_documents, curated_drugs
from drugweave.sources.folders import ensure_checkpoint_dir, make_scratch_path

# Maximum title length, in words, for detecting repeated words within the row instead of by aggregation.
MAX_SEARCHED_WORDS = 50

# Default search queries.
SAVED_SEARCHES = (
    "velquorin relapse children",
    "randomised trial orquenol",
    "sleep quality night workers",
)
N_RESULTS = 20

# BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
B = 0.75

N_CONTEXT_WORDS = 5
MIN_COOCCURRENCES = 3

MIN_TITLE_SIMILARITY = Fraction(4, 5)

# Titles with fewer distinct words, such as "Reply to the editor", are too generic to identify a study.
MIN_TITLE_WORDS = 5

# Titles up to this size are indexed by word pairs, which are far more selective. Longer ones yield too many pairs.
MAX_PAIR_INDEX_WORDS = 40

# Maximum number of words ranked by frequency; their hashes take 16 MB.
MAX_RANKED_WORDS = 2_000_000


def title_word_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index with one row per word and document, its 1-based `positions` and its document frequency.

    All rows for a word go to one file, unless they are large enough to span several. Each file is sorted by word, so a
    filter on `word` benefits from Parquet page skipping.
    """
    counts_path = make_scratch_path(spark, "word-counts")
    output = output or make_scratch_path(spark, "word-index")
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )

    titles = (
        curated_documents(raw_publications, raw_trials)
        .select(
            "source",
            "row_no",
            regexp_extract_all("title", lit(WORD_PATTERN), 0).alias("words"),
        )
        .checkpoint()
    )
    # Materialize the counts so Spark has accurate size statistics and broadcasts them if the vocabulary is small.
    vocabulary = titles.select(explode(array_distinct("words")).alias("word"))
    vocabulary.groupBy("word").agg(F.count("*").alias("n_documents")).write.parquet(
        counts_path
    )

    # Most words occur once per title and need no aggregation. That check is quadratic in title length, so all words of
    # a long title are aggregated instead.
    occurrences = titles.select("*", posexplode("words").alias("index", "word"))
    n_words = F.size("words")
    occurs_once = (n_words <= MAX_SEARCHED_WORDS) & (
        F.size(array_remove("words", col("word"))) == n_words - 1
    )
    single_postings = occurrences.where(occurs_once).withColumn(
        "positions", array(col("index") + 1)
    )
    grouped_postings = (
        occurrences.where(~occurs_once)
        .groupBy("row_no", "source", "word")
        .agg(sort_array(collect_list(col("index") + 1)).alias("positions"))
    )
    (
        single_postings.select(grouped_postings.columns)
        .unionByName(grouped_postings)
        .join(spark.read.parquet(counts_path), "word")
        .select("word", "source", "row_no", "positions", "n_documents")
        .hint("rebalance", "word")
        .sortWithinPartitions("word")
        .write.parquet(output)
    )
    return spark.read.parquet(output)


def search_titles(
    spark: SparkSession, folder: str, searches: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Return the top 20 documents for each free-text query, ranked by BM25 (Robertson and Zaragoza, 2009).

    All queries share one scan, which retains only each title's length and matching terms. Scores are compared to six
    decimal places, with ties broken by source (publications first) and then by lowest `row_no`.
    """
    ensure_checkpoint_dir(spark)
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    queries = spark.createDataFrame(
        pa.table({"search": pa.array(set(searches), pa.string())})
    )
    query_words = array_distinct(
        regexp_extract_all(lower("search"), lit(WORD_PATTERN), 0)
    )
    query_terms = queries.withColumn("word", explode(query_words))

    all_query_words = regexp_extract_all(
        lower(lit(" ".join(searches))), lit(WORD_PATTERN), 0
    )
    titles = (
        curated_documents(raw_publications, raw_trials)
        .withColumn("words", regexp_extract_all("title", lit(WORD_PATTERN), 0))
        .select(
            "source",
            "row_no",
            F.size("words").alias("length"),
            F.filter("words", lambda word: array_contains(all_query_words, word)).alias(
                "hits"
            ),
        )
        .checkpoint()
    )
    n_titles, mean_length = (
        titles.where(col("length") > 0).agg(F.count("*"), avg("length")).first()
    )

    hits = titles.withColumn("word", explode(array_distinct("hits")))
    idf_weights = (
        hits.groupBy("word")
        .agg(
            log(1 + (n_titles - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias(
                "rarity"
            )
        )
        .join(query_terms, "word")
        .checkpoint()
    )
    term_freq = F.size("hits") - F.size(array_remove("hits", col("word")))
    length_norm = BM25_K1 * (1 - B + B * col("length") / lit(mean_length))
    rank_window = Window.partitionBy("search").orderBy(
        F.round("score", 6).desc(), col("source") != model.PUBLICATION, "row_no"
    )
    return (
        # Safe to broadcast: there is at most one IDF row per query and term, regardless of data size.
        hits.join(broadcast(idf_weights), "word")
        .groupBy("search", "source", "row_no")
        .agg(
            F.sum(
                col("rarity") * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
            ).alias("score")
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= N_RESULTS)
        .select("search", "place", "source", "row_no", "score")
    )


def drug_context_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five title words most associated with each drug, such as the conditions it is studied for.

    `share` is the fraction of documents containing the word that also mention the drug. All drug names are excluded,
    as are words that contain or are a substring of this drug's name.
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
    drugs = curated_drugs(raw_drugs)

    occurrences = (
        tag_drugs(curated_documents(raw_publications, raw_trials), drugs)
        .select(
            "drugs",
            array_distinct(regexp_extract_all("title", lit(WORD_PATTERN), 0)).alias(
                "words"
            ),
        )
        .checkpoint()
        .select("drugs", explode("words").alias("word"))
    )
    vocabulary = (
        occurrences.groupBy("word")
        .count()
        .join(drugs, col("word") == col("name"), "left_anti")
    )
    overlaps_name = col("word").contains(col("drug")) | col("drug").contains(
        col("word")
    )
    rank_window = Window.partitionBy("drug").orderBy(
        desc("share"), desc("n_together"), "word"
    )
    return (
        occurrences.select(explode("drugs").alias("drug"), "word")
        .groupBy("drug", "word")
        .agg(F.count("*").alias("n_together"))
        .where((col("n_together") >= MIN_COOCCURRENCES) & ~overlaps_name)
        .join(vocabulary, "word")
        .withColumn("share", col("n_together") / col("count"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= N_CONTEXT_WORDS)
        .select("drug", "word", "place", "n_together", "share")
    )


def match_trials_to_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Match trials to the publications that report them by title similarity, returning every qualifying pair."""
    ensure_checkpoint_dir(spark)
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )

    titles = (
        curated_documents(raw_publications, raw_trials)
        .select(
            "source",
            "row_no",
            array_distinct(regexp_extract_all("title", lit(WORD_PATTERN), 0)).alias(
                "words"
            ),
        )
        .checkpoint()
    )
    return find_similar_titles(
        titles.where(F.size("words") >= MIN_TITLE_WORDS), MIN_TITLE_SIMILARITY
    )


def trial_reporting_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many of each drug's trials are later published, to identify drugs with unreported results.

    A dated trial counts as reported if a publication with a near-duplicate title is dated on the same day or later.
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

    documents = (
        tag_drugs(
            curated_documents(raw_publications, raw_trials), curated_drugs(raw_drugs)
        )
        .where(col("date").isNotNull())
        .withColumn(
            "words", array_distinct(regexp_extract_all("title", lit(WORD_PATTERN), 0))
        )
        .select("source", "row_no", "words", "date", "drugs")
        .checkpoint()
    )
    is_trial = col("source") == model.TRIAL
    trials = documents.where(is_trial).select(
        col("row_no").alias("trial_row_no"), "date", "drugs"
    )
    publications = documents.where(~is_trial).select(
        col("row_no").alias("publication_row_no"), col("date").alias("published")
    )
    delays = (
        find_similar_titles(
            documents.where(F.size("words") >= MIN_TITLE_WORDS), MIN_TITLE_SIMILARITY
        )
        .join(publications, "publication_row_no")
        .join(trials, "trial_row_no")
        .where(col("published") >= col("date"))
        .groupBy("trial_row_no")
        .agg(F.min(datediff("published", "date")).alias("delay"))
    )
    return (
        trials.join(delays, "trial_row_no", "left")
        .withColumn("drug", explode("drugs"))
        .groupBy("drug")
        .agg(
            F.count("*").alias("n_trials"),
            F.count("delay").alias("n_reported"),
            avg("delay").alias("mean_days"),
        )
    )


def find_similar_titles(
    titles: DataFrame, threshold: Fraction, max_ranked_words: int = MAX_RANKED_WORDS
) -> DataFrame:
    """Return all (`trial_row_no`, `publication_row_no`) pairs with a `jaccard` similarity of at least `threshold`.

    `titles` must have `source`, `row_no` and `words` (a non-empty array of distinct values), and is scanned repeatedly.

    Uses prefix filtering (Bayardo et al., WWW 2007): with words sorted by ascending frequency, two similar titles must
    have overlapping prefixes, so only prefix words form the signatures used as join keys. A bitmap filter (Sandes et
    al., 2020) then prunes nearly all false positives before the word arrays are joined back: the Hamming distance
    between two titles' bitmaps is a lower bound on the number of words in which they differ.
    """
    spark = titles.sparkSession
    candidates_path = make_scratch_path(spark, "candidates")

    def ceil_multiply(count: Column, factor: Fraction) -> Column:
        """Compute `ceil(count * factor)` using integer arithmetic."""
        scaled = count.cast("bigint") * factor.numerator + factor.denominator - 1
        return call_function("div", scaled, lit(factor.denominator))

    # Any global word order is correct, so only words with more than 1 / `max_ranked_words` of all occurrences are sent
    # to the tasks. There are fewer than `max_ranked_words` of these. All other words are treated as equally rare.
    is_trial = col("source") == model.TRIAL
    hashed_titles = titles.select(
        is_trial.alias("is_trial"),
        "row_no",
        transform("words", lambda word: xxhash64(word)).alias("words"),
    )
    word_counts = (
        hashed_titles.select(explode("words").alias("word"))
        .groupBy("word")
        .count()
        .checkpoint()
    )
    frequent_words = word_counts.where(
        col("count") > word_counts.agg(F.sum("count") / max_ranked_words).scalar()
    )
    words_by_frequency = frequent_words.toArrow().sort_by("count")["word"].to_numpy()

    @arrow_udf("struct<rarest_first: array<bigint>, bitmap: bigint>")
    def sort_by_frequency(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rank_index = pd.Index(words_by_frequency)
        for batch in batches:
            sizes = batch.value_lengths().to_numpy()
            words = batch.flatten().to_numpy()
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            ordered = words[
                np.lexsort(
                    (
                        words,
                        rank_index.get_indexer(words),
                        np.repeat(np.arange(len(sizes)), sizes),
                    )
                )
            ]
            bitmaps = np.bitwise_xor.reduceat(1 << (words & 63), offsets[:-1])
            columns = [pa.ListArray.from_arrays(offsets, ordered), pa.array(bitmaps)]
            yield pa.StructArray.from_arrays(columns, ["rarest_first", "bitmap"])

    # If two titles must share k words, at most n - k + 1 words precede the second-rarest shared word in an n-word
    # title. Each title emits signatures twice: as the smaller side of a pair (higher k, shorter prefix) and as the
    # larger side. Signatures are word pairs, or single words where pairs would be too many or might not exist.
    size, position = col("size"), col("place")
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = ceil_multiply(size, threshold)
    max_unmatched = size - when(
        col("is_smaller"), ceil_multiply(size + size, overlap_ratio)
    ).otherwise(min_overlap)
    emits_single_word = ((min_overlap < 2) | (size > MAX_PAIR_INDEX_WORDS)) & (
        position <= max_unmatched
    )
    paired_words = concat(
        F.slice(
            "rarest_first",
            1,
            when(min_overlap <= MAX_PAIR_INDEX_WORDS, position).otherwise(0),
        ),
        F.slice("rarest_first", position + 1, emits_single_word.cast("int")),
    )
    trial_is_smaller = col("is_trial") == col("is_smaller")
    signatures = (
        hashed_titles.select(
            "is_trial",
            "row_no",
            F.size("words").alias("size"),
            sort_by_frequency("words").alias("ordered"),
        )
        .select(
            "is_trial",
            "row_no",
            "size",
            "ordered.*",
            explode(lit([True, False])).alias("is_smaller"),
        )
        .select(
            "*",
            posexplode(F.slice("rarest_first", 1, max_unmatched + 2)).alias(
                "place", "word"
            ),
        )
        .withColumn("partner", explode(paired_words))
        .select(
            "is_trial",
            "row_no",
            "size",
            "bitmap",
            xxhash64("word", "partner", trial_is_smaller).alias("key"),
        )
        .checkpoint()
    )

    payload_columns = ("row_no", "size", "bitmap")
    trial_signatures = signatures.where(col("is_trial")).select(
        "key", *(col(name).alias(f"trial_{name}") for name in payload_columns)
    )
    publication_signatures = signatures.where(~col("is_trial")).select(
        "key", *(col(name).alias(f"publication_{name}") for name in payload_columns)
    )
    total_size = col("trial_size") + col("publication_size")
    required_overlap = ceil_multiply(total_size, overlap_ratio)
    hamming_distance = bit_count(
        col("trial_bitmap").bitwiseXOR(col("publication_bitmap"))
    )
    (
        salted_join(trial_signatures, publication_signatures, ["key"])
        .where(
            (hamming_distance <= total_size - 2 * required_overlap)
            & (least("trial_size", "publication_size") >= required_overlap)
        )
        .select("trial_row_no", "publication_row_no", "trial_size", "publication_size")
        .distinct()
        .write.parquet(candidates_path)
    )

    trials = titles.where(is_trial).select(
        col("row_no").alias("trial_row_no"), col("words").alias("trial_words")
    )
    publications = titles.where(~is_trial).select(
        col("row_no").alias("publication_row_no"), "words"
    )
    return (
        spark.read.parquet(candidates_path)
        .join(trials, "trial_row_no")
        .join(publications, "publication_row_no")
        .withColumn("n_shared", F.size(array_intersect("trial_words", "words")))
        .where(col("n_shared") >= required_overlap)
        .withColumn("jaccard", col("n_shared") / (total_size - col("n_shared")))
        .select("trial_row_no", "publication_row_no", "jaccard")
    )
