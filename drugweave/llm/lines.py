"""Remove boilerplate: long lines duplicated across many documents, such as notices, menus and footers.

Only the hash and position of each long line are shuffled. The texts are then read a second time and rebuilt without
the dropped lines. If there are too many dropped positions to broadcast, a Bloom filter keeps unaffected texts out of
the shuffle. Only built-in Spark functions are used, so no Python worker is needed.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from drugweave.llm.texts import document_key
from drugweave.operators.skew import join_wide_rows, join_totals
from drugweave.sources.folders import make_scratch_path

MIN_CHARS = 40
MIN_DOCUMENTS = 5

ASCII_WHITE_SPACE = " \t\n\v\f\r"

# Reference implementation of `common_lines` in DuckDB SQL.
COMMON_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *, translate(trim(line, '{ASCII_WHITE_SPACE}'), '{ascii_uppercase}', '{ascii_lowercase}') AS key FROM lines
),
judged AS (
    SELECT *, length(key) >= {MIN_CHARS} AND count(DISTINCT doc_id) OVER same >= {MIN_DOCUMENTS}
        AND doc_id < max(doc_id) OVER same AS is_dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")


def normalize_line(line: Column) -> Column:
    """Trim ASCII whitespace and lowercase A-Z. Non-ASCII letters keep their case."""
    stripped = btrim(line, lit(ASCII_WHITE_SPACE))
    # `lower` is much faster than `translate` and gives the same result on ASCII text.
    is_ascii = length(line) == octet_length(line)
    return when(is_ascii, lower(stripped)).otherwise(
        translate(stripped, ascii_uppercase, ascii_lowercase)
    )


def find_common_line_positions(
    documents_df: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return one row per affected `document`, with the zero-based positions of the lines to remove in `dropped`."""
    spark = documents_df.sparkSession
    scratch_path = make_scratch_path(spark, "lines")
    line_hashes_df = (
        documents_df.select(document_key().alias("document"), "text")
        .select("document", posexplode(split_lines("text")).alias("position", "line"))
        .filter(length(btrim("line", lit(ASCII_WHITE_SPACE))) >= min_chars)
        .withColumn("key", normalize_line(col("line")))
        .select(
            "document",
            "position",
            xxhash64("key").alias("high"),
            xxhash64(lit(1), "key").alias("low"),
        )
    )
    line_hashes_df.write.parquet(scratch_path)
    line_hashes_df = spark.read.schema(line_hashes_df.schema).parquet(scratch_path)

    # The distinct count shuffles by hash and document first, so even a line in a third of all documents causes no skew.
    common_lines_df = (
        line_hashes_df.groupBy("high", "low")
        .agg(
            count_distinct("document.id").alias("n_documents"),
            F.max("document.id").alias("keeper"),
            count("*").alias("n_lines"),
        )
        .filter(col("n_documents") >= min_documents)
        .drop("n_documents")
    )
    return (
        join_totals(line_hashes_df, common_lines_df, ["high", "low"], "n_lines")
        .filter(col("document.id") != col("keeper"))
        .groupBy("document")
        .agg(collect_set("position").alias("dropped"))
    )


def drop_common_lines(
    documents_df: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    r"""Remove common lines from each full `text`, and add `n_lines` (counted before removal) and `n_dropped`.

    Texts are split on `\n`, and lines are compared by a 128-bit hash of their `normalize_line` output. A normalized
    line of at least `min_chars` code points that occurs in at least `min_documents` documents is kept only in the
    document with the largest `doc_id`, which retains every occurrence. All other lines keep their content and order.

    - A null or empty text counts as one empty line and is unchanged. A text with all lines removed becomes empty.
    - Every row is returned. Rows with the same id count as one document, and null is treated as the largest id.
    - Existing `n_lines` and `n_dropped` columns are overwritten; others are preserved. Empty input gives empty output.
    - Cost is linear in the number of lines per text. A few copies of each text must fit in task memory.
    """
    dropped_positions_df = find_common_line_positions(
        documents_df, min_chars, min_documents
    ).checkpoint()
    n_dropped = dropped_positions_df.agg(F.sum(size("dropped"))).first()[0] or 0
    keyed_df = documents_df.select(
        document_key().alias("document"), struct("*").alias("row")
    )

    lines = col("lines")
    dropped_positions = col("dropped")
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    cleaned_text = array_join(
        transform(kept_positions, lambda position: lines[position]), "\n"
    )
    row = (
        col("row")
        .withField(
            "text",
            when(dropped_positions.isNull(), col("row.text")).otherwise(cleaned_text),
        )
        .withField("n_lines", size(lines).cast("bigint"))
        .withField(
            "n_dropped", zeroifnull(array_size(dropped_positions)).cast("bigint")
        )
    )
    return (
        join_wide_rows(keyed_df, dropped_positions_df, ["document"], "left", n_dropped)
        .withColumn("lines", split_lines("row.text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def common_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 of its text after boilerplate removal."""
    documents_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    return drop_common_lines(documents_df.select("doc_id", "text")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )
