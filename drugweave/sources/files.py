"""Validate and parse CSV and JSON input files, preserving record order.

Input is either a DataFrame of file contents (`parse_files`) or a list of paths (`read_files`). Both return *parsed
files*: rows of `file_no, file_name, format, status, records_before, records`, one per file or per part of a large file.
Each file is accepted or rejected as a whole, and a rejected file never blocks the others.

Truncated or corrupt files must be rejected, but Spark's built-in parsers cannot detect them: the CSV reader accepts a
file that ends inside a quoted field, and `from_json` ignores text after the closing bracket. Parsing therefore uses
Python's `csv` and `json` modules. Each task parses one file at a time and streams out its records, so memory usage
does not grow with the number of files per task. Large files of either format are split at record boundaries and read
in parallel, with the same result.
"""

import csv
import io
import re
import sys
from codecs import BOM_UTF8, iterdecode
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    every,
    lag,
    last,
    lit,
    posexplode,
    regexp_extract,
    shiftleft,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from drugweave.functions.columns import MISSING_MARKERS
from drugweave.model import PUBLICATION_FIELDS
from drugweave.sources.folders import make_scratch_path
from drugweave.sources.json_scan import rows_of, scan_json
from drugweave.sources.json_text import (
    BLANKS,
    TRAILING_COMMAS,
    Layout,
    as_records,
    parse_strictly,
)
from drugweave.sources.listing import CHUNK_BYTES, FileSet, find_files

FORMATS = ("csv", "json")
EXTENSION_PATTERN = r"\.(\w+)\z"

# Files larger than this are split and read in parallel.
MAX_WHOLE_FILE_BYTES = 32 << 20

# Per-row overhead added to the buffered size, so that empty files also count toward the flush threshold.
ROW_BYTES = 256

# Maximum number of CSV records held as Python objects at a time.
CSV_CHUNK_RECORDS = 2048

# Session config that limits the size of Arrow batches sent to Python workers. Defaults to 64 MB.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

NON_BLANK_PATTERN = r"[^ \t\r\n]"

# Minimal CSV grammar for splitting a large file at record boundaries.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
CSV_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"\r?+|(?!")[^,\n]*+)'
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{CSV_FIELD_PATTERN}[,\n])*+"{QUOTED_TEXT_PATTERN}\z'
FIRST_RECORD_PATTERN = (
    rf"\A(?:\r?\n)*+((?:{CSV_FIELD_PATTERN},)*+{CSV_FIELD_PATTERN}\n)"
)

# Metadata columns that precede `records` in a parsed file and in a parsed part of a large file.
PARSED_FILE_COLUMNS = {
    "file_no": pa.int64(),
    "file_name": pa.string(),
    "format": pa.string(),
    "status": pa.string(),
    "records_before": pa.int64(),
}
PARSED_PART_COLUMNS = {
    "file_no": pa.int64(),
    "part": pa.int64(),
    "blank": pa.bool_(),
    "status": pa.string(),
}


@contextmanager
def few_files_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about `CHUNK_BYTES`, restoring the session config on exit.

    Otherwise Spark sends thousands of whole files per batch, and the next batch arrives before the last one is freed.
    """
    original_limit = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    spark.conf.set(ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, original_limit)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    fields: Sequence[str] = PUBLICATION_FIELDS,
    formats: Sequence[str] = FORMATS,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    read_all_as: str | None = None,
) -> DataFrame:
    """Parse the files under an ordered list of paths. `file_no` is each file's 1-based position.

    The format is inferred from the extension unless `read_all_as` overrides it. File sizes are checked first: large
    files are read in parts, while empty files and large files of unknown format are never opened.
    """
    files = find_files(spark, paths)
    extension = (
        lit(read_all_as)
        if read_all_as
        else regexp_extract("file_name", EXTENSION_PATTERN, 1)
    )
    file_format = when(extension.isin(*formats), extension)
    length = col("length")
    read_mode = when(length > whole_file_bytes, file_format).when(length > 0, "whole")
    read_modes = {
        mode for (mode,) in files.listing.select(read_mode).distinct().collect()
    }

    parsed = files.map_contents(
        whole_file_bytes, *_make_file_parser(fields, formats, read_all_as)
    )
    if None in read_modes:
        status = (
            when(file_format.isNull(), "unknown_extension")
            .otherwise("empty")
            .alias("status")
        )
        skipped = files.listing.where(read_mode.isNull()).select(
            "file_no", "file_name", file_format.alias("format"), status
        )
        parsed = parsed.unionByName(skipped, allowMissingColumns=True)
    if "csv" in read_modes:
        parsed = parsed.unionByName(parse_large_csv(files, read_mode == "csv", fields))
    if "json" in read_modes:
        json_parts = scan_json(files, read_mode == "json", Layout(fields), repair=True)
        parsed = parsed.unionByName(
            json_parts.withColumn("format", lit("json")).select(parsed.columns)
        )
    return parsed


def read_json_files(
    spark: SparkSession,
    paths: Sequence[str],
    layout: Layout,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the `scan_json` rows for a small set of required files, without repairing their JSON.

    `file_no` is the path's 1-based position. Raises if a file is missing, empty, truncated or does not match `layout`.
    """
    files = find_files(spark, paths)
    if files.listing.count() != len(paths):
        raise ValueError(f"Each of {', '.join(paths)} must be a single file")
    scanned = scan_json(files, lit(True), layout, piece_bytes=piece_bytes)
    (first_rejected,) = (
        scanned.where(col("status") != "ok")
        .agg(F.min(struct("file_no", "status")))
        .first()
    )
    if first_rejected:
        raise ValueError(
            f"Cannot read {paths[first_rejected.file_no - 1]}: {first_rejected.status}"
        )
    return scanned


def read_export(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read `fields` as strings from an export, such as the drug list: a CSV file of any name, or a directory of them.

    `row_no` increases in read order, with files sorted by name, and may have gaps. A partial export is unusable, so
    any file that is corrupt or lacks one of `fields` raises `ValueError`, regardless of its size.
    """
    parsed = read_files(
        spark, [path], fields, whole_file_bytes=whole_file_bytes, read_all_as="csv"
    )
    with few_files_at_a_time(spark):
        parsed = parsed.checkpoint()
    (first_rejected,) = (
        parsed.where(col("status") != "ok")
        .agg(F.min(struct("file_name", "status")))
        .first()
    )
    if first_rejected:
        raise ValueError(
            f"Cannot read {first_rejected.file_name} in {path}: {first_rejected.status}"
        )
    row_no = shiftleft(col("file_no") - 1, 40) + col("record_no")
    return explode_file_records(parsed).select(row_no.alias("row_no"), *fields)


def parse_files(
    files: DataFrame,
    fields: Sequence[str] = PUBLICATION_FIELDS,
    formats: Sequence[str] = FORMATS,
    read_all_as: str | None = None,
) -> DataFrame:
    """Parse rows of `file_no, file_name, content` in one pass, without a shuffle.

    The status is, in order of precedence, `unknown_extension`, `empty`, `malformed`, `missing_column` or `ok`.
    """
    contents = files.select(
        col("file_no").cast("bigint"), "file_name", col("content").cast("binary")
    )
    return contents.mapInArrow(*_make_file_parser(fields, formats, read_all_as))


def explode_file_records(parsed: DataFrame) -> DataFrame:
    """Explode accepted files into records with `file_no` and a 1-based `record_no`. CSV missing markers become null."""
    field_columns = []
    for name in parsed.schema["records"].dataType.elementType.names:
        value = col("record")[name]
        field_columns.append(
            when((col("format") == "json") | ~value.isin(MISSING_MARKERS), value).alias(
                name
            )
        )
    records = parsed.select(
        "file_no",
        "format",
        "records_before",
        posexplode("records").alias("index", "record"),
    )
    return records.select(
        "file_no",
        (col("records_before") + col("index") + 1).alias("record_no"),
        *field_columns,
    )


def parse_large_csv(
    files: FileSet,
    file_filter: Column,
    fields: Sequence[str],
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Parse the CSV files matching `file_filter`, which are too large for one task. Valid files yield one row per part.

    Quoted fields may contain newlines, so a task that starts mid-file cannot tell where records begin. Each chunk of
    lines is therefore evaluated as starting both inside and outside quotes. A window over those flags, without the
    text, determines which splits are record boundaries. Only the few chunks next to a mid-record split are shuffled
    and merged.
    """
    spark = files.spark
    scratch_dir = make_scratch_path(spark, "large-csv")
    listing = files.listing.where(file_filter).select("file_no", "file_name", "file")
    # Materialize the listing so Spark knows its size and broadcasts it instead of moving the file contents.
    listing.write.parquet(f"{scratch_dir}/files")
    listing = spark.read.schema(listing.schema).parquet(f"{scratch_dir}/files")

    text = col("text")
    (
        files.pieces(file_filter, "\n", piece_bytes)
        .withColumn("text", concat(text.cast("string"), lit("\n")))
        .select("file", struct("split", "index").alias("piece"), text)
        .join(listing.select("file", "file_no"), "file")
        .withColumn("open_if_outside", text.rlike(UNCLOSED_QUOTE_PATTERN))
        .withColumn(
            "open_if_inside", concat(lit('"'), text).rlike(UNCLOSED_QUOTE_PATTERN)
        )
        .withColumn("header", regexp_extract(text, FIRST_RECORD_PATTERN, 1))
        .write.parquet(f"{scratch_dir}/pieces")
    )
    chunks = spark.read.parquet(f"{scratch_dir}/pieces")

    # Each chunk either sets the quote state regardless of its starting state, preserves it, or toggles it. The state
    # after a chunk is therefore the last one set, toggled once for each toggling chunk since.
    running_window = Window.partitionBy("file_no").orderBy("piece")
    open_if_outside = col("open_if_outside")
    open_if_inside = col("open_if_inside")
    base_state = when(
        open_if_outside == open_if_inside, open_if_outside.cast("int") - col("flips")
    )
    last_base_state = coalesce(
        last(base_state, ignorenulls=True).over(running_window), lit(0)
    )
    (
        chunks.withColumn(
            "flips", count_if(open_if_outside & ~open_if_inside).over(running_window)
        )
        .withColumn("ends_inside", (last_base_state + col("flips")) % 2 == 1)
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(running_window))
        .withColumn("part", count_if(~col("starts_inside")).over(running_window))
        .select(
            "file_no",
            "piece",
            "part",
            (col("starts_inside") | col("ends_inside")).alias("torn"),
        )
        .write.parquet(f"{scratch_dir}/cuts")
    )
    chunks = chunks.join(
        spark.read.parquet(f"{scratch_dir}/cuts"), ["file_no", "piece"]
    )
    merged_chunks = (
        chunks.where(col("torn"))
        .groupBy("file_no", "part")
        .agg(
            array_join(
                sort_array(collect_list(struct("piece", "text")))["text"], ""
            ).alias("text")
        )
        .withColumn("header", regexp_extract(text, FIRST_RECORD_PATTERN, 1))
    )
    parts = (
        chunks.where(~col("torn"))
        .select(merged_chunks.columns)
        .unionByName(merged_chunks)
    )

    # Prepend the file's header so each part can be parsed as standalone CSV.
    first_header = F.min(when(col("header") != "", struct("part", "header")))
    parts.groupBy("file_no").agg(first_header.alias("head")).write.parquet(
        f"{scratch_dir}/headers"
    )
    header_prefix = when(col("part") != col("head.part"), col("head.header"))
    content = concat_ws("", header_prefix, text).cast("binary")
    schema = _build_schema_with_records(PARSED_PART_COLUMNS, fields)

    def parse_part(row: dict) -> dict:
        return _parse_text("csv", row["content"], fields)

    (
        parts.join(spark.read.parquet(f"{scratch_dir}/headers"), "file_no")
        .select(
            "file_no",
            "part",
            (~text.rlike(NON_BLANK_PATTERN)).alias("blank"),
            content.alias("content"),
        )
        .mapInArrow(
            partial(_parse_rows, parse=parse_part, schema=schema),
            from_arrow_schema(schema),
        )
        .withColumn("n_records", array_size("records"))
        .write.parquet(f"{scratch_dir}/parsed")
    )
    parsed = spark.read.parquet(f"{scratch_dir}/parsed")

    # An error in any part rejects the whole file. Statuses sort from worst to best: malformed, missing_column, ok.
    file_window = Window.partitionBy("file_no")
    preceding_window = file_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    statuses = parsed.select(
        "file_no",
        "part",
        when(every("blank").over(file_window), "empty")
        .otherwise(F.min("status").over(file_window))
        .alias("status"),
        coalesce(F.sum("n_records").over(preceding_window), lit(0)).alias(
            "records_before"
        ),
    )
    is_valid = col("status") == "ok"
    statuses.where(is_valid | (col("part") == 1)).join(
        listing, "file_no"
    ).write.parquet(f"{scratch_dir}/verdicts")
    return (
        parsed.drop("status")
        .join(spark.read.parquet(f"{scratch_dir}/verdicts"), ["file_no", "part"])
        .withColumns({"format": lit("csv"), "records": when(is_valid, col("records"))})
        .select("file_no", "file_name", "format", "status", "records_before", "records")
    )


def _record_type(fields: Sequence[str]) -> pa.StructType:
    return pa.struct([(name, pa.string()) for name in fields])


def _build_schema_with_records(
    columns: dict[str, pa.DataType], fields: Sequence[str]
) -> pa.Schema:
    return pa.schema(columns | {"records": pa.list_(_record_type(fields))})


def _make_file_parser(
    fields: Sequence[str], formats: Sequence[str], read_all_as: str | None
) -> tuple[Callable, StructType]:
    """Return the `mapInArrow` function and output schema for parsing `file_no, file_name` and binary `content`."""

    def parse_file(row: dict) -> dict:
        extension = re.search(r"\.(\w+)\Z", row["file_name"] or "", re.ASCII)
        file_format = read_all_as or (extension and extension[1])
        if file_format not in formats:
            return {"status": "unknown_extension", "records_before": 0}
        content = (row["content"] or b"").removeprefix(BOM_UTF8)
        result = (
            _parse_text(file_format, content, fields)
            if content.lstrip(BLANKS)
            else {"status": "empty"}
        )
        return result | {"format": file_format, "records_before": 0}

    schema = _build_schema_with_records(PARSED_FILE_COLUMNS, fields)
    return partial(_parse_rows, parse=parse_file, schema=schema), from_arrow_schema(
        schema
    )


def _parse_rows(
    batches: Iterator[pa.RecordBatch], parse: Callable[[dict], dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Merge the result of `parse` into each row, yielding a batch after about `CHUNK_BYTES` of `content`.

    Records take many times more memory as Python objects than as text, so a whole batch is never held in that form.
    Content is released once parsed, and its records once they are batched, before the next row is read.
    """

    def build_batch(rows: list[dict]) -> pa.RecordBatch:
        records = [row.pop("records", None) for row in rows]
        offsets = pa.array(
            accumulate((len(array or ()) for array in records), initial=0), pa.int32()
        )
        chunks = (chunk for array in filter(None, records) for chunk in array.chunks)
        values = pa.concat_arrays(
            [pa.array([], schema.field("records").type.value_type), *chunks]
        )
        record_lists = pa.ListArray.from_arrays(
            offsets, values, mask=pa.array([array is None for array in records])
        )
        return pa.record_batch(
            [
                *([row.get(name) for row in rows] for name in schema.names[:-1]),
                record_lists,
            ],
            schema,
        )

    rows, n_bytes = [], 0
    for row in rows_of(batches):
        row |= parse(row)
        rows.append(row)
        if (
            n_bytes := n_bytes + len(row.pop("content") or b"") + ROW_BYTES
        ) >= CHUNK_BYTES:
            yield build_batch(rows)
            rows, n_bytes = [], 0
            # Otherwise Arrow's memory pool retains the freed chunks' pages on top of those the next file needs.
            pa.default_memory_pool().release_unused()
    if rows:
        yield build_batch(rows)


def _parse_text(file_format: str, content: bytes, fields: Sequence[str]) -> dict:
    """Parse CSV with a header, or a JSON array of objects, into `status` and `records` with all `fields` as strings."""
    # Validate UTF-8 in chunks: if decoded at once, one non-BMP character would make every character take four bytes.
    chunks = (
        content[start : start + CHUNK_BYTES]
        for start in range(0, len(content), CHUNK_BYTES)
    )
    try:
        for _ in iterdecode(chunks, "utf-8"):
            pass
    except UnicodeDecodeError:
        return {"status": "malformed"}
    status, records = {"csv": _csv_records, "json": _json_records}[file_format](
        content, fields
    )
    return {"status": status, "records": records}


def _csv_records(
    content: bytes, fields: Sequence[str]
) -> tuple[str, pa.ChunkedArray | None]:
    """Parse CSV, matching columns by name. Short records are null-padded; extra fields make the file malformed."""
    csv.field_size_limit(sys.maxsize)
    # `csv` treats a bare CR as a record terminator, so mask it with a byte that never occurs in valid UTF-8.
    content, n_masked = re.subn(rb"\r(?!\n)", b"\xff", content)
    lines = io.TextIOWrapper(
        io.BytesIO(content), "utf-8", "surrogateescape", newline="\n"
    )
    reader = filter(None, csv.reader(lines, strict=True))
    record_type = _record_type(fields)
    chunks = []
    try:
        header = next(reader, [])
        has_fields = set(fields) <= set(header)
        while rows := list(islice(reader, CSV_CHUNK_RECORDS)):
            if any(len(row) > len(header) for row in rows):
                return "malformed", None
            if n_masked:
                rows = [
                    [value.replace("\udcff", "\r") for value in row] for row in rows
                ]
            if has_fields:
                columns = (
                    [row[idx] if idx < len(row) else None for row in rows]
                    for idx in map(header.index, fields)
                )
                chunks.append(pa.array(list(zip(*columns)), record_type))
    except csv.Error:
        return "malformed", None
    return (
        ("ok", pa.chunked_array(chunks, record_type))
        if has_fields
        else ("missing_column", None)
    )


def _json_records(
    content: bytes, fields: Sequence[str]
) -> tuple[str, pa.ChunkedArray | None]:
    """Parse JSON records, keeping strings, casting integers to strings, and mapping any other value to null.

    Trailing commas (followed only by whitespace and a closing bracket) are removed first, even inside strings.
    """
    for pattern, replacement in TRAILING_COMMAS:
        content = re.sub(pattern.encode(), replacement.encode(), content)
    try:
        records = as_records(parse_strictly(content.decode()), fields)
    except ValueError:
        records = None
    return (
        ("malformed", None)
        if records is None
        else ("ok", pa.chunked_array([records], _record_type(fields)))
    )
