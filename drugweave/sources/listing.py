"""List the files under an ordered list of paths and read their contents in Spark tasks.

When executors can access a file system through Arrow, they list and read its files directly, so the driver never holds
any file names, regardless of the file count. Other file systems fall back to Spark's file index, which holds all names
on the driver. Both implementations return the same files in the same order.
"""

import os
import re
from abc import ABC, abstractmethod
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from fnmatch import fnmatchcase
from functools import cached_property
from itertools import count, groupby, pairwise
from math import ceil
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    lit,
    regexp_replace,
    replace,
    sequence,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from drugweave.operators.skew import with_row_number
from drugweave.sources.folders import ensure_checkpoint_dir, make_scratch_path

# Session config key and default for the URI schemes that are listed on executors.
WALKED_SCHEMES_CONF = "spark.drugweave.walkedSchemes"
DEFAULT_WALKED_SCHEMES = "file"

# After listing this many folders, a task returns the remaining ones to be redistributed.
FOLDERS_PER_TASK = 64

# A listing task emits a batch once it has found this many files.
FILES_PER_BATCH = 2048

# Approximate number of bytes a task reads before emitting a batch.
CHUNK_BYTES = 1 << 20

# Estimated cost of opening a file, in bytes read. Used when distributing files across tasks.
FILE_OPEN_COST_BYTES = 1 << 14

# Maximum number of file names to broadcast.
MAX_BROADCAST_FILES = 200_000

# Marker and metadata files created by file systems and writers. These are the only entries skipped in a folder.
MARKER_FILE_PATTERN = (
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_.*|\..*\.crc"
)

GLOB_CHAR_PATTERN = r"([\\*?\[\]{}])"

# Spark uses `file:///a` in some places and `file:/a` in others. Removing this pattern normalizes them.
EMPTY_AUTHORITY_PATTERN = r"(?<=:)//(?=/)"

# Files have a `length`. Paths pending listing have a `pattern`: the glob segments left to match below them, if any.
# Listed folders have neither.
ENTRY_SCHEMA = pa.schema(
    {
        "path_no": pa.int32(),
        "root": pa.string(),
        "path": pa.string(),
        "pattern": pa.list_(pa.string()),
        "length": pa.int64(),
        "modified": pa.int64(),
    }
)

CONTENT_SCHEMA = pa.schema(
    {"file_no": pa.int64(), "file_name": pa.string(), "content": pa.binary()}
)

# A file's chunks are ordered by `split` and `index`, both zero-based.
CHUNK_SCHEMA = pa.schema(
    {"file": pa.int64(), "split": pa.int64(), "index": pa.int64(), "text": pa.binary()}
)


class FileSet(ABC):
    """The files under `paths`. Existing paths are treated as literals and all others as globs.

    A path that matches nothing raises `FileNotFoundError`.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        self.spark, self.paths = spark, list(paths)

    @cached_property
    def listing(self) -> DataFrame:
        """One row per file: `file_no` (1-based, in path order), `file_name`, `length` and `file`, the `pieces` join key.

        Folders and globs expand to their files in name order. Files are deduplicated, keeping the first occurrence.
        """
        files_df = self._find()
        file_info = struct("path_no", *files_df.drop("path_no", "origin").columns)
        deduplicated_df = files_df.groupBy("origin").agg(
            F.min(file_info).alias("first")
        )
        numbered_df = with_row_number(
            deduplicated_df, ["first.path_no", "origin"], "file_no", start=1
        )
        return numbered_df.select(
            "file_no", substring_index("origin", "/", -1).alias("file_name"), "first.*"
        )

    @abstractmethod
    def version(self) -> list:
        """Return a small fingerprint of the path order and each file's name, size and modification time."""

    @abstractmethod
    def contents(self, max_bytes: int) -> DataFrame:
        """Return `file_no`, `file_name` and the binary `content` of each non-empty file of at most `max_bytes` bytes."""

    def map_contents(
        self, max_bytes: int, func: Callable, schema: StructType
    ) -> DataFrame:
        """Apply `func` to `contents` using `mapInArrow` with the given output `schema`."""
        return self.contents(max_bytes).mapInArrow(func, schema)

    @abstractmethod
    def pieces(
        self, condition: Column, separator: str, piece_bytes: int = CHUNK_BYTES
    ) -> DataFrame:
        """Read the listed files matching `condition` in parallel, as `CHUNK_SCHEMA` rows of about `piece_bytes` each.

        Files are split at a one-byte `separator`. Separators at chunk boundaries and a leading byte order mark are
        dropped. A separator at the end of the file may also be dropped.
        """

    @abstractmethod
    def _find(self) -> DataFrame:
        """Return each file's `path_no`, full path (`origin`), `length`, `file` and any columns needed to open it."""


def find_files(spark: SparkSession, paths: Sequence[str]) -> FileSet:
    walked_schemes = spark.conf.get(WALKED_SCHEMES_CONF, DEFAULT_WALKED_SCHEMES).split(
        ","
    )
    list_on_executors = all(
        qualify_path(spark, path).getScheme() in walked_schemes for path in paths
    )
    return (
        ExecutorListedFiles(spark, paths)
        if list_on_executors
        else SparkListedFiles(spark, paths)
    )


def qualify_path(spark: SparkSession, path: str):
    """Return a path's Java URI, resolved against the default file system and working directory as Spark would."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
    )


class ExecutorListedFiles(FileSet):
    """Files listed and read on executors. The driver collects only aggregates, such as pending counts and total sizes."""

    def version(self) -> list:
        fingerprint = bit_xor(xxhash64("path_no", "origin", "length", "modified"))
        return [self.paths, *self._find().agg(F.count("*"), fingerprint).first()]

    def contents(self, max_bytes: int) -> DataFrame:
        return self.map_contents(
            max_bytes, lambda batches: batches, from_arrow_schema(CONTENT_SCHEMA)
        )

    def map_contents(
        self, max_bytes: int, func: Callable, schema: StructType
    ) -> DataFrame:
        """Apply `func` in the process that reads the files, so their contents are never buffered in large batches."""

        def to_record_batch(rows: list[dict]) -> pa.RecordBatch:
            """Move the contents out of `rows` into a record batch. This is zero-copy for a single-file batch."""
            texts = [row.pop("content") for row in rows]
            offsets = np.cumsum([0, *map(len, texts)], dtype=np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(texts))]
            contents = pa.Array.from_buffers(pa.binary(), len(rows), buffers)
            return pa.record_batch(
                [
                    *(
                        [row[name] for row in rows]
                        for name in CONTENT_SCHEMA.names[:-1]
                    ),
                    contents,
                ],
                CONTENT_SCHEMA,
            )

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, n_bytes = [], 0
            for file_system, row in with_file_systems(batches):
                with file_system.open_input_stream(
                    row["path"], compression=None
                ) as file:
                    rows.append(row | {"content": file.read()})
                if (n_bytes := n_bytes + row["length"]) >= CHUNK_BYTES:
                    yield to_record_batch(rows)
                    rows, n_bytes = [], 0
            yield to_record_batch(rows)

        files_df = self.listing.where(col("length").between(1, max_bytes))
        n_tasks, _ = self._share_out(files_df)
        return files_df.repartition(n_tasks, "file_no").mapInArrow(
            lambda batches: func(read_files(batches)), schema
        )

    def pieces(
        self, condition: Column, separator: str, piece_bytes: int = CHUNK_BYTES
    ) -> DataFrame:
        def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_system, row in with_file_systems(batches):
                with file_system.open_input_file(row["path"]) as file:
                    chunks = read_split(
                        file, row["split"], split_bytes, separator.encode(), piece_bytes
                    )
                    for index, text in enumerate(chunks):
                        yield pa.RecordBatch.from_pylist(
                            [row | {"index": index, "text": text}], CHUNK_SCHEMA
                        )

        files_df = self.listing.where(condition & (col("length") > 0))
        n_tasks, split_bytes = self._share_out(files_df)
        splits_df = files_df.withColumn(
            "split", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
        )
        return splits_df.repartition(n_tasks).mapInArrow(
            read_chunks, from_arrow_schema(CHUNK_SCHEMA)
        )

    def _share_out(self, files_df: DataFrame) -> tuple[int, int]:
        """Return the task count and bytes per task for `files_df`, sized to use all cores as Spark's file scans do."""
        parse_bytes = (
            self.spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        max_partition_bytes = parse_bytes(
            self.spark.conf.get("spark.sql.files.maxPartitionBytes")
        )
        total_bytes = (
            files_df.agg(F.sum(col("length") + FILE_OPEN_COST_BYTES)).first()[0] or 1
        )
        task_bytes = min(
            max(
                ceil(total_bytes / self.spark.sparkContext.defaultParallelism),
                CHUNK_BYTES,
            ),
            max_partition_bytes,
        )
        return ceil(total_bytes / max(task_bytes, FILE_OPEN_COST_BYTES)), task_bytes

    def _find(self) -> DataFrame:
        ensure_checkpoint_dir(self.spark)
        input_rows = []
        for path_no, uri in enumerate(
            qualify_path(self.spark, path) for path in self.paths
        ):
            # Arrow uses the `s3` scheme where Hadoop uses `s3a`.
            root = (
                f"{uri.getScheme().replace('s3a', 's3')}://{uri.getAuthority() or ''}/"
            )
            input_rows.append({"path_no": path_no, "root": root, "path": uri.getPath()})
        pending_df = self.spark.createDataFrame(
            pa.Table.from_pylist(input_rows, ENTRY_SCHEMA)
        )
        n_pending = len(input_rows)
        entries_df = pending_df.limit(0)
        matched_path_nos = set()
        max_tasks = 4 * self.spark.sparkContext.defaultParallelism
        is_pending = col("pattern").isNotNull()
        matched_path_col = when(~is_pending, col("path_no"))
        while n_pending:
            repartitioned_df = pending_df.repartition(min(n_pending, max_tasks))
            listed_df = repartitioned_df.mapInArrow(
                walk, from_arrow_schema(ENTRY_SCHEMA)
            ).checkpoint()
            entries_df = entries_df.union(listed_df)
            pending_df = listed_df.where(is_pending)
            n_pending, new_matches = listed_df.agg(
                count_if(is_pending), collect_set(matched_path_col)
            ).first()
            matched_path_nos.update(new_matches)
        if unmatched_paths := [
            path
            for path_no, path in enumerate(self.paths)
            if path_no not in matched_path_nos
        ]:
            raise FileNotFoundError(unmatched_paths[0])
        files_df = entries_df.where(col("length").isNotNull()).drop("pattern")
        return files_df.withColumns(
            {"origin": concat("root", "path"), "file": xxhash64("root", "path")}
        )


def with_file_systems(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[FileSystem, dict]]:
    """Yield each row with the file system for its `root`, reusing it across consecutive rows with the same root."""
    for root, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("root")
    ):
        file_system, _ = FileSystem.from_uri(root)
        yield from ((file_system, row) for row in rows)


def expand_glob(glob: str) -> list[list[str]]:
    """Expand the braces in a Hadoop glob and return the path segments of each alternative."""
    if braces := re.search(r"(?<!\\)\{((?:\\.|[^{}\\])*)\}", glob):
        alternatives = (
            glob[: braces.start()] + option + glob[braces.end() :]
            for option in re.split(r"(?<!\\),", braces[1])
        )
        return [
            parts for alternative in alternatives for parts in expand_glob(alternative)
        ]
    return [[part for part in glob.split("/") if part]]


def matches_glob(name: str, part: str) -> bool:
    """Match `name` against a Hadoop glob segment, which unlike `fnmatch` supports escapes and `[^...]` negation."""
    fnmatch_pattern = re.sub(
        r"\\([*?\[])|\\(.)|\[\^",
        lambda match: f"[{match[1]}]" if match[1] else match[2] or "[!",
        part,
    )
    return fnmatchcase(name, fnmatch_pattern)


def iter_folder_entries(file_system: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a folder's entries. Arrow only lists folders eagerly, so local ones are streamed with `os.scandir`."""
    if not isinstance(file_system, LocalFileSystem):
        yield from file_system.get_file_info(FileSelector(folder))
        return
    with os.scandir(folder) as children:
        entries = (file_system.get_file_info(child.path) for child in children)
        yield from (entry for entry in entries if entry.type != FileType.NotFound)


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield `ENTRY_SCHEMA` batches for the entries under pending paths or raw input paths, which have no `pattern` yet."""

    def to_record_batch(row: dict, file_infos: list[FileInfo]) -> pa.RecordBatch:
        files = (
            {
                "path": info.path,
                "pattern": None,
                "length": info.size,
                "modified": info.mtime_ns,
            }
            for info in file_infos
        )
        return pa.RecordBatch.from_pylist([row | file for file in files], ENTRY_SCHEMA)

    for file_system, row in with_file_systems(batches):
        pending = [(row["path"], row["pattern"])]
        if row["pattern"] is None:
            base_path = FileSystem.from_uri(row["root"])[1].rstrip("/")
            exists = (
                file_system.get_file_info(base_path + row["path"]).type
                != FileType.NotFound
            )
            pending = (
                [(base_path + row["path"], [])]
                if exists
                else [(base_path, parts) for parts in expand_glob(row["path"])]
            )

        n_listed = 0
        while pending and n_listed < FOLDERS_PER_TASK:
            path, pattern = pending.pop()
            while pattern and not re.search(GLOB_CHAR_PATTERN, pattern[0]):
                path, pattern = f"{path}/{pattern[0]}", pattern[1:]
            path_info = file_system.get_file_info(path or "/")
            file_infos = (
                [path_info]
                if path_info.type != FileType.NotFound and not pattern
                else []
            )
            for entry in (
                iter_folder_entries(file_system, path_info.path)
                if path_info.type == FileType.Directory
                else ()
            ):
                name = entry.base_name
                if re.fullmatch(MARKER_FILE_PATTERN, name) or (
                    pattern and not matches_glob(name, pattern[0])
                ):
                    continue
                if entry.type == FileType.Directory:
                    pending.append((entry.path, pattern[1:]))
                elif not pattern[1:]:
                    file_infos.append(entry)
                if len(file_infos) >= FILES_PER_BATCH:
                    yield to_record_batch(row, file_infos)
                    file_infos = []
            n_listed += 1
            yield to_record_batch(row, file_infos)
        yield pa.RecordBatch.from_pylist(
            [row | {"path": path, "pattern": parts} for path, parts in pending],
            ENTRY_SCHEMA,
        )


def read_split(
    file: pa.NativeFile, start: int, n_bytes: int, separator: bytes, piece_bytes: int
) -> Iterator[bytes]:
    """Yield chunks of text from the first separator in a byte range up to the first separator after that range."""

    def find_next_separator(offset: int) -> int:
        while offset < file.size():
            if (index := file.read_at(4096, offset).find(separator)) >= 0:
                return offset + index
            offset += 4096
        return file.size()

    chunk_start = (
        find_next_separator(start) + 1
        if start
        else len(BOM_UTF8) * (file.read_at(len(BOM_UTF8), 0) == BOM_UTF8)
    )
    split_end = find_next_separator(start + n_bytes)
    while chunk_start <= split_end:
        chunk_end = find_next_separator(min(chunk_start + piece_bytes - 1, split_end))
        yield file.read_at(chunk_end - chunk_start, chunk_start)
        chunk_start = chunk_end + 1


class SingleFile(NamedTuple):
    """A file that was specified explicitly or that Spark's listing would skip."""

    path_no: int
    uri: str
    length: int
    modified: int


def resolve_paths(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[list[tuple[int, str]], list[SingleFile]]:
    """Split paths into folders and globs for Spark to list, and single files. Both keep their index in `paths`.

    Existing paths are treated as literals. Spark skips names that start with `_` or `.`, so those are globbed
    separately at each depth. A path that matches nothing raises `FileNotFoundError`.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    scan_paths, single_files = [], []
    for path_no, path in enumerate(paths):
        file_system = hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        n_prefix_parts = file_system.makeQualified(hadoop_path(path)).depth()
        if file_system.exists(hadoop_path(path)):
            n_prefix_parts += 1
            pattern = re.sub(GLOB_CHAR_PATTERN, r"\\\1", path)
            entries = [file_system.getFileStatus(hadoop_path(path))]
        elif file_system.globStatus(hadoop_path(path)):
            scan_paths.append(
                (path_no, file_system.makeQualified(hadoop_path(path)).toString())
            )
            name_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
                hadoop_path(path).getName()
            )
            hidden_glob = hadoop_path(hadoop_path(path).getParent(), "[_.]*")
            pattern = path
            entries = list(file_system.globStatus(hidden_glob, name_filter))
        else:
            raise FileNotFoundError(path)
        for depth in count():
            if not file_system.globStatus(hadoop_path(pattern + "/*" * (depth + 1))):
                break
            entries += file_system.globStatus(
                hadoop_path(pattern + "/*" * depth + "/[_.]*")
            )

        for entry in entries:
            uri = entry.getPath().toUri()
            if any(
                re.fullmatch(MARKER_FILE_PATTERN, name)
                for name in uri.getPath().split("/")[n_prefix_parts:]
            ):
                continue
            if entry.isDirectory():
                scan_paths.append(
                    (
                        path_no,
                        re.sub(GLOB_CHAR_PATTERN, r"\\\1", entry.getPath().toString()),
                    )
                )
            else:
                normalized_uri = re.sub(EMPTY_AUTHORITY_PATTERN, "", uri.toString())
                single_files.append(
                    SingleFile(
                        path_no,
                        normalized_uri,
                        entry.getLen(),
                        entry.getModificationTime(),
                    )
                )
    return scan_paths, single_files


class SparkListedFiles(FileSet):
    """Files listed and read by Spark, using the file systems and credentials configured for Hadoop."""

    def version(self) -> list:
        scan_paths, single_files = resolve_paths(self.spark, self.paths)
        listed_df = self._reader.load(sorted({path for _, path in scan_paths}))
        n_files, fingerprint = listed_df.agg(
            F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        return [self.paths, n_files, fingerprint, [list(file) for file in single_files]]

    def contents(self, max_bytes: int) -> DataFrame:
        lookup_df = self.listing.select("scan_no", "uri", "file_no", "file_name")
        if lookup_df.count() <= MAX_BROADCAST_FILES:
            lookup_df = broadcast(lookup_df)
        # The length filter is pushed down, so the reader never opens larger files.
        small_files_df = self._scan.where(col("length") <= max_bytes)
        return small_files_df.join(lookup_df, ["scan_no", "uri"]).select(
            "file_no", "file_name", "content"
        )

    def pieces(
        self, condition: Column, separator: str, piece_bytes: int = CHUNK_BYTES
    ) -> DataFrame:
        def iter_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, int, bytes]]:
            for batch in batches:
                files = batch["file"].to_numpy()
                splits = batch["split"].to_numpy()
                chunk_ids = (
                    np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
                    // piece_bytes
                )
                is_boundary = (
                    (files[1:] != files[:-1])
                    | (splits[1:] != splits[:-1])
                    | (chunk_ids[1:] != chunk_ids[:-1])
                )
                for start, end in pairwise(
                    [0, *(np.flatnonzero(is_boundary) + 1), len(files)]
                ):
                    (text,) = pc.binary_join(
                        pa.ListArray.from_arrays([start, end], batch["text"]),
                        separator.encode(),
                    )
                    yield files[start], splits[start], text.as_py()

        def merge_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Concatenate adjacent records in each batch into chunks, since Spark's reader splits at every separator."""
            for (file, split), chunks in groupby(
                iter_chunks(batches), itemgetter(0, 1)
            ):
                for index, (*_, text) in enumerate(chunks):
                    yield pa.record_batch(
                        [[file], [split], [index], [text]], CHUNK_SCHEMA
                    )

        paths = [
            _escape_glob(row.uri)
            for row in self.listing.where(condition).select("uri").collect()
        ]
        records_df = self.spark.read.text(paths, lineSep=separator).select(
            xxhash64(replace("_metadata.file_path", lit(":///"), lit(":/"))).alias(
                "file"
            ),
            col("_metadata.file_block_start").alias("split"),
            col("value").cast("binary").alias("text"),
        )
        return records_df.mapInArrow(merge_records, from_arrow_schema(CHUNK_SCHEMA))

    @property
    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("binaryFile").option("recursiveFileLookup", True)

    def _find(self) -> DataFrame:
        """Build the listing directly from Spark's file index, because a scan omits empty files."""
        spark, jvm = self.spark, self.spark._jvm
        scan_paths, single_files = resolve_paths(spark, self.paths)
        file_rows = [
            {
                "path_no": file.path_no,
                "origin": file.uri,
                "uri": self._readable(file.uri),
            }
            for file in single_files
        ]

        scan_cols = [
            regexp_replace("_metadata.file_path", EMPTY_AUTHORITY_PATTERN, "").alias(
                "uri"
            ),
            "length",
            "content",
        ]
        scan_df = self._reader.load(
            sorted({_escape_glob(file["uri"]) for file in file_rows})
        )
        scan_df = scan_df.select(lit(0).alias("scan_no"), *scan_cols)
        schema = pa.schema(
            {"path_no": pa.int32(), "origin": pa.string(), "uri": pa.string()}
        )
        files_df = spark.createDataFrame(
            pa.Table.from_pylist(file_rows, schema)
        ).withColumn("scan_no", lit(0))
        for scan_no, (path_no, path) in enumerate(scan_paths, start=1):
            path_df = self._reader.load([path])
            scan_df = scan_df.unionByName(
                path_df.select(lit(scan_no).alias("scan_no"), *scan_cols)
            )
            input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                path_df._jdf.inputFiles()
            )
            input_files_jdf = spark._jsparkSession.createDataset(
                input_files, jvm.org.apache.spark.sql.Encoders.STRING()
            ).toDF()
            uri = regexp_replace("value", EMPTY_AUTHORITY_PATTERN, "")
            # Spark descends into marker folders that match a glob, so filter out their files here.
            is_data_file = ~uri.rlike(f"/({MARKER_FILE_PATTERN})/") | lit(
                f"{path}/"
            ).rlike(f"/({MARKER_FILE_PATTERN})/")
            data_files_df = DataFrame(input_files_jdf, spark).where(is_data_file)
            files_df = files_df.union(
                data_files_df.select(lit(path_no), uri, uri, lit(scan_no))
            )

        self._scan = scan_df
        return files_df.join(
            scan_df.drop("content"), ["scan_no", "uri"], "left"
        ).withColumns(
            {
                "origin": url_decode(replace("origin", lit("+"), lit("%2B"))),
                "length": zeroifnull("length"),
                "file": xxhash64("uri"),
            }
        )

    def _readable(self, uri: str) -> str:
        """Return a URI Spark can read. Spark skips hidden files even if named explicitly, so copy those to a visible name."""
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        path = hadoop_fs.Path(self.spark._jvm.java.net.URI(uri))
        if path.getName().startswith(("_", ".")):
            hidden_path = path
            path = hadoop_fs.Path(
                make_scratch_path(self.spark, "copy") + path.getName()
            )
            source_fs = hidden_path.getFileSystem(hadoop_conf)
            target_fs = path.getFileSystem(hadoop_conf)
            hadoop_fs.FileUtil.copy(
                source_fs, hidden_path, target_fs, path, False, hadoop_conf
            )
        return re.sub(EMPTY_AUTHORITY_PATTERN, "", path.toUri().toString())


def _escape_glob(uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark's readers treat it as a literal path."""
    return re.sub(GLOB_CHAR_PATTERN, r"\\\1", unquote(uri))
