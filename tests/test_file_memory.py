"""Test that a Python worker holds about one file in memory, however many its task reads. All files are synthetic."""

import json
import tracemalloc

import pyarrow as pa
import pytest

from drugweave import model
from drugweave.plans import cleaning
from drugweave.sources import files, listing
from tests.odd_tables import HEADER
from tests.support import rows_of, write_tables

MB = 1 << 20


def make_csv_text(n_records, header=HEADER):
    return f"{header}\n" + "".join(
        f"{n},a title of some length {n},2020-01-01,journal\n" for n in range(n_records)
    )


@pytest.fixture
def peaks(spark, monkeypatch, tmp_path_factory):
    """Record the task's peak Python memory usage in bytes after each parser call. Forces a single read task."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    log_path = tmp_path_factory.mktemp("peaks") / "log"

    class MemoryTracer:
        """Trace allocations for the lifetime of a task's copy of the parser, so a reused worker does not stay traced."""

        def __init__(self):
            # Arrow imports pandas on its first list conversion; keep that out of the measurement.
            pa.array([0])
            tracemalloc.start()
            tracemalloc.clear_traces()

        def __del__(self):
            tracemalloc.stop()

    tracers = []
    for name in ("_csv_records", "_json_records"):

        def parse_with_tracing(*args, original=getattr(files, name)):
            if not (tracers and tracemalloc.is_tracing()):
                tracers.append(MemoryTracer())
            result = original(*args)
            with log_path.open("a") as log_file:
                log_file.write(f"{tracemalloc.get_traced_memory()[1]}\n")
            return result

        monkeypatch.setattr(files, name, parse_with_tracing)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield lambda: list(map(int, log_path.read_text().split()))
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture
def batch_sizes(spark, monkeypatch, tmp_path_factory):
    """Record the bytes per Arrow batch sent to the parser by a single task, and check the session config is unchanged."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    log_path = tmp_path_factory.mktemp("batches") / "log"

    def log_batch_sizes(batches, original=files.rows_of):
        for batch in batches:
            with log_path.open("a") as log_file:
                log_file.write(f"{batch.nbytes}\n")
            yield from original([batch])

    monkeypatch.setattr(files, "rows_of", log_batch_sizes)
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    yield lambda: list(map(int, log_path.read_text().split()))
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


@pytest.mark.usefixtures("any_listing")
def test_directory_read_uses_bounded_memory(spark, tmp_path, settings, peaks):
    settings({"spark.sql.files.openCostInBytes": "1"})
    for n in range(100):
        (tmp_path / f"{n}.csv").write_text(make_csv_text(1000))
    assert (
        files.explode_file_records(files.read_files(spark, [str(tmp_path)])).count()
        == 100_000
    )
    assert max(peaks()) < 6 * MB


def test_trial_register_is_not_fully_materialized_as_python_objects(
    spark, tmp_path, peaks
):
    n_bytes = (tmp_path / "trials.csv").write_text(
        make_csv_text(100_000, "id,scientific_title,date,journal")
    )
    raw_trials_df = files.read_export(
        spark, f"{tmp_path}/trials.csv", model.TRIAL_FIELDS
    )
    trials_df = cleaning.curate_trial_register(raw_trials_df, f"{tmp_path}/curated")
    assert sorted(rows_of(trials_df.select("row_no", "base_id"))) == [
        (n + 1, str(n)) for n in range(100_000)
    ]
    assert max(peaks()) < 5 * n_bytes


def test_mixed_format_ingestion_uses_bounded_memory(
    spark, tmp_path, tmp_path_factory, peaks
):
    for n in range(50):
        (tmp_path / f"{n:02d}.csv").write_text(make_csv_text(1000))
        (tmp_path / f"{n:02d}.json").write_text(
            json.dumps([{"title": f"another title {i}"} for i in range(1000)])
        )
    output_dir = str(tmp_path_factory.mktemp("ingested"))
    ingested_df = cleaning.ingest_parsed_files(
        files.read_files(spark, [str(tmp_path)]), output_dir
    )
    assert sorted(rows_of(ingested_df.groupBy("file_no").count())) == [
        (1, 1000),
        (2, 1000),
    ]
    assert max(peaks()) < 6 * MB


def test_file_validation_uses_bounded_memory(spark, tmp_path, peaks):
    cases = [
        (make_csv_text(1000), "ok", 1000),
        (make_csv_text(1000) + '"', "malformed", None),
        (make_csv_text(0), "ok", 0),
    ]
    folder = write_tables(
        tmp_path,
        publication_files=[(n, f"{n}.csv", cases[n % 3][0]) for n in range(150)],
    )
    status_df = cleaning.check_publication_files(spark, folder)
    assert sorted(rows_of(status_df)) == [
        (n, "csv", *cases[n % 3][1:]) for n in range(150)
    ]
    assert max(peaks()) < 6 * MB


def test_non_bmp_character_does_not_inflate_parser_memory():
    content = (
        make_csv_text(200_000, "id,scientific_title,date,journal") + "0,\U0001f9ea,,\n"
    ).encode()
    # Arrow imports pandas on its first list conversion; keep that out of the measurement.
    pa.array([0])
    tracemalloc.start()
    try:
        parsed = files._parse_text("csv", content, model.TRIAL_FIELDS)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (parsed["status"], len(parsed["records"])) == ("ok", 200_001)
    assert peak < len(content)


@pytest.mark.parametrize("n_lost, status", [(0, "ok"), (1, "malformed")])
def test_multibyte_character_may_span_chunks_but_not_be_truncated(n_lost, status):
    content = (f"{HEADER}\n".ljust(files.CHUNK_BYTES - 2, "x") + "\U0001f9ea").encode()
    assert (
        files._parse_text(
            "csv", content[: len(content) - n_lost], model.PUBLICATION_FIELDS
        )["status"]
        == status
    )


def test_flat_directory_listing_uses_bounded_memory(tmp_path):
    for n in range(20_000):
        (tmp_path / f"{n}.csv").touch()
    (tmp_path / "dangling.csv").symlink_to(tmp_path / "absent")
    input_batch = pa.RecordBatch.from_pylist(
        [{"path_no": 0, "root": "file:///", "path": str(tmp_path)}],
        listing.ENTRY_SCHEMA,
    )
    tracemalloc.start()
    try:
        entries = pa.Table.from_batches(listing.walk([input_batch]))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    paths = entries["path"].to_pylist()
    assert sorted(paths) == sorted(
        [str(tmp_path), *(f"{tmp_path}/{n}.csv" for n in range(20_000))]
    )
    assert peak < 3 * MB


def test_ingestion_limits_arrow_batch_size(spark, tmp_path, batch_sizes):
    folder = write_tables(
        tmp_path,
        publication_files=[(n, f"{n}.csv", make_csv_text(1000)) for n in range(100)],
    )
    assert rows_of(
        cleaning.ingest_publication_files(spark, folder).groupBy("file_no").count()
    ) == [(0, 1000)]
    assert max(batch_sizes()) < 2 * MB


def test_file_validation_limits_arrow_batch_size(spark, tmp_path, batch_sizes):
    folder = write_tables(
        tmp_path,
        publication_files=[(n, f"{n}.csv", make_csv_text(1000)) for n in range(100)],
    )
    status_df = cleaning.check_publication_files(spark, folder)
    assert sorted(rows_of(status_df)) == [(n, "csv", "ok", 1000) for n in range(100)]
    assert max(batch_sizes()) < 2 * MB
