"""Tests for reading source files. All malformed content is synthetic."""

import random

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, lit

from drugweave import model
from drugweave.plans import cleaning
from drugweave.sources import listing
from drugweave.sources.files import (
    MAX_WHOLE_FILE_BYTES,
    explode_file_records,
    parse_files,
    parse_large_csv,
    read_export,
    read_files,
)
from drugweave.sources.listing import find_files
from tests import brute_force
from tests.odd_tables import MALFORMED_FILES, HEADER
from tests.support import make_arrow_table, assert_rows, rows_of, read_table_rows


def random_csv(rng, n_fields, damage):
    fields = [
        "a",
        "",
        "NA",
        '5"',
        '"a,b"',
        '"a\nb"',
        '"\n\n,\n"',
        '"""\r\n"""',
        '""',
        "a\rb",
        "\\",
    ]
    text = "".join(
        rng.choice(fields) + rng.choice([",", "\n", "\r\n", "\n\n", "\n"])
        for _ in range(n_fields)
    )
    offset = rng.randrange(len(text))
    return f"{HEADER}\n" + (
        text[:offset] + rng.choice(['"', ","]) + text[offset:]
        if rng.random() < damage
        else text
    )


def write_files(folder, files):
    for name, content in files:
        (folder / name).write_bytes((content or "").encode())
    return [str(folder / name) for name, _ in files]


def number_files(files):
    return [(file_no, *file) for file_no, file in enumerate(files, 1)]


def assert_matches_brute_force(parsed_df, files):
    statuses = [
        (file_no, name, brute_force.parse_file(name, content)[1])
        for file_no, name, content in files
    ]
    rejected_df = parsed_df.filter(col("status") != "ok").select(
        "file_no", "file_name", "status"
    )
    assert_rows(rejected_df, [row for row in statuses if row[2] != "ok"])
    assert_rows(explode_file_records(parsed_df), brute_force.iter_file_records(files))


def test_file_validation_and_quarantine(spark, folder, tmp_path):
    expected_statuses, expected_rejected = [], []
    for file_no, name, content, _ in read_table_rows(folder, "publication_files"):
        file_format, status, records = brute_force.parse_file(name, content)
        expected_statuses.append(
            (file_no, file_format, status, None if records is None else len(records))
        )
        expected_rejected += [(file_no, name, status, content)] * (status != "ok")
    assert_rows(
        cleaning.check_publication_files(spark, folder, f"{tmp_path}/refused"),
        expected_statuses,
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/refused"), expected_rejected)


@pytest.mark.parametrize(
    "kind, job",
    [("csv", cleaning.read_publication_csv), ("json", cleaning.read_publication_json)],
)
def test_reads_records_of_each_format(spark, folder, kind, job):
    assert_rows(
        job(spark, folder),
        brute_force.iter_file_records(
            read_table_rows(folder, "publication_files"), [kind]
        ),
    )


def test_ingestion_deduplicates_by_title_keeping_first_record(spark, folder):
    assert_rows(
        cleaning.ingest_publication_files(spark, folder),
        brute_force.read_file_publications(folder),
    )


def test_random_csv(spark):
    rng = random.Random(5)
    files = number_files(
        [("f.csv", random_csv(rng, 8, damage=0.5)) for _ in range(1500)]
    )
    parsed_df = parse_files(
        spark.createDataFrame(make_arrow_table("publication_files", files))
    )
    assert_matches_brute_force(parsed_df, files)


def test_very_long_fields_and_unpaired_surrogates(spark):
    title = 'a""b\r,' * 200_000
    files = [
        (1, "long.csv", f'{HEADER}\n1,"{title}",,'),
        (2, "half.json", '[{"title": "a\\ud800"}]'),
    ]
    parsed_df = parse_files(
        spark.createDataFrame(make_arrow_table("publication_files", files))
    )
    assert_rows(
        explode_file_records(parsed_df).select("title"),
        [(title.replace('""', '"'),), ("a\ufffd",)],
    )


@pytest.mark.parametrize("whole_file_bytes", [MAX_WHOLE_FILE_BYTES, 3])
@pytest.mark.usefixtures("any_listing")
def test_files_are_read_in_input_path_order(spark, tmp_path, whole_file_bytes):
    files = [
        *MALFORMED_FILES,
        ("é+%41.csv", f"{HEADER}\n1,odd name,,"),
        ("spaces.csv", " \n \n \n"),
    ]
    paths = write_files(tmp_path, files)
    parsed_df = read_files(spark, [*paths, paths[6]], whole_file_bytes=whole_file_bytes)
    assert_matches_brute_force(parsed_df, number_files(files))


def test_directory_expands_to_files_in_name_order(spark, tmp_path, tmp_path_factory):
    write_files(
        tmp_path,
        [("b.csv", f"{HEADER}\n2,Same,,"), ("a.json", '[{"id": 1, "title": "same "}]')],
    )
    (tmp_path / "c.csv").write_bytes(f"{HEADER}\n3,not UTF-8: é,,".encode("latin-1"))
    output_dir = str(tmp_path_factory.mktemp("ingested"))
    ingested_df = cleaning.ingest_parsed_files(
        read_files(spark, [str(tmp_path)]), output_dir
    )
    assert_rows(ingested_df, [(1, 1, "1", "same", None, None)])
    assert_rows(
        spark.read.parquet(f"{output_dir}/refused_files"), [(3, "c.csv", "malformed")]
    )


@pytest.mark.parametrize("piece_bytes", [1, 25])
@pytest.mark.usefixtures("any_listing")
def test_large_files_are_split_at_record_boundaries(
    spark, tmp_path, settings, piece_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    rng = random.Random(piece_bytes)
    files = [
        (f"{i:02d}.csv", "\n" * (i % 3) + random_csv(rng, 150, damage=0.3))
        for i in range(16)
    ]
    listed_files = find_files(spark, write_files(tmp_path, files))
    parsed_df = parse_large_csv(
        listed_files, lit(True), model.PUBLICATION_FIELDS, piece_bytes
    )
    assert parsed_df.count() > 5 * len(files)
    assert_matches_brute_force(parsed_df, number_files(files))


@pytest.mark.parametrize("whole_file_bytes", [MAX_WHOLE_FILE_BYTES, 10])
def test_read_export_preserves_row_order_and_raw_text(
    spark, tmp_path, whole_file_bytes
):
    header = "\ufeffdrug,extra,atccode,drug\r\n"
    first_csv = f'{header}" a ""b""\n\\",e,007\r\n#x,,y\r\n"two\r\nlines",,z,second drug column\r\n'
    write_files(tmp_path, [("2.txt", f'{header}"last\0",,L'), ("1.csv", first_csv)])
    export_df = read_export(spark, str(tmp_path), model.DRUG_FIELDS, whole_file_bytes)
    expected = [
        ("007", ' a "b"\n\\'),
        ("y", "#x"),
        ("z", "two\r\nlines"),
        ("L", "last\0"),
    ]
    assert rows_of(export_df.orderBy("row_no").drop("row_no")) == expected
    with pytest.raises(ValueError, match="missing_column"):
        read_export(spark, str(tmp_path), model.TRIAL_FIELDS, whole_file_bytes)


@pytest.mark.parametrize("whole_file_bytes", [MAX_WHOLE_FILE_BYTES, 10])
@pytest.mark.parametrize("second_record", ['B,"unclosed', "B,one,too many"])
def test_malformed_export_is_rejected_at_any_size(
    spark, tmp_path, whole_file_bytes, second_record
):
    (path,) = write_files(
        tmp_path, [("drugs.csv", f"atccode,drug\nA,a\n{second_record}\nC,c\nD,d\n")]
    )
    with pytest.raises(ValueError, match="drugs.csv.*malformed"):
        read_export(spark, path, model.DRUG_FIELDS, whole_file_bytes)


@pytest.mark.parametrize("whole_file_bytes", [MAX_WHOLE_FILE_BYTES, 10])
@pytest.mark.usefixtures("any_listing")
def test_explicit_paths_allow_hidden_files_and_glob_characters(
    spark, tmp_path, whole_file_bytes
):
    files = [
        (name, f"{HEADER}\n1,{name},,")
        for name in ("p.csv", "_q.csv", ".q.csv", "e[1].csv", "_{a} *.csv")
    ]
    parsed_df = read_files(
        spark, write_files(tmp_path, files), whole_file_bytes=whole_file_bytes
    )
    assert_matches_brute_force(parsed_df, number_files(files))


@pytest.mark.usefixtures("any_listing")
def test_directories_and_globs_skip_only_marker_files(spark, tmp_path):
    folder = tmp_path / "in[1]"
    for subfolder in ("_late", "_temporary", "z"):
        (folder / subfolder).mkdir(parents=True)
    data_files = [
        ".q.csv",
        "_late/a.csv",
        "_notes.txt",
        "_q.csv",
        "p.csv",
        "z/_deep.csv",
    ]
    marker_files = [
        "_SUCCESS",
        ".gone.csv.crc",
        "_temporary/part.csv",
        "_temporary/_part.csv",
    ]
    write_files(
        folder, [(name, f"{HEADER}\n1,{name},,") for name in data_files + marker_files]
    )
    matches = {
        str(folder): data_files,
        f"{tmp_path}/*/*": data_files,
        f"{tmp_path}/*/*q.csv": [".q.csv", "_q.csv"],
    }
    for path, names in matches.items():
        expected = [
            (name.rpartition("/")[2], f"{HEADER}\n1,{name},,") for name in names
        ]
        assert_matches_brute_force(read_files(spark, [path]), number_files(expected))

    initial_version = find_files(spark, [str(folder)]).version()
    assert find_files(spark, [str(folder)]).version() == initial_version
    write_files(folder, [("_q.csv", "changed")])
    assert find_files(spark, [str(folder)]).version() != initial_version


def test_executor_listing_matches_spark_file_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 2)
    for folder in ("2019/a/deep/er", "2019/b", "2020/a", "2021/a", "nothing"):
        (tmp_path / folder).mkdir(parents=True)
        write_files(
            tmp_path / folder,
            [(name, name) for name in ("x y.csv", "x!.csv", "*.json") if "/" in folder],
        )
    globs = [
        "20{20/a,19/b}/x?.csv",
        "202[^0]/*/\\*.json",
        "nothing",
        "20[0-1]?/{a,c}",
        "2021/a/x y.csv",
        "",
    ]
    paths = [f"{tmp_path}/{glob}" for glob in globs]
    executor_rows, index_rows = (
        rows_of(
            listing_cls(spark, paths).listing.select(
                "file_no", "path_no", "file_name", "length"
            )
        )
        for listing_cls in (listing.ExecutorListedFiles, listing.SparkListedFiles)
    )
    assert executor_rows == index_rows and [row[1] for row in executor_rows] == [
        0,
        0,
        1,
        3,
        3,
        3,
        4,
        5,
        5,
        5,
        5,
        5,
    ]
    with pytest.raises(FileNotFoundError, match="absent"):
        find_files(spark, [paths[0], f"{tmp_path}/*/absent"]).version()


def test_directory_read_does_not_collect_file_names_to_driver(
    spark, tmp_path, monkeypatch
):
    files = [
        ("_own.csv", f"{HEADER}\n1,large,,"),
        ("own.json", '[{"title": "large too"}]'),
        ("own2.json", "[{}]"),
    ]
    write_files(tmp_path, files)
    calls, dataframe_cls = [], type(spark.range(1))
    for cls, name in (
        (dataframe_cls, "collect"),
        (DataFrameReader, "text"),
        (DataFrameReader, "load"),
    ):

        def record_call(*args, original=getattr(cls, name), **kwargs):
            calls.append((args[1:], result := original(*args, **kwargs)))
            return result

        monkeypatch.setattr(cls, name, record_call)
    parsed_df = read_files(spark, [str(tmp_path)], whole_file_bytes=10)
    assert calls and "own" not in repr(calls) and str(tmp_path) not in repr(calls)
    assert_matches_brute_force(parsed_df, number_files(files))


@pytest.mark.usefixtures("any_listing")
def test_json_above_whole_file_limit_loses_no_records(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.sources.binaryFile.maxLength": "100",
            "spark.sql.files.maxPartitionBytes": "1000",
        }
    )
    records = "".join(f'{{"id": {n}, "title": "t{n}", }},\n' for n in range(200))
    files = [
        ("huge.json", f"[{records}]"),
        ("small.json", '[{"title": "t"}]'),
        ("huge.txt", records),
    ]
    parsed_df = read_files(spark, write_files(tmp_path, files), whole_file_bytes=100)
    assert parsed_df.filter(col("file_no") == 1).count() > 5
    assert_matches_brute_force(parsed_df, number_files(files))
