import datetime as dt
import random
import sys
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    timestamp_micros,
    trunc,
)

from drugweave import model
from drugweave.functions import columns
from drugweave.plans import cleaning, graph, quality
from tests import brute_force
from tests.support import assert_rows, write_tables

VALUE = "value"


def make_text_df(spark, values):
    return spark.createDataFrame(pa.table({VALUE: pa.array(values, pa.string())}))


def test_clean_text_examples(spark):
    # Deliberately dirty synthetic input.
    expected = {
        "  Foo\\xC3\\xB1 ": "foo",
        "bar \\xc3": "bar ",
        "\\x\\xaaaa": "\\xaa",
        "\ta\xa0": "a",
        "İ ΟΔΟΣ": "i\u0307 οδος",
        "\u200bzero width": "\u200bzero width",
        " NA": "na",
        "NA": None,
        "\\xc2 \\xad": None,
        "   ": None,
        None: None,
    }
    assert_rows(
        make_text_df(spark, list(expected)).select(
            VALUE, columns.clean_text(col(VALUE))
        ),
        expected.items(),
    )


def test_clean_text_matches_brute_force_on_random_input(spark):
    rng = random.Random(3)
    alphabet = [*"aZ_9éÉß²-\\", "\\x", "\\X", "𝛽", "\u0301", *columns.WHITE_SPACE[::3]]
    values = ["".join(rng.choices(alphabet, k=rng.randint(0, 8))) for _ in range(5000)]
    cleaned_df = make_text_df(spark, values).select(
        VALUE, columns.clean_text(col(VALUE), markers_are_null=False)
    )
    assert_rows(
        cleaned_df, [(value, brute_force.clean_text(value)) for value in values]
    )


def test_whitespace_set_matches_str_isspace():
    assert set(columns.WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }


def test_drug_names_are_stripped_after_cleaning(spark):
    raw_drugs_df = spark.createDataFrame(
        [(1, " a1", "drug A "), (2, "NA", "B \\xc3")], model.RAW_DRUGS_SCHEMA
    )
    assert_rows(
        cleaning.clean_drugs(raw_drugs_df), [("drug a", " a1", 1), ("b", None, 2)]
    )


def test_word_pattern_matches_alphanumeric_tokens(spark):
    values = ["a-b_c  x² é e\u0301t 𝛽1", "?!", None]
    tokens_df = make_text_df(spark, values).select(
        regexp_extract_all(VALUE, lit(columns.WORD_PATTERN), 0)
    )
    assert_rows(
        tokens_df, [(["a", "b", "c", "x²", "é", "e", "t", "𝛽1"],), ([],), (None,)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_all_date_formats(spark, settings, tmp_path, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    numbers = [
        "0",
        "00",
        "1",
        "01",
        "2",
        "02",
        "10",
        "12",
        "13",
        "29",
        "30",
        "31",
        "32",
        "001",
    ]
    years = ["0000", "0001", "1582", "1900", "2020", "9999", "20", "12020"]
    values = [
        template.format(*parts)
        for template in ("{}/{}/{}", "{2}-{0}-{1}")
        for parts in product(numbers, numbers, years)
    ]
    values += [
        " ".join(parts)
        for parts in product(
            numbers, ["February", "mAY", "Feb", "auguſt", "APRİL"], years
        )
    ]
    values += [
        None,
        "",
        " 2020-01-03  ",
        "\t2020-01-03",
        "2020-01-03\n",
        "2020-01-03T00:00",
        "1  May 2020",
        "١/٢/٢٠٢٠",
    ]

    rows = [
        (row_no, None, None, value, None, str(row_no))
        for row_no, value in enumerate(values)
    ]
    folder = write_tables(tmp_path, raw_publications=rows)

    expected_dates, expected_ambiguous = [], []
    for row_no, value in enumerate(values):
        candidates = brute_force.parse_date_candidates(value)
        parsed_date = brute_force.parse_date(value)
        iso = parsed_date and f"{parsed_date.isoformat()}T00:00:00.000Z"
        expected_dates.append(
            ("publication", row_no, next(iter(candidates), "none"), parsed_date, iso)
        )
        expected_ambiguous.append((str(row_no), int(len(set(candidates.values())) > 1)))
    assert_rows(cleaning.parse_document_dates(spark, folder), expected_dates)
    assert_rows(
        quality.ingest_quality_report(spark, folder).select(
            "source_file", "n_ambiguous_dates"
        ),
        expected_ambiguous,
    )


def test_day_and_week_boundaries_use_utc(spark):
    monday_micros = 4 * columns.MICROS_PER_DAY
    timestamps_df = spark.createDataFrame(
        [(-1,), (monday_micros - 1,), (monday_micros,)], "micros bigint"
    )
    day = columns.utc_date(timestamp_micros("micros"))
    assert_rows(
        timestamps_df.select(day, trunc(day, "week")),
        [
            (dt.date(1969, 12, 31), dt.date(1969, 12, 29)),
            (dt.date(1970, 1, 4), dt.date(1969, 12, 29)),
            (dt.date(1970, 1, 5), dt.date(1970, 1, 5)),
        ],
    )


def test_only_five_link_and_node_type_combinations_are_valid(spark):
    types_df = spark.createDataFrame(
        list(product([None, *range(6)], repeat=3)), "link int, a int, b int"
    )
    valid_df = types_df.filter(
        graph.link_violation_reason(types_df.link, types_df.a, types_df.b).isNull()
    )
    assert_rows(
        valid_df.select(
            "link",
            concat_ws("_", "a", "b"),
            graph.mention_type(types_df.link, types_df.b),
        ),
        [
            (1, "3_1", None),
            (1, "3_2", None),
            (2, "4_1", "publication"),
            (2, "4_2", "clinical_trial"),
            (2, "4_3", "journal"),
        ],
    )
