"""Helpers for writing and reading test tables and comparing results."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from drugweave import model
from drugweave.plans import (
    affinity_sql,
    cleaning_sql,
    connectivity_sql,
    graph_sql,
    lookups_sql,
    mentions_sql,
    merges_sql,
    quality_sql,
    reports_sql,
    search_sql,
)
from drugweave.streaming import jobs_sql

SQL_MODULES = (
    affinity_sql,
    cleaning_sql,
    connectivity_sql,
    graph_sql,
    lookups_sql,
    mentions_sql,
    merges_sql,
    quality_sql,
    reports_sql,
    search_sql,
    jobs_sql,
)
REFERENCE_QUERIES = {
    name.lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.isupper()
}

SCHEMAS = {
    "raw_drugs": model.RAW_DRUGS_SCHEMA,
    "raw_drugs_next": model.RAW_DRUGS_SCHEMA,
    "raw_publications": model.RAW_PUBLICATIONS_SCHEMA,
    "raw_trials": model.RAW_TRIALS_SCHEMA,
    "publication_files": model.PUBLICATION_FILES_SCHEMA,
    "saved_nodes": model.NODES_SCHEMA,
    "saved_links": model.LINKS_SCHEMA,
    "mention_requests": model.MENTION_REQUESTS_SCHEMA,
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(name, rows):
    """Build an Arrow table with the schema of input table `name`, padding short rows with nulls."""
    schema = pa.schema(
        [
            (field, ARROW_TYPES[type_name])
            for field, type_name in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder, **tables):
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_table_rows(folder, name):
    """Read an input table as a list of tuples, sorted by the first column."""
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return sorted((tuple(row.values()) for row in rows), key=lambda row: row[0])


def run_sql(folder, sql):
    """Run a DuckDB query over the input tables and return its column names and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def run_reference_query(folder, name):
    """Run the library's reference SQL for `name` and return the expected rows."""
    return run_sql(folder, REFERENCE_QUERIES[name])[1]


def rows_of(df):
    return [plain(row) for row in df.toArrow().to_pylist()]


def plain(value):
    """Convert structs and arrays to tuples, and timezone-aware timestamps to naive UTC."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def assert_rows(df, expected, rel_tol=1e-9):
    """Assert that `df` has exactly the `expected` rows in any order, comparing floats within `rel_tol`."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(rows_of(df), key=sort_key)
    expected = sorted(map(plain, expected), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            assert (
                math.isclose(a, b, rel_tol=rel_tol) if isinstance(a, float) else a == b
            ), (actual_row, expected_row)


def get_final_plan(df):
    """Execute `df` and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_scan_metric(df, metric, table=""):
    """Sum a metric over the Parquet scans of `df`, optionally for one table. `df` must have run with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    table_scans = [
        scan
        for scan in scans
        if f"/{table}" in scan.relation().location().rootPaths().toString()
    ]
    return sum(scan.metrics().apply(metric).value() for scan in table_scans)
