"""Helpers for building small export tables and for comparing results."""

import io
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millplan.catalog import get_equivalent_sql
from millplan.sources.manifest import Manifest
from millplan.sources.schemas import SCHEMAS


@contextmanager
def configured(spark, settings):
    """Temporarily apply Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def parquet_reads():
    """Record the paths of all Parquet tables read inside the context."""
    paths, original_read = [], DataFrameReader.parquet
    with patch.object(
        DataFrameReader,
        "parquet",
        lambda reader, *args: paths.extend(args) or original_read(reader, *args),
    ):
        yield paths


def physical_plan(rows):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


@contextmanager
def parquet_writes():
    """Record all DataFrames written as Parquet inside the context."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs


def count_rows_under(paths, root_dir):
    """Count the rows in the Parquet paths located under ``root_dir``."""
    files = {
        file
        for path in paths
        if str(path).startswith(str(root_dir))
        for file in Path(path).rglob("part-*.parquet")
    }
    return sum(pq.read_metadata(file).num_rows for file in files)


def run_in_parallel(func, cases):
    """Run ``func`` concurrently and return a completed future per case. Small Spark jobs leave most cores idle when run serially."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def run_jobs(spark, source, *jobs):
    """Run jobs concurrently and return a function that returns a job's result or re-raises its exception."""
    futures = run_in_parallel(lambda job: job(spark, source).toArrow(), jobs)
    return lambda job: futures[job].result()


def at(text):
    """Parse a string such as ``03-05`` or ``03-05 14:00`` as a datetime in 2025."""
    return None if text is None else datetime.fromisoformat(f"2025-{text}")


def append_rows(source, table_name, rows):
    """Append rows to a source table as a new Parquet file. Decimals may be given as numbers and timestamps as strings."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))

    def cast_value(value, data_type):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        return (
            at(value)
            if isinstance(value, str) and pa.types.is_timestamp(data_type)
            else value
        )

    records = [
        {
            field.name: cast_value(value, field.type)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    table_dir = Path(source, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(source, **tables):
    """Write a source directory. Unless given, the manifest is the standard one, ``export_files`` is omitted and other tables are empty."""
    defaults = {name: [] for name in SCHEMAS if name != "export_files"}
    for name, rows in (
        defaults | {"export_manifest": Manifest.for_machines().entries} | tables
    ).items():
        append_rows(source, name, rows)
    return str(source)


def run_duckdb_query(source, sql):
    """Run SQL in DuckDB against the tables in a source directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def get_expected_result(source, job_name):
    """Return a job's expected result by running its equivalent SQL in DuckDB."""
    return run_duckdb_query(source, get_equivalent_sql(job_name))


def to_records(result):
    """Convert a DataFrame or Arrow table to a list of dictionaries."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def to_sorted_tuples(result):
    """Convert a DataFrame, Arrow table or list to sorted tuples, casting decimals to floats."""
    rows = (
        result
        if isinstance(result, list)
        else [row.values() for row in to_records(result)]
    )
    normalised_rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]
    return sorted(
        normalised_rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def assert_same_rows(actual, wanted, tolerance=0.0):
    """Assert that rows are equal, ignoring order. Floats must match exactly unless a relative and absolute tolerance is given."""
    actual = to_sorted_tuples(actual)
    wanted = to_sorted_tuples(wanted)

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for row, expected_row in zip(actual, wanted):
        assert row == expected_row or (
            len(row) == len(expected_row) and all(map(values_match, row, expected_row))
        ), f"{row} != {expected_row}"
    assert len(actual) == len(wanted), f"{len(actual)} rows instead of {len(wanted)}"


def assert_matches_sql(result_df, source, job_name):
    """Assert that a job's column names, types and rows match those of its equivalent SQL."""
    actual = result_df.toArrow()
    expected = get_expected_result(source, job_name)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    inexact_columns = {"cumulative_share", "withdrawal_rate", "safety_qty"} & set(
        actual.schema.names
    )
    assert_same_rows(actual, expected, 1e-12 if inexact_columns else 0.0)
