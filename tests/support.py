"""Test helpers for building small input tables and comparing results."""

import json
import math
import os
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from macroloom.queries.definitions import definition
from macroloom.schemas import INPUT_TABLES

RUN_DATE = date(2025, 9, 15)
START = datetime(2025, 7, 1, tzinfo=timezone.utc)

_DEFAULTS = {
    "economy_id": 1,
    "series_group": "inflation",
    "series_id": 1,
    "indicator": "cpi",
    "horizon": "12m",
    "frequency": "monthly",
    "obs_date": date(2025, 7, 1),
    "run_date": RUN_DATE,
    "window_start": date(2015, 1, 1),
    "window_end": RUN_DATE,
    "page_skip": 0,
    "attempt": 1,
    "http_status": 200,
    "fetched_at": START,
    "received_at": START,
}


def month(offset, year=2023, day=1):
    """Return the date for `day` in the month `offset` months after January of `year`."""
    return date(year + offset // 12, offset % 12 + 1, day)


def timestamp_at_hour(offset):
    return START + timedelta(hours=offset)


def make_arrow_table(table_name, records):
    """Build an input table from dicts, filling missing columns with sequential IDs or defaults."""
    columns = {}
    schema = to_arrow_schema(INPUT_TABLES[table_name])
    for field in schema:
        is_id = field.name in (schema.names[0], "request_id")
        values = [
            record.get(field.name, row_number if is_id else _DEFAULTS.get(field.name))
            for row_number, record in enumerate(records, 1)
        ]
        if pa.types.is_decimal(field.type):
            decimal_strings = [
                None if value is None else f"{value:.4f}" for value in values
            ]
            columns[field.name] = pa.array(decimal_strings, pa.string()).cast(
                field.type
            )
        else:
            columns[field.name] = pa.array(values, field.type)
    return pa.table(columns)


def make_input_df(spark, table_name, records):
    return spark.createDataFrame(
        make_arrow_table(table_name, records), INPUT_TABLES[table_name]
    )


def make_monthly_observations(values, year=2023, **columns):
    """Build one observation per month, starting in January of `year`."""
    return [
        {"obs_date": month(offset, year), "value": value, **columns}
        for offset, value in enumerate(values)
    ]


def make_series_body(*points):
    return json.dumps([{"data": day, "valor": value} for day, value in points])


def make_survey_entry(day, median=4.5, **fields):
    defaults = {
        "Indicador": "CPI",
        "Suavizada": "N",
        "baseCalculo": 0,
        "numeroRespondentes": 50,
    }
    return {**defaults, "Data": str(day), "Mediana": median, "Media": 4.52, **fields}


def make_survey_body(entries):
    return json.dumps({"value": list(entries)})


def rows(result, *columns):
    """Collect a result as a sorted list of tuples, with nulls first and timestamps in UTC."""
    table = _as_arrow(result)
    table = table.select(columns) if columns else table
    sort_column_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    records = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        records,
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_column_indices],
    )


def collect_ordered_column(result, order_by, column):
    """Return the values of `column`, sorted by the `order_by` column."""
    return [value for _, value in rows(result, order_by, column)]


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, within floating-point tolerance."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    for row, expected_row in zip(rows(actual), rows(expected)):
        assert row == expected_row or all(map(_is_close, row, expected_row)), (
            actual.column_names,
            row,
            expected_row,
        )
    assert actual.num_rows == expected.num_rows


def create_duckdb_connection(data_dir, **overrides):
    """Open a DuckDB connection over the tables in `data_dir`, with optional Arrow table overrides."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in INPUT_TABLES:
        path = Path(data_dir, f"{table_name}.parquet")
        if table_name in overrides:
            connection.register(table_name, overrides[table_name])
        else:
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
    return connection


def run_reference_query(name, data_dir, **overrides):
    """Run the SQL definition `name` against `data_dir` in DuckDB and return an Arrow table."""
    return (
        create_duckdb_connection(data_dir, **overrides)
        .sql(definition(name))
        .to_arrow_table()
    )


@contextmanager
def settings(spark, overrides):
    """Override Spark session configuration for the duration of a `with` block."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def corrupt_files_preserving_mtime(data_dir):
    """Corrupt every Parquet file under `data_dir` so reads fail, preserving modification times."""
    files = list(Path(data_dir).rglob("*.parquet"))
    assert files
    for file in files:
        mtime_ns = file.stat().st_mtime_ns
        file.write_text("a read of this file would fail")
        os.utime(file, ns=(mtime_ns, mtime_ns))


def stop(*args):
    """Simulate a job interruption when patched in place of a step."""
    raise InterruptedError


def _as_arrow(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table):
    return [(field.name, str(field.type)) for field in table.schema]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-8)
    return actual == expected
