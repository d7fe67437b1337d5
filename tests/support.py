"""Test helpers for building small DataFrames, comparing rows and inspecting query plans."""

import math
from datetime import datetime, timedelta, timezone
from functools import reduce

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, rand, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrace.schemas import RECORD_SCHEMA

NAN, INF = math.nan, math.inf


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def hour(offset):
    """Return the timestamp ``offset`` hours after 2025-01-10 00:00 UTC."""
    return parse_utc("2025-01-10") + timedelta(hours=offset)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts, using a DDL string or StructType as the schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def trip(record_id, **overrides):
    """Build a trip record. By default it is valid, has its own ID and arrives ``record_id`` minutes after dropoff."""
    return {
        **dict.fromkeys(RECORD_SCHEMA.names),
        "record_id": record_id,
        "trip_id": f"T{record_id}",
        "vendor_id": 1,
        "pickup_datetime": hour(0),
        "dropoff_datetime": hour(0.25),
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "pickup_zip": "00501",
        "dropoff_zip": "00502",
        "received_at": hour(0.25) + timedelta(minutes=record_id),
        **overrides,
    }


def trips(spark, *records):
    return make_df(spark, RECORD_SCHEMA, records).coalesce(2)


def with_failing_column(df, column):
    """Replace ``column`` with an expression that fails every task that evaluates it."""
    return df.withColumn(
        column, when(rand() < 2, raise_error("task lost")).otherwise(col(column))
    )


def append_as_files(table, schema, *files):
    """Append to a table in a single write, producing one file per list of rows."""
    dfs = (
        make_df(table.spark, schema, rows).withColumn("_task", lit(i))
        for i, rows in enumerate(files)
    )
    table.append(
        reduce(DataFrame.union, dfs).repartitionById(len(files), "_task").drop("_task")
    )


def append_in_batches(table, schema, *batches):
    """Append each list of rows to a table in a separate write."""
    for rows in batches:
        append_as_files(table, schema, rows)


def get_data_files(table):
    return set(table.read().inputFiles())


def get_table_versions(store):
    """Return each table's latest version number, which changes on every write."""
    return {name: store.table(name).latest().number for name in store.names()}


def collect_dicts(data):
    """Collect a DataFrame or Arrow table as a list of dicts with timezone-aware timestamps."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def values(df, column):
    """Return a column's values in ascending order, nulls first."""
    return sorted(
        (row[column] for row in collect_dicts(df.select(column))), key=_value_sort_key
    )


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, treating NaNs as equal and allowing a small floating-point tolerance."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-13, nan_ok=True) if isinstance(v, float) else v
                for v in expected_row
            )


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    return df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {rows}", rows=df
    ).first()[0]


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def _to_tuples(rows):
    rows = collect_dicts(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]


def _row_sort_key(row):
    """Return a sort key that compares floats last, so rounding errors rarely affect row order."""
    non_float_keys = [
        _value_sort_key(None if isinstance(value, float) else value) for value in row
    ]
    return non_float_keys, [_value_sort_key(value) for value in row]


def _value_sort_key(value):
    if value is None:
        return 0, 0
    return (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)
