"""Exact profiling of source data, for choosing expectations, keys, watermarks and lookback windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    posexplode,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from terrace.functions.numbers import is_finite
from terrace.functions.sqltext import named, quote, quote_all
from terrace.functions.utc import minutes_between
from terrace.operators.columns import columns_except
from terrace.operators.dedup import deduplicate_records
from terrace.operators.joins import lookup
from terrace.schemas import ARRIVAL_ORDER, INGESTED_AT, TRIP_KEY


def latest_timestamp(df: DataFrame, column: str = INGESTED_AT) -> DataFrame:
    """Return one row with the column's maximum as ``latest_timestamp``, which is null if there are no values."""
    return latest_timestamps(df, [column]).drop("column_name")


def latest_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``latest_timestamp`` for each ``column_name`` in a single scan."""
    watermarks_df = df.select(*(F.max(quote(name)).alias(name) for name in columns))
    return watermarks_df.unpivot(
        [], quote_all(columns), "column_name", "latest_timestamp"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count each column's nulls, unusable values (NaN, infinite or blank) and distinct values.

    A single scan unpivots the input into narrow rows with one value column per data type. Spark's own
    plan for multiple distinct counts would instead copy every row, at full width, once per column.
    """
    value_cols = {
        data_type: f"slot_{i}"
        for i, data_type in enumerate(dict.fromkeys(c.dataType for c in df.schema))
    }
    is_null = reduce(and_, map(isnull, value_cols.values()))
    is_unusable = reduce(
        or_, (_is_unusable(name, data_type) for data_type, name in value_cols.items())
    )
    stats_df = (
        _unpivot_to_cells(df, value_cols)
        .groupBy("position", *value_cols.values())
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(is_null, col("count"))).alias("null_rows"),
            F.sum(when(is_unusable, col("count"))).alias("unusable_rows"),
            count_if(~is_null).alias("distinct_values"),
        )
    )
    column_names_df = df.sparkSession.tvf.posexplode(lit(df.columns)).toDF(
        "position", "column_name"
    )
    return column_names_df.join(stats_df, "position", "left").drop("position").fillna(0)


def audit_duplicate_keys(df: DataFrame, keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Count the rows, records and distinct content versions of each duplicate key.

    Duplicate keys are identified first, so that only their rows are compared across all columns.
    """
    content_cols = quote_all(columns_except(df.columns, ARRIVAL_ORDER))
    duplicate_keys_df = (
        df.groupBy(*quote_all(keys)).agg(count("*").alias("_rows")).where("_rows > 1")
    )
    versions_df = (
        lookup(df, duplicate_keys_df.drop("_rows"), keys, "left_semi", null_safe=True)
        .groupBy(*content_cols)
        .agg(
            count("*").alias("rows"),
            count_distinct("record_id").alias("records"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    return versions_df.groupBy(*quote_all(keys)).agg(
        F.sum("rows").alias("row_count"),
        F.sum("records").alias("record_count"),
        count("*").alias("version_count"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )


def arrival_delays(df: DataFrame) -> DataFrame:
    """Count each vendor's records, bucketed by the delay between pickup and receipt."""
    delay_minutes = minutes_between("pickup_datetime", "received_at")
    delay_band = (
        when(delay_minutes.isNull(), "unknown")
        .when(delay_minutes < 0, "future")
        .when(delay_minutes <= 60, "hour")
        .when(delay_minutes <= 24 * 60, "day")
        .when(delay_minutes <= 72 * 60, "three_days")
        .otherwise("later")
    )
    vendor_total = F.sum("record_count").over(Window.partitionBy("vendor_id"))
    return (
        deduplicate_records(df, "vendor_id", delay_band.alias("delay_band"))
        .groupBy("vendor_id", "delay_band")
        .agg(count("*").alias("record_count"))
        .withColumn("vendor_share", col("record_count") / vendor_total)
    )


def _unpivot_to_cells(df: DataFrame, value_cols: Mapping[DataType, str]) -> DataFrame:
    """Unpivot to one row per cell with its column ``position``. Value columns for other data types are null."""
    null_fields = {
        data_type: lit(None).cast(data_type).alias(name)
        for data_type, name in value_cols.items()
    }
    cells = []
    for column in df.schema:
        cell_fields = {
            **null_fields,
            column.dataType: named(column.name).alias(value_cols[column.dataType]),
        }
        cells.append(struct(*cell_fields.values()))
    return df.select(posexplode(array(*cells)).alias("position", "cell")).select(
        "position", "cell.*"
    )


def _is_unusable(column: str, data_type: DataType) -> Column:
    if isinstance(data_type, (DoubleType, FloatType)):
        return ~is_finite(column)
    return trim(column) == "" if isinstance(data_type, StringType) else lit(False)
