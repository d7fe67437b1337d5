"""Incremental loads based on a high-water mark: the latest timestamp in the target table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import TimestampType

from terrace.functions.sqltext import named, quote
from terrace.functions.utc import subtract_duration
from terrace.operators.columns import conform_to_schema, require_columns, stamp
from terrace.schemas import INGESTED_AT
from terrace.tables.catalog import Target, resolve_table
from terrace.tables.table import Table
from terrace.tables.writers import append_deduplicated


def newer_than_target(source_df: DataFrame, target: Target, column: str) -> DataFrame:
    """Return source rows strictly after the target's high-water mark, or all rows if there is no table or mark.

    The column must be part of the source data: a timestamp added at read time would make every row look new.
    Late-arriving rows, rows equal to the mark and rows with a null timestamp are permanently skipped, and one
    far-future row blocks all others. ``load_with_lookback`` is safer for event-time columns.
    """
    require_columns(source_df.columns, [column], "the source")
    target = resolve_table(source_df.sparkSession, target)
    high_water_mark = (
        _get_high_water_mark(target.read(), column) if target.exists() else None
    )
    return (
        source_df
        if high_water_mark is None
        else source_df.where(named(column) > high_water_mark)
    )


def load_new_rows(
    source_df: DataFrame, target: Target, column: str, keys: Sequence[str]
) -> None:
    """Append the rows from ``newer_than_target``, deduplicated by key. Columns not in the target are rejected."""
    append_deduplicated(
        newer_than_target(source_df, target, column), target, keys, [column]
    )


def load_with_lookback(
    source_df: DataFrame,
    target: Target,
    column: str,
    keys: Sequence[str],
    lookback: timedelta,
    trusted: Column | str = "true",
) -> None:
    """Append one row per new key, from source rows at or after the high-water mark minus ``lookback``.

    The high-water mark is computed only from target rows matching the ``trusted`` predicate, so that
    clock skew cannot advance it.
    """
    require_columns(source_df.columns, [column], "the source")
    target = resolve_table(source_df.sparkSession, target)
    high_water_mark = (
        _get_high_water_mark(target.read().where(trusted), column)
        if target.exists()
        else None
    )
    if high_water_mark is not None:
        window_start = (
            subtract_duration(high_water_mark, lookback)
            if _is_timestamp_column(source_df, column)
            else high_water_mark - lookback
        )
        source_df = source_df.where(named(column) >= window_start)
    append_deduplicated(source_df, target, keys, against_target=True)


def ingest_new_rows(
    source_df: DataFrame,
    bronze: Table,
    run_time: datetime | None = None,
    arrival_col: str = "received_at",
) -> None:
    """Ingest each row of an append-only source exactly once, with the run time as its ingestion timestamp.

    ``arrival_col`` must be a non-null, non-decreasing timestamp. Its high-water mark is committed with
    the data, so later runs do not need to scan bronze for it. Late-arriving rows whose timestamp equals
    the mark are also loaded.
    """
    require_columns(source_df.columns, [arrival_col], "the source")
    arrival_time = named(arrival_col)
    version = bronze.latest()
    high_water_mark = version.progress.get(arrival_col)
    if high_water_mark is None and version.folders:
        high_water_mark = _latest_micros(bronze.read(version), arrival_col)
    newer_df = (
        source_df
        if high_water_mark is None
        else source_df.where(arrival_time > _timestamp_literal(high_water_mark))
    )
    new_high_water_mark = _latest_micros(newer_df, arrival_col)
    batch_df = (
        newer_df.limit(0)
        if new_high_water_mark is None
        else newer_df.where(arrival_time <= _timestamp_literal(new_high_water_mark))
    )
    if high_water_mark is not None:
        at_high_water_mark = arrival_time == _timestamp_literal(high_water_mark)
        loaded_df = conform_to_schema(
            bronze.read(version).where(at_high_water_mark), source_df.schema
        )
        batch_df = batch_df.union(
            source_df.where(at_high_water_mark).exceptAll(loaded_df)
        )
    if new_high_water_mark is not None or not batch_df.isEmpty():
        # Rows at the high-water mark do not advance it, so the load number keeps the append from being skipped as a replay.
        offset = high_water_mark if new_high_water_mark is None else new_high_water_mark
        bronze.append(
            stamp(batch_df, INGESTED_AT, run_time),
            progress={arrival_col: offset, "load": version.number + 1},
        )


def _get_high_water_mark(target_df: DataFrame, column: str) -> Column | None:
    """Return the column's maximum as a literal, which allows predicate pushdown to the source files.

    The value is collected as a number or string, because a Python datetime would go through the local time zone.
    """
    require_columns(target_df.columns, [column], "the target")
    if _is_timestamp_column(target_df, column):
        micros = _latest_micros(target_df, column)
        return None if micros is None else _timestamp_literal(micros)
    max_df = target_df.select(F.max(quote(column)).alias("mark"))
    [(max_str,)] = max_df.select(col("mark").cast("string")).collect()
    return (
        None if max_str is None else lit(max_str).cast(max_df.schema["mark"].dataType)
    )


def _is_timestamp_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.select(quote(column)).schema[0].dataType, TimestampType)


def _latest_micros(df: DataFrame, column: str) -> int | None:
    [(micros,)] = df.select(unix_micros(F.max(quote(column)))).collect()
    return micros


def _timestamp_literal(micros: int) -> Column:
    return timestamp_micros(lit(micros))
