"""Streaming ingestion into the bronze layer."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import StructType

from terrace.schemas import INGESTED_AT, TRIP_SCHEMA
from terrace.session import cached
from terrace.sources.json_text import OK, parse_json_lines
from terrace.sources.landing import stream_files
from terrace.streaming.runner import STREAM_PROPERTIES, append_stream, for_each_batch
from terrace.tables.definition import Definition
from terrace.tables.stream_table import StreamTable
from terrace.tables.table import Table
from terrace.tables.versions import Progress


def ingest_stream(df: DataFrame, bronze: StreamTable) -> None:
    """Append each row exactly once, with its batch timestamp as ``ingestion_timestamp``."""
    append_stream(df.withColumn(INGESTED_AT, current_timestamp()), bronze)


def ingest_json_lines(
    lines_df: DataFrame,
    bronze: Table,
    quarantine: Table,
    schema: StructType = TRIP_SCHEMA,
) -> None:
    """Parse each line's ``payload`` into bronze, quarantining failed lines with their ``status``."""
    parsed_df = parse_json_lines(lines_df, schema)

    def route_by_status(df: DataFrame) -> dict[Table, DataFrame]:
        is_ok = col("status") == OK
        return {
            bronze: df.where(is_ok).drop("payload", "status"),
            quarantine: df.where(~is_ok).drop(*schema.names),
        }

    def load_batch(batch_df: DataFrame, progress: Progress) -> None:
        with cached(batch_df):
            for table, df in route_by_status(batch_df).items():
                table.append(df, progress=progress)

    for table, df in route_by_status(parsed_df).items():
        table.create(Definition(df.schema, properties=STREAM_PROPERTIES))
    for_each_batch(parsed_df, bronze, "json_lines", load_batch)


def ingest_with_schema_evolution(
    landing_dir: str, bronze: Table, files_per_batch: int = 10_000
) -> None:
    """Append landed Parquet files to bronze, evolving its schema as new columns appear.

    A stream's schema is fixed at startup, so this stream carries only file paths. Each batch reads
    up to ``files_per_batch`` files and merges their schemas, so schema changes do not require a
    restart.
    """

    def load_batch(batch_df: DataFrame, progress: Progress) -> None:
        paths = [_escape_glob(path) for (path,) in batch_df.collect()]
        if paths:
            df = bronze.spark.read.parquet(*paths, mergeSchema=True)
            bronze.create(Definition(df.schema, properties=STREAM_PROPERTIES))
            bronze.append(df, progress=progress)

    for_each_batch(
        stream_files(bronze.spark, landing_dir, files_per_batch).select("path"),
        bronze,
        "landed_parquet",
        load_batch,
    )


def _escape_glob(path: str) -> str:
    """Escape the glob characters that Spark's readers would expand in a path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
