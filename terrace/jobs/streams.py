"""Streaming jobs that replay historical data.

Each delivery lands as files, and the job runs until all available files are processed. Every job therefore stops
and resumes from its checkpoint between deliveries. Jobs that must be order-independent receive them out of order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from terrace.jobs.common import (
    FEBRUARY,
    MARCH,
    add_literal_columns,
    load,
    create_store,
    write_partitioned,
)
from terrace.operators.dedup import keep_latest
from terrace.plans.layers import BRONZE, GOLD, REPORTING, SILVER
from terrace.plans.quality import QUARANTINE
from terrace.schemas import TRIP_KEY, TRIP_SCHEMA
from terrace.sources.json_text import OK
from terrace.sources.replay import land_in_batches, land_rows
from terrace.streaming.corrections import (
    apply_corrections,
    as_versions,
    stream_corrected_gold,
)
from terrace.streaming.dedup import deduplicate_within_watermark
from terrace.streaming.hourly import stream_hourly_metrics
from terrace.streaming.ingest import (
    ingest_with_schema_evolution,
    ingest_json_lines,
    ingest_stream,
)
from terrace.streaming.layers import silver_sink, stream_layers
from terrace.streaming.quality import (
    EXPECTATION_COUNTS,
    daily_failure_rates,
    stream_to_silver,
)
from terrace.streaming.runner import append_stream, file_stream, run_available_now
from terrace.tables.folders import scratch_folder

_IN_ORDER = (1, 2, 3)
_OUT_OF_ORDER = (2, 3, 1)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files into bronze exactly once across restarts."""
    store = create_store(spark)
    for trips in _stream_deliveries(spark, data_dir, "raw_trips", _IN_ORDER):
        ingest_stream(trips, store.stream_table(BRONZE))
    return store.read(BRONZE)


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of JSON lines into bronze and quarantine, and return both with each line's parse status."""
    store = create_store(spark)
    for lines in _stream_deliveries(spark, data_dir, "trip_json_lines", _IN_ORDER):
        ingest_json_lines(lines, store.table(BRONZE), store.table(QUARANTINE))
    parsed_df = add_literal_columns(store.read(BRONZE), status=OK).select(
        "line_id", "status", *TRIP_SCHEMA.names
    )
    return parsed_df.unionByName(
        store.read(QUARANTINE).select("line_id", "status"), allowMissingColumns=True
    )


def stream_bronze_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one bronze stream with schema evolution as its landing files switch to the booking service's schema."""
    store = create_store(spark)
    with scratch_folder(spark, "landing") as landing_dir:
        for table in ("raw_trips", "booked_trips"):
            land_rows(load(spark, data_dir, table), landing_dir)
            ingest_with_schema_evolution(landing_dir, store.table(BRONZE))
    return store.read(BRONZE)


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of bronze files into silver, deduplicating by trip ID."""
    store = create_store(spark)
    for bronze_df in _stream_deliveries(spark, data_dir, "raw_trips", _OUT_OF_ORDER):
        run_available_now(
            spark, silver_sink(bronze_df, store.stream_table(SILVER), TRIP_KEY)
        )
    return store.read(SILVER)


def stream_dedup_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips by ID, using a 48-hour watermark to bound state."""
    store = create_store(spark)
    for trips in _stream_deliveries(spark, data_dir, "raw_trips", _IN_ORDER):
        append_stream(
            deduplicate_within_watermark(trips, TRIP_KEY, timedelta(hours=48)),
            store.stream_table("trips"),
        )
    return store.read("trips")


def stream_medallion_to_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four layers as chained streaming queries, and return the reporting table."""
    store = create_store(spark)
    for trips in _stream_deliveries(spark, data_dir, "raw_trips", _OUT_OF_ORDER):
        stream_layers(trips, store)
    return store.read(REPORTING)


def stream_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of corrections into an existing trips table."""
    store = create_store(spark)
    trips_table = store.table("trips")
    write_partitioned(
        trips_table,
        keep_latest(as_versions(load(spark, data_dir), corrected=False), TRIP_KEY),
    )
    for corrections in _stream_deliveries(
        spark, data_dir, "trip_corrections", _OUT_OF_ORDER
    ):
        apply_corrections(corrections, trips_table)
    return trips_table.read()


def stream_gold_under_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain gold from streams of trips and corrections, where a correction may arrive before its trip."""
    store = create_store(spark)
    trip_streams = _stream_deliveries(spark, data_dir, "raw_trips", _IN_ORDER)
    correction_streams = _stream_deliveries(
        spark, data_dir, "trip_corrections", _OUT_OF_ORDER
    )
    for stream_pair in zip(trip_streams, correction_streams, strict=True):
        stream_corrected_gold(*stream_pair, store)
    return store.read(GOLD)


def stream_hourly_zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by hour and zone, quarantining rows that arrive before pickup or over a day late."""
    store = create_store(spark)
    for trips in _stream_deliveries(spark, data_dir, "raw_trips", _IN_ORDER):
        stream_hourly_metrics(
            trips, store.table("hourly_metrics"), store.stream_table("untimely_trips")
        )
    return store.read("hourly_metrics")


def stream_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into silver, and return the daily failure rate of each expectation."""
    store = create_store(spark)
    for trips in _stream_deliveries(spark, data_dir, "raw_trips", _OUT_OF_ORDER):
        stream_to_silver(
            trips, store.stream_table(SILVER), store.table(EXPECTATION_COUNTS)
        )
    return daily_failure_rates(store.read(EXPECTATION_COUNTS))


def _stream_deliveries(
    spark: SparkSession, data_dir: str, table: str, order: Sequence[int]
) -> Iterator[DataFrame]:
    """Write a table's deliveries to a landing directory one at a time, yielding its file stream after each."""
    df = load(spark, data_dir, table)
    with scratch_folder(spark, "landing") as folder:
        for landing_dir in land_in_batches(df, [FEBRUARY, MARCH], order, folder):
            yield file_stream(spark, landing_dir, df.schema)
