"""Jobs for incremental loads, deduplication and incremental aggregation."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from terrace.jobs.common import (
    split_deliveries,
    cumulative_deliveries,
    add_literal_columns,
    load,
    create_store,
    write_partitioned,
)
from terrace.operators.cleaning import filter_valid_rows
from terrace.operators.dedup import keep_latest
from terrace.operators.metrics import group_metrics
from terrace.operators.profiling import latest_timestamps
from terrace.plans.corrections import (
    correct_silver,
    refresh_stale_zones,
    with_pickup_date,
)
from terrace.plans.layers import GOLD, SILVER
from terrace.plans.loads import load_with_lookback, newer_than_target
from terrace.plans.running_totals import (
    GOLD_TOTALS,
    add_to_metrics,
    add_to_totals,
    publish_gold,
)
from terrace.schemas import (
    ARRIVAL_ORDER,
    RIDE_KEY,
    TRIP_KEY,
    TRIPS,
    TRIPS_BY_ARRIVAL,
    TRIPS_WITHOUT_TIME,
)
from terrace.tables.writers import (
    append_deduplicated,
    write_gold,
    write_silver,
    write_table,
)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark of each timestamp column in the trips and corrections tables."""
    timestamp_columns = ("received_at", "pickup_datetime", "dropoff_datetime")
    trips, corrections = (
        add_literal_columns(
            latest_timestamps(load(spark, data_dir, table_name), timestamp_columns),
            table_name=table_name,
        )
        for table_name in ("raw_trips", "trip_corrections")
    )
    return trips.union(corrections).select(
        "table_name", "column_name", "latest_timestamp"
    )


def incremental_load_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each delivery, append rows whose pickup time is past the target's high-water mark."""
    target = create_store(spark).table("trips")
    for load_number, source in cumulative_deliveries(load(spark, data_dir)).items():
        write_table(
            add_literal_columns(
                newer_than_target(source, target, "pickup_datetime"),
                load_number=load_number,
            ),
            target,
        )
    return target.read()


def incremental_load_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each delivery, append missing records using a 72-hour lookback from the latest trusted pickup time."""
    target = create_store(spark).table("trips")
    for load_number, source in cumulative_deliveries(load(spark, data_dir)).items():
        load_with_lookback(
            add_literal_columns(source, load_number=load_number),
            target,
            "pickup_datetime",
            ["record_id"],
            timedelta(hours=72),
            trusted="pickup_datetime <= received_at",
        )
    return target.read()


def append_dedup_within_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivery's latest row per trip, without deduplicating against the target."""
    target = create_store(spark).table("trips")
    for load_number, batch in split_deliveries(load(spark, data_dir)).items():
        append_deduplicated(
            add_literal_columns(batch, load_number=load_number),
            target,
            TRIP_KEY,
            ARRIVAL_ORDER,
        )
    return target.read()


def append_dedup_against_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only trips missing from the target, so reloading delivery 2 is idempotent."""
    target = create_store(spark).table("trips")
    batches = split_deliveries(load(spark, data_dir))
    for delivery_number in (1, 2, 2, 3):
        batch = add_literal_columns(
            batches[delivery_number], delivery_number=delivery_number
        )
        append_deduplicated(batch, target, TRIP_KEY, ARRIVAL_ORDER, against_target=True)
    return target.read()


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each trip."""
    return keep_latest(load(spark, data_dir), TRIP_KEY)


def silver_overwrite_dedup_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, then deduplicate it by overwriting it with the latest row per composite ride key."""
    silver = create_store(spark).table(SILVER)
    write_silver(filter_valid_rows(load(spark, data_dir)), silver)
    write_silver(silver.read(), silver, "overwrite", RIDE_KEY, ARRIVAL_ORDER)
    return silver.read()


def gold_incremental_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each delivery to the running totals and publish gold. Delivery 2 is replayed but counted only once."""
    store = create_store(spark)
    batches = split_deliveries(filter_valid_rows(load(spark, data_dir)))
    for delivery_number in (1, 2, 2, 3):
        add_to_totals(
            store.table(GOLD_TOTALS),
            batches[delivery_number],
            TRIPS_BY_ARRIVAL,
            {"delivery": delivery_number},
        )
        publish_gold(store.table(GOLD_TOTALS), store.table(GOLD), TRIPS_BY_ARRIVAL)
    return store.read(GOLD)


def gold_affected_zone_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to silver, and recompute gold only for zones that had rows removed or added."""
    store = create_store(spark)
    trips, corrections = (
        keep_latest(
            load(spark, data_dir, table_name).where("trip_id IS NOT NULL"), TRIP_KEY
        )
        for table_name in ("raw_trips", "trip_corrections")
    )
    write_partitioned(store.table(SILVER), filter_valid_rows(trips), "pickup_zip")
    write_gold(
        add_literal_columns(
            group_metrics(store.read(SILVER), TRIPS_WITHOUT_TIME), refreshed=False
        ),
        store.table(GOLD),
    )
    correct_silver(store, corrections, TRIPS_WITHOUT_TIME, TRIP_KEY)
    refresh_stale_zones(store, TRIPS_WITHOUT_TIME, flag="refreshed")
    return store.read(GOLD)


def gold_daily_zone_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain metrics per pickup date and zone, updating earlier dates for late-arriving trips."""
    daily_metrics = create_store(spark).table("daily_zone_metrics")
    fact = replace(
        TRIPS,
        group=("pickup_date", "pickup_zip"),
        time="delivery",
        latest="last_delivery",
    )
    valid_trips = with_pickup_date(
        filter_valid_rows(load(spark, data_dir).where("pickup_datetime IS NOT NULL"))
    )
    for delivery_number, batch in split_deliveries(valid_trips).items():
        add_to_metrics(
            daily_metrics,
            add_literal_columns(batch, delivery=delivery_number),
            fact,
            {"delivery": delivery_number},
            ["pickup_date"],
        )
    return daily_metrics.read().select(*fact.metrics)
