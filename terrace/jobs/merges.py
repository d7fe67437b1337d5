"""Jobs that merge corrections and updated aggregates into existing tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from terrace.jobs.common import (
    split_deliveries,
    add_literal_columns,
    load,
    create_store,
    write_partitioned,
    run_time,
)
from terrace.operators.changes import find_ambiguous_keys
from terrace.operators.cleaning import clean, to_silver
from terrace.operators.dedup import keep_latest
from terrace.operators.history import VALID_TO, VERSION
from terrace.plans.corrections import upsert_with_audit, with_pickup_date
from terrace.plans.history import update_history
from terrace.plans.layers import BRONZE, SILVER
from terrace.plans.running_totals import add_to_metrics
from terrace.schemas import TRIP_KEY, TRIPS
from terrace.tables.merge import AmbiguousMergeError, upsert
from terrace.tables.writers import write_bronze, write_silver, write_table


def bronze_merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into bronze, inserting unmatched trips and leaving matched ones unchanged."""
    bronze = create_store(spark).table(BRONZE)
    trips, corrections = _load_trips_and_corrections(spark, data_dir)
    write_bronze(add_literal_columns(trips, load_number=1), bronze)
    write_bronze(
        add_literal_columns(corrections, load_number=2), bronze, "merge", TRIP_KEY
    )
    return bronze.read()


def silver_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each trip's latest valid correction into silver, one day after the initial load."""
    silver = create_store(spark).table(SILVER)
    trips, corrections = _load_trips_and_corrections(spark, data_dir)
    write_partitioned(silver, keep_latest(to_silver(trips, run_time(1)), TRIP_KEY))
    write_silver(
        keep_latest(to_silver(corrections, run_time(2)), TRIP_KEY),
        silver,
        "merge",
        TRIP_KEY,
    )
    return silver.read()


def merge_selected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections, updating only billing columns and inserting unmatched trips with a subset of columns."""
    target = create_store(spark).table("trips")
    trips, corrections = _load_trips_and_corrections(spark, data_dir)
    write_partitioned(target, trips)
    billing_columns = ("fare_amount", "tip_amount", "total_amount")
    insert_columns = (
        *billing_columns,
        "record_id",
        "trip_id",
        "pickup_zip",
        "received_at",
    )
    upsert(
        target,
        keep_latest(corrections, TRIP_KEY),
        TRIP_KEY,
        update=billing_columns,
        insert=insert_columns,
    )
    return target.read()


def merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert on a composite key of vendor ID and trip ID, since trip IDs are not unique across vendors."""
    target = create_store(spark).table("trips")
    merge_keys = ["vendor_id", "trip_id"]
    trips, corrections = _load_trips_and_corrections(spark, data_dir)
    write_partitioned(
        target, add_literal_columns(keep_latest(trips, merge_keys), load_number=1)
    )
    write_table(
        add_literal_columns(keep_latest(corrections, merge_keys), load_number=2),
        target,
        "merge",
        merge_keys,
    )
    return target.read()


def merge_null_safe_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per route using null-safe merges on ZIP codes, so each route has one row."""
    routes = create_store(spark).table("routes")
    fact = replace(
        TRIPS,
        group=("pickup_zip", "dropoff_zip"),
        time="delivery",
        latest="last_delivery",
    )
    for delivery_number, batch in split_deliveries(
        clean(load(spark, data_dir))
    ).items():
        add_to_metrics(
            routes,
            add_literal_columns(batch, delivery=delivery_number),
            fact,
            {"delivery": delivery_number},
        )
    return routes.read().select(*fact.group, fact.count, fact.total, fact.latest)


def merge_ambiguity_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to upsert corrections without deduplicating them, and return the ambiguous keys that fail the merge."""
    target = create_store(spark).table("trips")
    trips, corrections = _load_trips_and_corrections(spark, data_dir)
    write_table(trips, target)
    try:
        upsert(target, corrections, TRIP_KEY)
    except AmbiguousMergeError as exc:
        return exc.keys
    return find_ambiguous_keys(trips, corrections, TRIP_KEY)


def merge_partitioned_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery of corrections into a table partitioned by pickup date. Trips can change partition."""
    target = create_store(spark).table("trips")
    trips, corrections = _load_trips_and_corrections(spark, data_dir)

    def prepare_batch(df: DataFrame, delivery_number: int) -> DataFrame:
        latest_trips = keep_latest(df.where("trip_id IS NOT NULL"), TRIP_KEY)
        return add_literal_columns(
            with_pickup_date(latest_trips), last_delivery=delivery_number
        )

    write_partitioned(target, prepare_batch(trips, 0), "pickup_date")
    for delivery_number, batch in split_deliveries(corrections).items():
        upsert(
            target,
            prepare_batch(batch, delivery_number),
            TRIP_KEY,
            progress={"delivery": delivery_number},
        )
    return target.read()


def merge_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections, treating a fare of 0 as a delete and updating only when the source row is newer."""
    trips, corrections = (
        add_literal_columns(
            keep_latest(df.where("trip_id IS NOT NULL"), TRIP_KEY),
            load_number=load_number,
        )
        for load_number, df in enumerate(
            _load_trips_and_corrections(spark, data_dir), start=1
        )
    )
    target = write_partitioned(create_store(spark).table("trips"), trips)
    delete_condition = col("fare_amount") == 0
    upsert(
        target,
        corrections,
        TRIP_KEY,
        only_when="source.received_at > target.received_at",
        delete_when=delete_condition,
    )
    return target.read()


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history of trip versions and their validity periods. Delivery 2 is replayed."""
    history = create_store(spark).table("trip_history")
    trips, corrections = _load_trips_and_corrections(spark, data_dir)
    batches = split_deliveries(
        add_literal_columns(trips, corrected=False).union(
            add_literal_columns(corrections, corrected=True)
        )
    )
    order_columns = ("received_at", "corrected", "record_id")
    for delivery_number in (1, 2, 2, 3):
        update_history(
            history,
            batches[delivery_number],
            {"delivery": delivery_number},
            order=order_columns,
            is_stored=True,
        )
    return history.read().select(*trips.columns, VERSION, "corrected", VALID_TO)


def merge_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections, and return an audit log of inserted, updated and unchanged rows with any changed columns."""
    store = create_store(spark)
    trips, corrections = _load_trips_and_corrections(spark, data_dir)
    write_partitioned(store.table("trips"), keep_latest(trips, TRIP_KEY))
    upsert_with_audit(
        store.table("trips"),
        keep_latest(corrections, TRIP_KEY),
        TRIP_KEY,
        store.table("audit"),
    )
    return store.read("audit")


def generic_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute order totals from line items and upsert them into a copy of the orders table."""
    orders = create_store(spark).table("orders")
    write_table(load(spark, data_dir, "orders"), orders)
    lines_by_order = load(spark, data_dir, "lineitem").groupBy(
        col("l_orderkey").alias("o_orderkey")
    )
    write_table(
        lines_by_order.agg(F.sum("l_extendedprice").alias("o_totalprice")),
        orders,
        "merge",
        ["o_orderkey"],
    )
    return orders.read()


def _load_trips_and_corrections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir), load(spark, data_dir, "trip_corrections")
