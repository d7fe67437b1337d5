"""Jobs that publish the gold table and related reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.jobs.common import (
    MARCH,
    split_deliveries,
    load,
    create_schema,
    create_store,
    stored,
)
from terrace.operators.cleaning import clean, filter_valid_rows
from terrace.operators.metrics import finalize_totals, group_metrics
from terrace.operators.reports import district_rollup, top_zones_by_day
from terrace.plans.layers import GOLD, REPORTING
from terrace.plans.running_totals import GOLD_TOTALS, add_to_totals
from terrace.schemas import TRIPS_BY_ARRIVAL
from terrace.sources.replay import split_by_time
from terrace.tables.writers import export_table, write_gold, write_reporting


def reporting_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pre-March metrics, then overwrite them with the metrics from March onward."""
    store = create_store(spark)
    for period_df in split_by_time(filter_valid_rows(load(spark, data_dir)), [MARCH]):
        write_gold(group_metrics(period_df, TRIPS_BY_ARRIVAL), store.table(GOLD))
        write_reporting(store.read(GOLD), store.table(REPORTING))
    return store.read(REPORTING)


def reporting_merge_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metrics from March onward into gold and reporting, preserving zones with no new trips."""
    store = create_store(spark)
    gold = store.table(GOLD)
    reporting = store.table(REPORTING)
    periods = split_by_time(clean(load(spark, data_dir)), [MARCH])
    initial_df, updates_df = (
        group_metrics(period_df, TRIPS_BY_ARRIVAL) for period_df in periods
    )
    write_gold(initial_df, gold)
    write_reporting(gold.read(), reporting)
    updates_df = stored(updates_df, store, "new_period")
    write_gold(updates_df, gold, "merge", TRIPS_BY_ARRIVAL.group)
    write_reporting(updates_df, reporting, "merge")
    return reporting.read()


def reporting_snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a snapshot of the cumulative metrics to reporting after each delivery, keeping a publication history."""
    store = create_store(spark)
    for run_number, delivery_df in split_deliveries(
        filter_valid_rows(load(spark, data_dir))
    ).items():
        add_to_totals(
            store.table(GOLD_TOTALS),
            delivery_df,
            TRIPS_BY_ARRIVAL,
            {"delivery": run_number},
        )
        gold_df = finalize_totals(store.read(GOLD_TOTALS), TRIPS_BY_ARRIVAL)
        write_reporting(
            gold_df.selectExpr(f"{run_number} AS run_number", "*"),
            store.table(REPORTING),
            "append",
        )
    return store.read(REPORTING)


def gold_export_by_zone(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Export the zone metrics to a catalog table partitioned by zone, and read it back with plain Spark."""
    name = name or create_schema(spark).table("gold_export").name
    export_table(
        group_metrics(clean(load(spark, data_dir)), TRIPS_BY_ARRIVAL),
        name,
        ["pickup_zip"],
    )
    return spark.read.table(name).select(*TRIPS_BY_ARRIVAL.metrics)


def reporting_catalog_view(
    spark: SparkSession, data_dir: str, view: str = "zone_metrics"
) -> DataFrame:
    """Publish reporting as a catalog view with a stable name, and read the view after overwriting the table."""
    reporting = create_store(spark).table(REPORTING)
    trips = filter_valid_rows(load(spark, data_dir))
    write_reporting(
        group_metrics(split_by_time(trips, [MARCH])[0], TRIPS_BY_ARRIVAL), reporting
    )
    reporting.publish_as(view)
    write_reporting(group_metrics(trips, TRIPS_BY_ARRIVAL), reporting)
    return spark.read.table(view)


def top_zones_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones by revenue for each day."""
    return top_zones_by_day(load(spark, data_dir), top=10)


def reporting_district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trip counts and revenue rolled up by zone, district and city."""
    rollup_df = district_rollup(
        load(spark, data_dir), load(spark, data_dir, "zip_zones")
    )
    return stored(rollup_df, create_store(spark), "reporting_areas")
