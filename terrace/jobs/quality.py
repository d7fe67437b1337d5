"""Jobs that measure data quality and handle rows that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from terrace.functions.utc import utc_date
from terrace.jobs.common import split_deliveries, load, create_store, run_time
from terrace.operators.cleaning import clean, to_silver
from terrace.operators.expectations import TRIP_EXPECTATIONS, enforce_expectations
from terrace.operators.joins import join_on
from terrace.operators.metrics import group_metrics
from terrace.operators.profiling import (
    arrival_delays,
    audit_duplicate_keys,
    profile_columns,
)
from terrace.plans.incremental_run import update_silver
from terrace.plans.layers import BRONZE, GOLD, SILVER
from terrace.plans.quality import (
    QUARANTINE,
    VERDICTS,
    apply_delivery_quality_gate,
    reconcile_layers,
    replay_quarantine,
    quarantine_invalid_rows,
)
from terrace.plans.run_log import expectation_history, build_expectation_metadata
from terrace.schemas import ARRIVAL_ORDER, TRIP_KEY
from terrace.sources.named import read_stamped
from terrace.tables.writers import write_bronze, write_gold, write_silver


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, and return the pre- and post-cleaning expectation metrics from its commit metadata."""
    silver = create_store(spark).table(SILVER)
    bronze_df = load(spark, data_dir)
    cleaned_df = clean(bronze_df)
    commit_metadata = build_expectation_metadata(
        {BRONZE: bronze_df, "cleaned": cleaned_df}, TRIP_EXPECTATIONS
    )
    silver.overwrite(
        enforce_expectations(cleaned_df, TRIP_EXPECTATIONS), notes=commit_metadata
    )
    return expectation_history(silver).drop("version", "committed_at", "run_time")


def expectation_history_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery through to silver in a separate run, and return the expectation metrics per run."""
    store = create_store(spark)
    for run_number, batch in split_deliveries(load(spark, data_dir)).items():
        write_bronze(
            read_stamped(spark, batch, run_time(run_number)), store.table(BRONZE)
        )
        update_silver(store, run_time(run_number))
    return expectation_history(store.table(SILVER)).drop(
        "version", "committed_at", "stage"
    )


def expectation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source into silver and quarantine, and return the quarantined rows with their failed rules."""
    store = create_store(spark)
    quarantine_invalid_rows(load(spark, data_dir), store)
    return store.read(QUARANTINE)


def expectation_gate_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject a vendor's daily delivery if over 20% of its rows fail validation, and report on every delivery."""
    store = create_store(spark)
    delivery_keys = ["received_date", "vendor_id"]
    trips = load(spark, data_dir).withColumn("received_date", utc_date("received_at"))
    apply_delivery_quality_gate(trips, store, delivery_keys, allowed_failure_share=0.2)
    silver_counts = (
        store.read(SILVER).groupBy(*delivery_keys).agg(count("*").alias("silver_rows"))
    )
    return join_on(
        store.read(VERDICTS), silver_counts, delivery_keys, "left", null_safe=True
    ).fillna({"silver_rows": 0})


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release quarantined trips that are valid after corrections, and return each record's outcome.

    The second replay is a no-op because no releasable rows remain.
    """
    store = create_store(spark)
    corrections = load(spark, data_dir, "trip_corrections")
    quarantine_invalid_rows(
        load(spark, data_dir),
        store,
        once_per=["record_id"],
        partition_by=["pickup_datetime"],
    )
    outcomes = replay_quarantine(store, corrections)
    replay_quarantine(store, corrections)
    return outcomes


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deduplicated layers, and reconcile row counts per zone across bronze, silver and gold."""
    store = create_store(spark)
    write_bronze(
        read_stamped(spark, load(spark, data_dir), run_time(1)), store.table(BRONZE)
    )
    valid_trips = to_silver(store.read(BRONZE), run_time(1))
    write_silver(
        valid_trips, store.table(SILVER), keys=TRIP_KEY, latest_by=ARRIVAL_ORDER
    )
    write_gold(group_metrics(store.read(SILVER)), store.table(GOLD))
    return reconcile_layers(store, TRIP_KEY)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, invalid and distinct values in each source column."""
    return profile_columns(load(spark, data_dir))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate trip IDs, distinguishing identical duplicates from conflicting versions."""
    return audit_duplicate_keys(load(spark, data_dir), TRIP_KEY)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per vendor, to help tune lookback windows and lateness thresholds."""
    return arrival_delays(load(spark, data_dir))
