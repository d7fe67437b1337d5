"""Approximate aggregation, clustering and machine learning jobs on trip data."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from terrace.functions.places import PICKUP, is_valid_position
from terrace.functions.utc import instant
from terrace.jobs.common import MARCH, load, create_store, stored
from terrace.models.anomalies import score_anomalies
from terrace.models.demand import forecast_demand
from terrace.models.fares import (
    estimate_fares,
    fare_errors,
    fit_fare_model,
    is_priceable,
    with_minutes,
)
from terrace.models.flows import rank_zones_by_flow
from terrace.models.hotspots import cluster_pickups
from terrace.models.zones import fit_zone_model, predict_zones, zone_accuracy
from terrace.operators.cleaning import is_positive_finite
from terrace.operators.clusters import ride_clusters
from terrace.operators.dedup import deduplicate_records
from terrace.operators.outliers import sigma_clipped_means
from terrace.operators.sketches import (
    daily_trip_sketches,
    estimate_distinct_trips,
    fare_quantiles,
    frequent_values,
)
from terrace.tables.folders import lineage_cutter

_log = logging.getLogger(__name__)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per zone and day, and estimate distinct trip counts from the sketches alone."""
    sketches = stored(
        daily_trip_sketches(load(spark, data_dir)),
        create_store(spark),
        "daily_sketches",
    )
    return estimate_distinct_trips(sketches)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's median and tail quantiles of fare per mile, which are robust to near-zero distances."""
    return fare_quantiles(load(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trip ids and zip codes that appear in more than 0.1% of rows."""
    return frequent_values(
        load(spark, data_dir), ["trip_id", "pickup_zip", "dropoff_zip"], share=0.001
    )


def duplicate_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records of each ride, linking re-sent duplicates transitively."""
    with lineage_cutter(spark, "clusters") as checkpoint:
        return stored(
            ride_clusters(load(spark, data_dir), checkpoint),
            create_store(spark),
            "ride_clusters",
        )


def zone_fare_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's mean fare per mile after up to ten passes of three-sigma outlier clipping."""
    valid_trips = (
        load(spark, data_dir)
        .where(is_positive_finite())
        .where("pickup_zip IS NOT NULL")
    )
    rates = deduplicate_records(
        valid_trips,
        "pickup_zip",
        (col("fare_amount") / col("trip_distance")).alias("rate"),
    )
    with lineage_cutter(spark, "clipping") as checkpoint:
        zone_means = sigma_clipped_means(
            rates, ["pickup_zip"], "rate", checkpoint, deviations=3.0, max_passes=10
        )
        result = zone_means.toDF(
            "pickup_zip", "kept_trips", "removed_trips", "rounds", "avg_fare_per_mile"
        )
        return stored(result, create_store(spark), "robust_rates")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's steady-state share of cabs from the observed trip flows."""
    with lineage_cutter(spark, "flows") as checkpoint:
        shares = rank_zones_by_flow(
            load(spark, data_dir), load(spark, data_dir, "zip_zones"), checkpoint
        )
        return stored(shares, create_store(spark), "zone_flows")


def missing_zip_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a zone model on pickups before March, and predict zones for later pickups and those with a null zip."""
    store = create_store(spark)
    zones = load(spark, data_dir, "zip_zones")
    geolocated_trips = load(spark, data_dir).where(is_valid_position(PICKUP))
    with lineage_cutter(spark, "zones") as checkpoint:
        pickups = checkpoint(
            deduplicate_records(
                geolocated_trips, "pickup_zip", *PICKUP, _is_training_record()
            )
        )
        model = fit_zone_model(pickups.where("is_training"), zones)
        predictions = predict_zones(
            pickups.where("NOT is_training OR pickup_zip IS NULL"), model
        )
        predictions = stored(
            predictions.select("record_id", "pickup_zip", "predicted_zip"),
            store,
            "predicted_zones",
        )
    accuracy = stored(zone_accuracy(predictions, zones), store, "zone_accuracy")
    _log.info("held-out pickups: %s", accuracy.first())
    return predictions


def fare_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fare model on trips before March, and predict the fare of each later trip."""
    store = create_store(spark)
    priceable_trips = with_minutes(load(spark, data_dir).where(is_priceable()))
    columns = (
        "fare_amount",
        "trip_distance",
        "rate_code_id",
        "minutes",
        _is_training_record(),
    )
    with lineage_cutter(spark, "fares") as checkpoint:
        trips = checkpoint(deduplicate_records(priceable_trips, *columns))
        predictions = estimate_fares(
            trips.where("NOT is_training"), fit_fare_model(trips.where("is_training"))
        )
        errors = stored(fare_errors(predictions), store, "fare_errors")
        _log.info("held-out fares: %s", errors.first())
        return stored(
            predictions.select("record_id", "fare_amount", "predicted_fare"),
            store,
            "estimated_fares",
        )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's daily trips for the last two weeks of March, alongside the actual counts."""
    trips = load(spark, data_dir)
    zones = load(spark, data_dir, "zip_zones")
    with lineage_cutter(spark, "demand") as checkpoint:
        return stored(
            forecast_demand(trips, zones, date(2025, 3, 18), 14, checkpoint),
            create_store(spark),
            "demand_forecast",
        )


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup coordinates into twenty hotspots and count the trips in each."""
    pickups = deduplicate_records(
        load(spark, data_dir).where(is_valid_position(PICKUP)), *PICKUP
    )
    with lineage_cutter(spark, "hotspots") as checkpoint:
        return cluster_pickups(pickups, checkpoint, areas=20)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every valid record and report its strongest signal."""
    with lineage_cutter(spark, "anomalies") as checkpoint:
        return stored(
            score_anomalies(load(spark, data_dir), checkpoint),
            create_store(spark),
            "anomaly_scores",
        )


def _is_training_record() -> Column:
    """Flag records received before March as training data. The rest are held out for evaluation."""
    return (col("received_at") < instant(MARCH)).alias("is_training")
