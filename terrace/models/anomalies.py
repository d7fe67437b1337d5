"""Compute anomaly scores for trips that pass the data quality expectations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from terrace.functions.numbers import is_finite
from terrace.functions.places import DROPOFF, PICKUP, is_valid_position, miles_between
from terrace.models.fares import (
    estimate_fares,
    fit_fare_model,
    is_priceable,
    with_minutes,
)
from terrace.operators.dedup import deduplicate_records
from terrace.operators.expectations import TRIP_EXPECTATIONS, meets_all
from terrace.operators.joins import MAX_SKETCHES
from terrace.session import LineageCut

MAX_SCORE = 100.0

# The 5th and 95th percentiles of a normal distribution lie this many standard deviations from the mean.
_P95_Z_SCORE = 1.645


@dataclass(frozen=True)
class Signal:
    """A numeric SQL expression with similar values across normal trips. ``least_spread`` is the floor on its scale."""

    name: str
    value: str
    least_spread: float


SIGNALS = (
    Signal(
        "fare",
        "IF(fare_amount >= double('Infinity'), fare_amount, ln(fare_amount) - ln(predicted_fare))",
        0.1,
    ),
    Signal("distance", "ln(trip_distance)", 0.1),
    Signal("duration", "IF(minutes <= 0, double('-Infinity'), ln(minutes))", 0.1),
    Signal("speed", "ln(trip_distance) - ln(minutes)", 0.1),
    Signal("detour", "ln(trip_distance + 0.25) - ln(straight_miles + 0.25)", 0.15),
    Signal("tip", "tip_amount / fare_amount", 0.1),
    Signal("total", "unexplained_amount / fare_amount", 0.01),
    Signal("passengers", "double(passenger_count)", 1.0),
)


def score_anomalies(
    trips_df: DataFrame, cut_lineage: LineageCut, threshold: float = 6.0
) -> DataFrame:
    """Return one row per valid record with its ``anomaly_score``, ``strongest_signal`` and ``is_anomaly``.

    Each signal's median and its lower and upper scales are estimated from quantiles, which are
    robust to outliers. The score is the largest absolute robust z-score across the signals.
    Impossible values get ``MAX_SCORE``, and nulls are ignored.
    """
    features_df = cut_lineage(_extract_features(trips_df))
    signals_df = (
        estimate_fares(features_df, fit_fare_model(features_df.where("is_priceable")))
        .withColumn("predicted_fare", when(col("is_priceable"), col("predicted_fare")))
        .withColumns({signal.name: expr(signal.value) for signal in SIGNALS})
    )
    [quantiles] = (
        signals_df.coalesce(MAX_SKETCHES)
        .select(*map(_signal_quantiles, SIGNALS))
        .collect()
    )
    top_score = array_max("scores")
    signal_names = lit([signal.name for signal in SIGNALS])
    return signals_df.withColumn(
        "scores", array(*map(_score, SIGNALS, quantiles))
    ).select(
        "record_id",
        "trip_id",
        top_score.alias("anomaly_score"),
        element_at(signal_names, array_position("scores", top_score).cast("int")).alias(
            "strongest_signal"
        ),
        (top_score > threshold).alias("is_anomaly"),
    )


def _extract_features(trips_df: DataFrame) -> DataFrame:
    """Deduplicate the valid records and select the columns that the signals depend on."""
    return deduplicate_records(
        with_minutes(trips_df.where(meets_all(TRIP_EXPECTATIONS))),
        *(
            "trip_id",
            "rate_code_id",
            "fare_amount",
            "trip_distance",
            "minutes",
            "tip_amount",
            "passenger_count",
        ),
        is_priceable().alias("is_priceable"),
        when(
            is_valid_position(PICKUP) & is_valid_position(DROPOFF),
            miles_between(PICKUP, DROPOFF),
        ).alias("straight_miles"),
        expr(
            "total_amount - (fare_amount + surcharge + tip_amount + tolls_amount)"
        ).alias("unexplained_amount"),
    )


def _signal_quantiles(signal: Signal) -> Column:
    return percentile_approx(
        when(is_finite(signal.name), col(signal.name)), [0.05, 0.5, 0.95], 1000
    )


def _score(signal: Signal, quantiles: list[float] | None) -> Column:
    p05, median, p95 = quantiles or (0.0, 0.0, 0.0)
    lower_scale, upper_scale = (
        max(gap / _P95_Z_SCORE, signal.least_spread)
        for gap in (median - p05, p95 - median)
    )
    deviation = col(signal.name) - median
    return least(
        greatest(deviation / upper_scale, deviation / -lower_scale, lit(0.0)),
        lit(MAX_SCORE),
    )
