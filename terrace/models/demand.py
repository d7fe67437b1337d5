"""Forecast daily trips per zone as citywide demand multiplied by each zone's share.

A single zone has too few trips to estimate weekly seasonality or trend, so both are fitted citywide.
A zone's share uses the longest lookback window consistent with its recent demand, which adapts to zones
that open or close. Days are offsets from the first forecast day, so historical days are negative.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    greatest,
    lit,
    nth_value,
    posexplode,
    sqrt,
    when,
)

from terrace.functions.utc import start_of_day, utc_date
from terrace.operators.dedup import deduplicate_records
from terrace.session import LineageCut

# Shortest lookback window for a zone's share. Windows double in length until they cover the full history.
_MIN_WINDOW_DAYS = 7


def forecast_demand(
    trips_df: DataFrame,
    zones_df: DataFrame,
    first_day: date,
    horizon_days: int,
    cut_lineage: LineageCut,
    half_life_days: float = 42,
) -> DataFrame:
    """Return one row per known ``zip`` and ``forecast_date``, with ``actual_trips`` and ``predicted_trips``.

    Predictions use all rows received before ``first_day``, with daily weights that decay exponentially
    with a half-life of ``half_life_days``. Actual counts use all rows.
    """
    counts_df = cut_lineage(
        _count_trips(trips_df, first_day, horizon_days).join(
            zones_df.select("zip"), "zip"
        )
    )
    train_df = counts_df.where("is_known AND day < 0")
    history_df = _cap_daily_spikes(train_df)
    daily_totals = dict(history_df.groupBy("day").sum("trips").collect())
    weights = {
        day: 0.5 ** ((max(daily_totals) - day) / half_life_days) for day in daily_totals
    }
    completeness = _estimate_completeness(train_df, half_life_days)
    city_forecast = _extrapolate(
        {day: total / completeness[day] for day, total in daily_totals.items()},
        weights,
        horizon_days,
    )

    shares_df = history_df.groupBy("zip").agg(
        _estimate_zone_share(daily_totals).alias("share")
    )
    actuals_df = (
        counts_df.where("day >= 0")
        .groupBy("zip", "day")
        .agg(F.sum("trips").alias("actual_trips"))
    )
    return (
        zones_df.select(
            "zip", posexplode(lit(city_forecast)).alias("day", "city_trips")
        )
        .join(shares_df, "zip", "left")
        .join(actuals_df, ["zip", "day"], "left")
        .fillna(0)
        .select(
            "zip",
            date_add(lit(first_day), "day").alias("forecast_date"),
            "actual_trips",
            (col("share") * col("city_trips")).alias("predicted_trips"),
        )
    )


def _count_trips(trips_df: DataFrame, first_day: date, horizon_days: int) -> DataFrame:
    """Count records by zone, ``day``, arrival ``lag`` in days, and whether they arrived before ``first_day``."""
    pickup_day = utc_date("pickup_datetime")
    lag = datediff(utc_date("received_at"), pickup_day)
    records_df = deduplicate_records(
        trips_df.where(
            col("pickup_datetime") < start_of_day(first_day + timedelta(horizon_days))
        ),
        col("pickup_zip").alias("zip"),
        datediff(pickup_day, lit(first_day)).alias("day"),
        greatest(lag, lit(0)).alias("lag"),
        (col("received_at") < start_of_day(first_day)).alias("is_known"),
    )
    return records_df.groupBy("zip", "day", "lag", "is_known").agg(
        count("*").alias("trips")
    )


def _cap_daily_spikes(counts_df: DataFrame) -> DataFrame:
    """Sum trips by zone and day, replacing spikes (e.g. from a stuck meter) with the zone's third-highest count."""
    busiest_first = Window.partitionBy("zip").orderBy(desc("trips"))
    full_window = busiest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trips = col("trips")
    cap = coalesce(
        nth_value("trips", 3).over(full_window), F.min("trips").over(full_window)
    )
    daily_df = counts_df.groupBy("zip", "day").agg(F.sum(trips).alias("trips"))
    return daily_df.withColumn("trips", when(trips > 2 * cap + 5, cap).otherwise(trips))


def _estimate_completeness(
    train_df: DataFrame, half_life_days: float
) -> dict[int, float]:
    """Estimate the fraction of each day's trips received so far, as the weighted median of earlier days at that age."""
    days, lags, trips = (
        np.array(train_df.groupBy("day", "lag").sum("trips").collect(), np.int64)
        .reshape(-1, 3)
        .T
    )
    unique_days, day_indices = np.unique(days, return_inverse=True)
    totals = np.bincount(day_indices, trips)
    completeness = dict.fromkeys(unique_days.tolist(), 1.0)
    for index, day in enumerate(unique_days.tolist()):
        # Much older days, e.g. from bad clocks, have negligible weight and leave completeness at 1.
        weights = np.append(0.5 ** ((day - unique_days[:index]) / half_life_days), 1)
        received_fractions = np.append(
            (np.bincount(day_indices, trips * (lags < -day)) / totals)[:index], 1
        )
        completeness[day] = max(
            np.quantile(
                received_fractions, 0.5, weights=weights, method="inverted_cdf"
            ),
            0.25,
        )
    return completeness


def _extrapolate(
    history: Mapping[int, float], day_weights: Mapping[int, float], horizon_days: int
) -> np.ndarray:
    """Forecast a daily series as day-of-week factors times a linear trend, shrinking the slope by its uncertainty.

    Weeks with fewer active days than the busiest week, such as a partial first week, are excluded to avoid biasing both.
    """
    if not history:
        return np.zeros(horizon_days)
    by_week = defaultdict(lambda: np.zeros(7))
    week_weights = defaultdict(float)
    for day, trips in history.items():
        by_week[day // 7][day % 7] = trips
        week_weights[day // 7] += day_weights[day]
    active_days = np.count_nonzero(
        max(by_week.items(), key=lambda week: week[1].sum() * week_weights[week[0]])[1]
    )
    week_numbers = np.array(
        [
            number
            for number, week in by_week.items()
            if np.count_nonzero(week) >= active_days
        ]
    )
    weeks = np.array([by_week[n] for n in week_numbers])
    weights = np.array([week_weights[n] for n in week_numbers])
    weights /= weights.sum()

    levels = weeks.mean(axis=1)
    mean_week = weights @ week_numbers
    effective_n = 1 / (weights @ weights)
    level = weights @ levels
    offsets = week_numbers - mean_week
    slope = 0.0
    if effective_n > 2:
        week_variance = weights @ offsets**2
        raw_slope = weights @ (offsets * (levels - level)) / week_variance
        slope_variance = (
            weights
            @ (levels - level - raw_slope * offsets) ** 2
            / ((effective_n - 2) * week_variance)
        )
        slope = raw_slope**3 / (raw_slope**2 + slope_variance) if raw_slope**2 else 0.0
    days_ahead = np.arange(horizon_days)
    return (
        np.maximum(level + slope * (days_ahead // 7 - mean_week), 0)
        * (weights @ weeks)[days_ahead % 7]
        / level
    )


def _estimate_zone_share(daily_totals: Mapping[int, int]) -> Column:
    """Build an aggregate for a zone's share over the longest lookback window consistent with all shorter ones.

    A window is consistent if its share predicts the shorter windows' trip counts to within Poisson noise.
    """
    doublings = (-min(daily_totals, default=0) // _MIN_WINDOW_DAYS).bit_length()
    windows = [_MIN_WINDOW_DAYS << shift for shift in range(doublings + 1)]
    city_trips = {
        window: float(
            max(sum(trips for day, trips in daily_totals.items() if day >= -window), 1)
        )
        for window in windows
    }
    zone_trips = {
        window: F.sum(when(col("day") >= -window, col("trips")).otherwise(0))
        for window in windows
    }
    candidates = []
    for index, window in enumerate(windows):
        share = zone_trips[window] / city_trips[window]
        is_consistent = lit(True)
        for shorter_window in windows[:index]:
            expected = share * city_trips[shorter_window]
            is_consistent &= (
                F.abs(zone_trips[shorter_window] - expected) <= 3 * sqrt(expected) + 1
            )
        candidates.append(when(is_consistent, share))
    return coalesce(*reversed(candidates))
