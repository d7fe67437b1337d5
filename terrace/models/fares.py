"""Linear fare model: a base fare plus per-mile and per-minute rates for each tariff."""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    when,
)

from terrace.functions.utc import minutes_between
from terrace.operators.cleaning import is_positive_finite
from terrace.operators.joins import MAX_SKETCHES

# Rate codes: standard, airport flat, van, premium, negotiated and shared.
TARIFFS = (1, 2, 3, 4, 5, 6)

_OUTLIER_COLUMNS = ("fare_amount", "trip_distance", "minutes")

# Cauchy scale for each iteration: the residual that halves a row's weight, as a fraction of the median fare.
_ERROR_SCALES = (1.0, 0.25, 0.1)


@dataclass(frozen=True)
class FareModel:
    """Base fare, per-mile and per-minute coefficients by tariff, with ``general`` as the fallback.

    ``median_rate``, the median fare per mile, is the baseline that the model is evaluated against.
    """

    median_rate: float
    general: list[float]
    by_tariff: Mapping[int, list[float]] = field(default_factory=dict)

    def prediction(self) -> Column:
        """Predict a finite fare from ``rate_code_id``, ``trip_distance`` and ``minutes``."""
        tariff = col("rate_code_id")
        tariff_rates = (
            when(tariff == code, lit(coefficients))
            for code, coefficients in self.by_tariff.items()
        )
        rates = coalesce(*tariff_rates, lit(self.general))
        fare = rates[0] + rates[1] * col("trip_distance") + rates[2] * col("minutes")
        return least(greatest(fare, lit(0.0)), lit(sys.float_info.max))


def is_priceable() -> Column:
    """Check that a trip has a usable fare, distance and duration."""
    return is_positive_finite() & (col("dropoff_datetime") > col("pickup_datetime"))


def with_minutes(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumn(
        "minutes", minutes_between("pickup_datetime", "dropoff_datetime")
    )


def fit_fare_model(
    trips_df: DataFrame, tariffs: Sequence[int] = TARIFFS, min_trips: int = 8
) -> FareModel | None:
    """Fit a model on priceable trips with a ``minutes`` column, or return None if there are none.

    Extreme outliers are removed using quantile bounds. The remaining rows are fitted by iteratively
    reweighted least squares with Cauchy weights, which down-weights incorrect fares. The input is
    scanned several times, so it should be materialized.
    """
    median_rate = percentile_approx(
        col("fare_amount") / col("trip_distance"), 0.5, 2000
    )
    log_deciles = (
        percentile_approx(ln(name), [0.1, 0.5, 0.9], 500).alias(name)
        for name in _OUTLIER_COLUMNS
    )
    [stats] = (
        trips_df.coalesce(MAX_SKETCHES)
        .select(median_rate.alias("rate"), *log_deciles)
        .collect()
    )
    if stats.rate is None:
        return None
    for name in _OUTLIER_COLUMNS:
        p10, _, p90 = stats[name]
        margin = max(p90 - p10, 1.0)
        trips_df = trips_df.where(ln(name).between(p10 - margin, p90 + margin))

    features = [lit(1.0), col("trip_distance"), col("minutes")]
    weighted_features = [col("weight") * feature for feature in features]
    fare = col("fare_amount")
    sums = array(
        *(
            F.sum(left * right)
            for left in weighted_features
            for right in (*features, fare)
        )
    )
    tariff = when(col("rate_code_id").isin(*tariffs), col("rate_code_id"))

    model = FareModel(stats.rate, [0.0, stats.rate, 0.0])
    median_fare = math.exp(stats.fare_amount[1])
    for scale in _ERROR_SCALES:
        residual = (fare - model.prediction()) / median_fare / scale
        groups = (
            trips_df.withColumn("weight", 1 / (1 + residual * residual))
            .groupBy(tariff)
            .agg(F.count("*"), sums)
            .collect()
        )
        model = _refit_model(model, groups, min_trips)
    return model


def estimate_fares(trips_df: DataFrame, model: FareModel | None) -> DataFrame:
    """Add ``predicted_fare`` and ``baseline_fare``, which are null without a model."""
    if model is None:
        predicted = baseline = lit(None).cast("double")
    else:
        predicted = model.prediction()
        baseline = col("trip_distance") * model.median_rate
    return trips_df.withColumns(
        {"predicted_fare": predicted, "baseline_fare": baseline}
    )


def fare_errors(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the median absolute errors of the model and the baseline."""

    def median_absolute_error(prediction_col: str) -> Column:
        return percentile_approx(
            F.abs(col(prediction_col) - col("fare_amount")), 0.5, 2000
        )

    return predictions_df.coalesce(MAX_SKETCHES).select(
        F.count("*").alias("trips"),
        median_absolute_error("predicted_fare").alias("model_error"),
        median_absolute_error("baseline_fare").alias("baseline_error"),
    )


def _refit_model(
    model: FareModel,
    groups: Sequence[tuple[int | None, int, list[float]]],
    min_trips: int,
) -> FareModel:
    """Solve the normal equations per tariff and overall, given (tariff, trip count, 3 x 4 weighted sums) groups."""
    moments = {code: np.reshape(sums, (3, 4)) for code, _, sums in groups}
    pooled_moments = sum(moments.values())
    if not moments or not np.isfinite(pooled_moments).all():
        return model
    by_tariff = {
        code: _solve_normal_equations(moments[code])
        for code, count, _ in groups
        if code is not None and count >= min_trips
    }
    return replace(
        model, general=_solve_normal_equations(pooled_moments), by_tariff=by_tariff
    )


def _solve_normal_equations(moments: np.ndarray) -> list[float]:
    return np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-10)[0].tolist()
