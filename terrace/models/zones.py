"""Predict a pickup's zone from its coordinates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    pandas_udf,
    var_samp,
    when,
    zeroifnull,
)

from terrace.functions.places import PICKUP, grid_cell

_PRIOR_WEIGHT_CANDIDATES = (0.0, 0.5, 1.0)
_DISTANCE_BATCH_SIZE = 50_000

# Candidate models are evaluated on grid cells of about 20 metres, whose count does not grow with trip volume.
_CELL_DEGREES = 0.0002


@dataclass(frozen=True)
class ZoneModel:
    """Nearest-centroid classifier holding each zone's centroid and trip count, and the median within-zone ``variance``.

    A position is assigned to the zone that minimizes ``distance**2 - 2 * pull * variance * ln(trips)``.
    ``pull`` is the prior weight: 0 picks the nearest zone; 1 favours busy zones as a Gaussian Bayes classifier does.
    """

    zips: np.ndarray
    longitudes: np.ndarray
    latitudes: np.ndarray
    trips: np.ndarray
    variance: float
    pull: float = 0.0

    def prediction(self) -> Column:
        """Predict the zone from ``pickup_longitude`` and ``pickup_latitude``."""
        # The UDF closure captures only these locals, so executors do not need this package installed.
        zips = self.zips
        longitudes = self.longitudes
        latitudes = self.latitudes
        prior_term = 2 * self.pull * self.variance * np.log(self.trips)
        batch_size = max(_DISTANCE_BATCH_SIZE // len(zips), 1)

        def predict_zip(longitude: pd.Series, latitude: pd.Series) -> pd.Series:
            x = longitude.to_numpy()[:, None]
            y = latitude.to_numpy()[:, None]
            zone_indices = np.empty(len(x), dtype=np.intp)
            for start in range(0, len(x), batch_size):
                batch = slice(start, start + batch_size)
                dx = x[batch] - longitudes
                dy = y[batch] - latitudes
                zone_indices[batch] = (dx * dx + dy * dy - prior_term).argmin(axis=1)
            return pd.Series(zips[zone_indices])

        return pandas_udf(predict_zip, "string")(*PICKUP)


def fit_zone_model(
    pickups_df: DataFrame,
    zones_df: DataFrame,
    prior_weights: Sequence[float] = _PRIOR_WEIGHT_CANDIDATES,
) -> ZoneModel | None:
    """Fit a model on the pickups whose zip is in ``zones_df``, or return None if there are none.

    The model has a few parameters per zone, regardless of the number of pickups. The value in
    ``prior_weights`` with the highest training accuracy is selected. ``pickups_df`` is scanned twice,
    so it should be materialized.
    """
    summary_aggs = [
        *(avg(name).alias(name) for name in PICKUP),
        count("*").alias("trips"),
    ]
    variance_agg = sum(map(var_samp, PICKUP)) / 2
    zone_stats = _filter_known_zones(
        pickups_df.groupBy("pickup_zip").agg(*summary_aggs, variance_agg), zones_df
    ).collect()
    if not zone_stats:
        return None
    zips, longitudes, latitudes, trips, variances = zip(*sorted(zone_stats))
    variance = float(
        np.median([value for value in variances if value is not None] or [0.0])
    )
    base_model = ZoneModel(
        np.array(zips, dtype=object),
        *map(np.array, (longitudes, latitudes, trips)),
        variance,
    )

    candidates = [replace(base_model, pull=weight) for weight in prior_weights]
    cells_df = pickups_df.groupBy("pickup_zip", *grid_cell(PICKUP, _CELL_DEGREES)).agg(
        *summary_aggs
    )
    correct_trips = (
        when(model.prediction() == col("pickup_zip"), col("trips")).otherwise(0)
        for model in candidates
    )
    [correct_counts] = cells_df.agg(*map(F.sum, correct_trips)).collect()
    return candidates[int(np.argmax(list(correct_counts)))]


def predict_zones(pickups_df: DataFrame, model: ZoneModel | None) -> DataFrame:
    """Add ``predicted_zip``, which is null without a model."""
    return pickups_df.withColumn(
        "predicted_zip", model.prediction() if model else lit(None).cast("string")
    )


def zone_accuracy(predictions_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return one row with the prediction accuracy over the records whose zip is in ``zones_df``."""
    per_zip_df = predictions_df.groupBy("pickup_zip").agg(
        count("*").alias("records"),
        count_if(col("predicted_zip") == col("pickup_zip")).alias("hits"),
    )
    return _filter_known_zones(per_zip_df, zones_df).select(
        zeroifnull(F.sum("records")).alias("checked_records"),
        (F.sum("hits") / F.sum("records")).alias("accuracy"),
    )


def _filter_known_zones(per_zip_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    return per_zip_df.join(
        zones_df.select(col("zip").alias("pickup_zip")), "pickup_zip", "left_semi"
    )
