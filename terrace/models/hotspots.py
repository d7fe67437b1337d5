"""Cluster pickup coordinates into areas with k-means."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    max_by,
)

from terrace.functions.places import PICKUP, grid_cell
from terrace.session import LineageCut

Position = tuple[float, float]

_AREAS_SCHEMA = pa.schema(
    {
        "cluster_id": pa.int32(),
        "center_longitude": pa.float64(),
        "center_latitude": pa.float64(),
        "total_trips": pa.int64(),
    }
)
_MAX_ITERATIONS = 100


def cluster_pickups(
    pickups_df: DataFrame,
    cut_lineage: LineageCut,
    areas: int = 20,
    tolerance: float = 0.002,
) -> DataFrame:
    """Return one row per cluster with its center and the number of pickups assigned to it.

    MLlib's k-means runs on a fine grid weighted by pickup count, so the cost of its iterations is
    independent of the number of trips. Exact passes over the pickups, usually one or two, then refine
    the centers until no cluster is empty, no more can be added (up to ``areas``), and each center is
    within ``tolerance`` degrees of its cluster's mean.
    """
    positions_df = cut_lineage(pickups_df.select(*PICKUP).toDF("x", "y"))
    cell_aggs = [avg("x").alias("x"), avg("y").alias("y"), count("*").alias("trips")]
    cells_df = cut_lineage(
        positions_df.groupBy(*grid_cell(("x", "y"), tolerance))
        .agg(*cell_aggs)
        .select("x", "y", "trips")
    )
    centers = [(cell.x, cell.y) for cell in cells_df.take(areas + 1)]
    if len(centers) > areas > 1:
        features_df = cells_df.withColumn("features", array_to_vector(array("x", "y")))
        model = KMeans(
            k=areas,
            weightCol="trips",
            tol=tolerance / 2,
            maxIter=_MAX_ITERATIONS,
            seed=1,
        ).fit(features_df)
        centers = [tuple(center.tolist()) for center in model.clusterCenters()]
    clusters = (
        _refine_centers(positions_df, centers[:areas], areas, tolerance)
        if centers
        else []
    )
    rows = [
        dict(zip(_AREAS_SCHEMA.names, (index, *center, trips)))
        for index, (center, trips) in enumerate(sorted(clusters))
    ]
    return pickups_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _AREAS_SCHEMA)
    )


def _refine_centers(
    positions_df: DataFrame, centers: list[Position], areas: int, tolerance: float
) -> list[tuple[Position, int]]:
    """Run Lloyd's algorithm, reseeding missing or empty clusters at the pickups farthest from any center."""
    for _ in range(_MAX_ITERATIONS):
        clusters = _compute_cluster_stats(positions_df, centers)
        if not any(cluster.can_split for cluster in clusters):
            return [
                (tuple(cluster.farthest[1:]), cluster.trips) for cluster in clusters
            ]
        seeds = sorted(
            (cluster.farthest for cluster in clusters if cluster.can_split),
            reverse=True,
        )[: areas - len(clusters)]
        if not seeds and all(
            math.dist(centers[cluster.center], cluster.mean) <= tolerance
            for cluster in clusters
        ):
            return [(centers[cluster.center], cluster.trips) for cluster in clusters]
        centers = [tuple(cluster.mean) for cluster in clusters] + [
            (x, y) for _, x, y in seeds
        ]
    raise RuntimeError(
        f"the areas did not settle within {tolerance} degrees; allow a greater tolerance"
    )


def _compute_cluster_stats(
    positions_df: DataFrame, centers: Sequence[Position]
) -> list[Row]:
    """Assign pickups to their nearest center and return each non-empty cluster's size, mean and farthest point."""
    x, y = col("x"), col("y")

    def squared_distance(center: Position) -> Column:
        dx, dy = x - center[0], y - center[1]
        return dx * dx + dy * dy

    return (
        positions_df.withColumn("distances", array(*map(squared_distance, centers)))
        .withColumn("distance", array_min("distances"))
        .groupBy((array_position("distances", col("distance")) - 1).alias("center"))
        .agg(
            count("*").alias("trips"),
            array(avg(x), avg(y)).alias("mean"),
            array(
                F.max("distance"), max_by(x, "distance"), max_by(y, "distance")
            ).alias("farthest"),
            (
                (F.max("distance") > 0)
                & ((F.min(x) < F.max(x)) | (F.min(y) < F.max(y)))
            ).alias("can_split"),
        )
        .collect()
    )
