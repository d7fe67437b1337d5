"""Rank zones by running PageRank on the graph of observed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from terrace.operators.cleaning import is_clean
from terrace.operators.dedup import deduplicate_records
from terrace.session import LineageCut

# Number of iterations per query plan, after which the result is materialized and checked for convergence.
_STEPS_PER_ROUND = 6


def rank_zones_by_flow(
    trips_df: DataFrame,
    zones_df: DataFrame,
    cut_lineage: LineageCut,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each known zone's ``departures``, ``arrivals`` and ``flow_share`` (its PageRank).

    With probability ``damping`` a cab follows one of its zone's departing trips. Otherwise, or if there
    are none, it teleports to a random zone. Spark aggregates the trips to one count per pair of known
    zones, then propagates ranks along those edges until the L1 error is within ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(
            "the probability of following a trip must lie strictly between 0 and 1"
        )
    zips_df = zones_df.select("zip")
    routes_df = cut_lineage(
        deduplicate_records(trips_df.where(is_clean()), "pickup_zip", "dropoff_zip")
        .groupBy(
            col("pickup_zip").alias("origin"), col("dropoff_zip").alias("destination")
        )
        .agg(count("*").alias("trips"))
        .join(zips_df.toDF("origin"), "origin")
        .join(zips_df.toDF("destination"), "destination")
    )
    departures_df = routes_df.groupBy("origin").sum("trips").toDF("zip", "departures")
    arrivals_df = routes_df.groupBy("destination").sum("trips").toDF("zip", "arrivals")
    traffic_df = cut_lineage(
        zips_df.join(departures_df, "zip", "left")
        .join(arrivals_df, "zip", "left")
        .fillna(0)
    )

    # Each iteration multiplies the error by at most about ``damping``, so a small change implies a small error.
    ranks_df = _compute_stationary_distribution(
        cut_lineage(_build_transitions(routes_df, traffic_df, damping)),
        tolerance * (1 - damping),
        cut_lineage,
    ).dropna()
    [(total,)] = ranks_df.agg(F.sum("share")).collect()
    return traffic_df.join(ranks_df, "zip").select(
        *traffic_df.columns, (col("share") / total).alias("flow_share")
    )


def _build_transitions(
    routes_df: DataFrame, traffic_df: DataFrame, damping: float
) -> DataFrame:
    """Return the transition probability (``chance``) from each ``origin`` to each ``destination``.

    Teleports go through a virtual null node, so they need two rows per zone instead of one per pair of zones.
    """
    teleport_node = lit(None).cast("string")
    departures = col("departures")
    routes_df = routes_df.join(traffic_df.withColumnRenamed("zip", "origin"), "origin")
    trip_edges_df = routes_df.select(
        "origin", "destination", (damping * col("trips") / departures).alias("chance")
    )
    teleport_edges_df = traffic_df.select(
        "zip", teleport_node, when(departures > 0, 1 - damping).otherwise(1.0)
    )
    return trip_edges_df.union(teleport_edges_df).union(
        traffic_df.select(teleport_node, "zip", lit(1 / max(traffic_df.count(), 1)))
    )


def _compute_stationary_distribution(
    transitions_df: DataFrame, tolerance: float, cut_lineage: LineageCut
) -> DataFrame:
    """Run power iteration. A node has at most one transition per zone, so neither the join nor the sum has a hot key."""
    ranks_df = transitions_df.where("origin IS NULL").select(
        col("destination").alias("zip"), col("chance").alias("share")
    )
    while True:
        previous_df = ranks_df
        for step in range(_STEPS_PER_ROUND):
            ranks_df = _power_iteration_step(
                ranks_df, transitions_df, staying=0.0 if step else 0.5
            )
        ranks_df = cut_lineage(ranks_df)
        signed_ranks_df = ranks_df.union(previous_df.withColumn("share", -col("share")))
        changes_df = signed_ranks_df.groupBy("zip").agg(
            F.abs(F.sum("share")).alias("change")
        )
        if (changes_df.agg(F.sum("change")).first()[0] or 0) <= tolerance:
            return ranks_df


def _power_iteration_step(
    ranks_df: DataFrame, transitions_df: DataFrame, staying: float
) -> DataFrame:
    """Propagate ranks one step with self-loop probability ``staying``. Occasional self-loops prevent oscillation."""
    flows_df = transitions_df.join(
        ranks_df, col("origin").eqNullSafe(col("zip"))
    ).withColumn("flow", expr("share * chance"))
    stack_expr = f"stack(2, destination, flow * {1 - staying}D, origin, flow * {staying}D) AS (zip, share)"
    return (
        flows_df.selectExpr(stack_expr)
        .groupBy("zip")
        .agg(F.sum("share").alias("share"))
    )
