"""Entity resolution for rides: link records even when successive resends changed the ID or the timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, struct

from terrace.operators.components import connected_components
from terrace.operators.dedup import deduplicate_records
from terrace.operators.joins import lookup, profile_keys
from terrace.schemas import ARRIVAL_ORDER, RIDE_KEY
from terrace.session import LineageCut


def ride_clusters(trips_df: DataFrame, cut_lineage: LineageCut) -> DataFrame:
    """Return each record's ``cluster_id`` (the cluster's minimum ``record_id``), ``cluster_size`` and ``is_latest``.

    Records are linked by a non-empty ``trip_id`` or by a ride key with no nulls. Records sharing a key
    collapse into one node, identified by their minimum ``record_id``. This avoids generating pairs, even
    for a hot key such as a stuck meter. Only records that belong to two different groups produce an edge.
    """
    records_df = cut_lineage(
        deduplicate_records(
            trips_df,
            "received_at",
            nullif("trip_id", lit("")).alias("trip_id"),
            *RIDE_KEY,
        )
    )
    grouped_df = records_df
    for keys, group_col in ((RIDE_KEY, "ride_group"), (["trip_id"], "id_group")):
        grouped_df = lookup(
            grouped_df,
            _find_shared_keys(records_df, keys, group_col),
            keys,
            profile=profile_keys(records_df, keys),
        )
    grouped_df = cut_lineage(
        grouped_df.select(*ARRIVAL_ORDER, "id_group", "ride_group")
    )
    components_df = connected_components(
        grouped_df.select("id_group", "ride_group"), cut_lineage
    )

    members_df = grouped_df.withColumn("node", coalesce("id_group", "ride_group"))
    linked_df = members_df.where("node IS NOT NULL")
    singletons_df = members_df.where("node IS NULL")
    return (
        lookup(
            linked_df,
            _assign_clusters(linked_df, components_df, cut_lineage),
            ["node"],
            "inner",
        )
        .select(
            "record_id",
            "cluster_id",
            "cluster_size",
            (col("record_id") == col("latest")).alias("is_latest"),
        )
        .union(
            singletons_df.selectExpr(
                "record_id",
                "record_id AS cluster_id",
                "1L AS cluster_size",
                "true AS is_latest",
            )
        )
    )


def _find_shared_keys(
    records_df: DataFrame, keys: Sequence[str], group_col: str
) -> DataFrame:
    """Return the non-null keys shared by multiple records, each with its minimum ``record_id`` as ``group_col``."""
    return (
        records_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min("record_id").alias(group_col), count("*").alias("size"))
        .where("size > 1")
        .drop("size")
    )


def _assign_clusters(
    linked_df: DataFrame, components_df: DataFrame, cut_lineage: LineageCut
) -> DataFrame:
    """Return each ``node`` with its cluster's ``cluster_id``, ``cluster_size`` and ``latest`` record ID."""
    nodes_df = cut_lineage(
        linked_df.groupBy("node")
        .agg(
            F.min("record_id").alias("least"),
            count("*").alias("size"),
            F.max(struct(*ARRIVAL_ORDER)).alias("last"),
        )
        .join(components_df, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters_df = nodes_df.groupBy("component").agg(
        F.min("least").alias("cluster_id"),
        F.sum("size").alias("cluster_size"),
        F.max("last")["record_id"].alias("latest"),
    )
    return lookup(
        nodes_df.select("node", "component"), clusters_df, ["component"], "inner"
    )
