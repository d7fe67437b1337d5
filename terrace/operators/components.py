"""Connected components for graphs of any diameter."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from terrace.operators.joins import KeyProfile, lookup, profile_keys
from terrace.session import LineageCut


def connected_components(pairs_df: DataFrame, cut_lineage: LineageCut) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another node in the two-column edge list ``pairs_df``.

    Uses Boruvka-style graph contraction with random priorities: each iteration merges every node into
    a nearby representative until no edges remain. Stars collapse immediately and chains shrink by a
    constant factor, so the number of iterations is logarithmic in the chain length.
    """
    valid_pairs_df = pairs_df.toDF("a", "b").where("a <> b")
    edges_df = cut_lineage(
        valid_pairs_df.selectExpr("stack(2, a, b, b, a) AS (node, other)").distinct()
    )
    mappings = []
    for iteration in itertools.count():
        # Edges are stored in both directions, so this key profile applies to either endpoint.
        profile = profile_keys(edges_df, ["node"])
        if not profile.rows:
            break
        representatives_df = cut_lineage(
            _choose_representatives(edges_df, iteration, profile)
        )
        edges_df = cut_lineage(_contract_edges(edges_df, representatives_df, profile))
        mappings.append(representatives_df)

    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for representatives_df in reversed(mappings):
        resolved_df = lookup(
            representatives_df, labels_df.toDF("component", "final"), ["component"]
        )
        labels_df = resolved_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels_df


def _choose_representatives(
    edges_df: DataFrame, iteration: int, profile: KeyProfile
) -> DataFrame:
    """Map each node to its parent (its lowest-hash neighbour) or its grandparent, whichever has the lower hash."""

    def priority(node_col: str) -> Column:
        return xxhash64(node_col, lit(iteration))

    parents_df = edges_df.groupBy("node").agg(
        min_by("other", priority("other")).alias("next")
    )
    two_hop_df = lookup(
        parents_df.toDF("origin", "node"),
        parents_df,
        ["node"],
        "inner",
        profile=profile,
    )
    representative = when(priority("node") < priority("next"), col("node")).otherwise(
        col("next")
    )
    return two_hop_df.select("origin", representative).toDF("node", "component")


def _contract_edges(
    edges_df: DataFrame, representatives_df: DataFrame, profile: KeyProfile
) -> DataFrame:
    """Return the edges between different representatives. Each pass relabels one endpoint and reverses the edge."""
    for _ in range(2):
        relabeled_df = lookup(
            edges_df, representatives_df, ["node"], "inner", profile=profile
        )
        edges_df = relabeled_df.select("other", "component").toDF("node", "other")
    return edges_df.where("node <> other").distinct()
