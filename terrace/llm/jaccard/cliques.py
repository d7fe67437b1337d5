"""Count the links within large groups of near-duplicates without pairwise comparisons.

Jaccard distance is a metric. By the triangle inequality, documents with similarity at least (1 + t) / 2 to
a common set, the *centroid*, have similarity at least t to each other and so form a *clique*. The choice of
centroid only affects how much work is saved. The shingles shared by the majority of a group work well,
since they reconstruct the source text of the near-duplicates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
    struct,
)

from terrace.session import LineageCut


def link_cliques(
    representatives: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    min_group_size: int,
    checkpoint: LineageCut,
) -> DataFrame:
    """Return each clique member's ``doc_id``, ``root`` (the clique's smallest id) and ``links`` to the other rows.

    Only groups with at least ``min_group_size`` members are searched. Each row is compared only with the
    centroid of its largest group (``home``), so it belongs to at most one clique. A centroid has fewer than
    twice as many shingles as the average member.
    """
    group_sizes = members.groupBy("leader").agg(count("*").alias("members"))
    large_groups = checkpoint(group_sizes.where(col("members") >= min_group_size))
    largest_group = F.max(struct("members", col("leader").alias("home"))).alias(
        "largest"
    )
    assignments = (
        members.join(large_groups, "leader").groupBy("doc_id").agg(largest_group)
    )
    candidates = checkpoint(
        representatives.join(assignments, "doc_id").select(
            "doc_id", "largest.*", "copies", "size", "shingles"
        )
    )

    min_similarity = (1 + threshold) / 2
    overlap = size(array_intersect("shingles", "centre")).cast("long")
    size_sum = col("size") + size("centre")
    is_close = (
        min_similarity.numerator + min_similarity.denominator
    ) * overlap >= min_similarity.numerator * size_sum
    clique_members = checkpoint(
        candidates.join(checkpoint(_compute_centroids(candidates)), "home")
        .where(is_close)
        .select("doc_id", "home", "copies")
    )

    cliques = checkpoint(
        clique_members.groupBy("home").agg(
            F.min("doc_id").alias("root"), F.sum("copies").alias("documents")
        )
    )
    links = (col("documents") - col("copies")).alias("links")
    return (
        clique_members.join(cliques, "home")
        .select("doc_id", "root", links)
        .where("links > 0")
    )


def _compute_centroids(candidates: DataFrame) -> DataFrame:
    exploded = candidates.select(
        "home", "members", explode("shingles").alias("shingle")
    )
    shingle_counts = exploded.groupBy("home", "members", "shingle").agg(
        count("*").alias("votes")
    )
    return (
        shingle_counts.where("2 * votes > members")
        .groupBy("home")
        .agg(collect_list("shingle").alias("centre"))
    )
