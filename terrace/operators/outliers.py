"""Robust group means by sigma clipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, stddev_samp

from terrace.functions.sqltext import named, quote_all
from terrace.operators.joins import lookup, profile_keys
from terrace.session import LineageCut


def sigma_clipped_means(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    checkpoint: LineageCut,
    deviations: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Iteratively remove values more than ``deviations`` sample standard deviations from their group's mean.

    Return each group's ``kept`` and ``removed`` counts, the number of ``passes`` that removed values, and
    the ``mean`` of the rest. Retained values always form a contiguous range, so the input is checkpointed
    once and each pass is a single aggregation over the groups that still have outliers.
    """
    if deviations < 1:
        raise ValueError(
            "clipping at less than one deviation could remove a whole group"
        )
    keys = quote_all(group_cols)
    values_df = checkpoint(df.select(*keys, named(column).alias("value")))
    profile = profile_keys(values_df, group_cols)

    value, mean, threshold, low, high = map(
        col, ("value", "mean", "reach", "low", "high")
    )
    agg_exprs = [
        count(value).alias("kept"),
        avg(value).alias("mean"),
        (stddev_samp(value) * deviations).alias("reach"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    has_outliers = (
        (low < high) & (threshold > 0) & (greatest(mean - low, high - mean) > threshold)
    ).eqNullSafe(True)
    is_inlier = value.between(low, high) & (F.abs(value - mean) <= threshold)

    stats_df = checkpoint(
        values_df.groupBy(*keys)
        .agg(*agg_exprs)
        .withColumns({"total": col("kept"), "passes": lit(0)})
    )
    for pass_number in range(1, max_passes + 1):
        unconverged_df = stats_df.where(has_outliers)
        if unconverged_df.isEmpty():
            break
        inliers_df = lookup(
            values_df,
            unconverged_df,
            group_cols,
            "inner",
            null_safe=True,
            profile=profile,
        ).where(is_inlier)
        clipped_stats_df = (
            inliers_df.groupBy(*keys, "total")
            .agg(*agg_exprs)
            .withColumn("passes", lit(pass_number))
        )
        stats_df = checkpoint(
            clipped_stats_df.unionByName(stats_df.where(~has_outliers))
        )
    return stats_df.select(
        *keys, "kept", (col("total") - col("kept")).alias("removed"), "passes", "mean"
    )
