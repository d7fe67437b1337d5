"""Approximate aggregates from bounded-size sketches, for monitoring a feed without exact counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from terrace.functions.sqltext import named, quote_all
from terrace.functions.utc import utc_date
from terrace.operators.cleaning import is_positive_finite
from terrace.operators.joins import MAX_SKETCHES

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_trip_sketches(trips_df: DataFrame, precision: int = 14) -> DataFrame:
    """Return a row count and a HyperLogLog sketch of trip IDs per zone and UTC received date.

    At the default precision a sketch uses at most 16 KB and has a standard error of 0.8%. IDs are
    hashed first because the sketch ignores empty strings.
    """
    return (
        trips_df.dropna(subset=["trip_id", "pickup_zip"])
        .groupBy("pickup_zip", utc_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("trip_id"), precision).alias("trip_ids"),
        )
    )


def estimate_distinct_trips(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct trips per zone, plus a grand total row with a null zone."""
    agg_exprs = [
        F.sum("row_count").alias("row_count"),
        hll_union_agg("trip_ids").alias("trip_ids"),
    ]
    rollup_df = (
        sketches_df.groupBy("pickup_zip")
        .agg(*agg_exprs)
        .rollup("pickup_zip")
        .agg(*agg_exprs)
    )
    return rollup_df.select(
        "pickup_zip",
        "row_count",
        hll_sketch_estimate("trip_ids").alias("distinct_trips"),
    )


def fare_quantiles(trips_df: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate each zone's p50, p90 and p99 fare per mile, with a relative rank error of at most ``rank_error``."""
    fare_per_mile = col("fare_amount") / col("trip_distance")
    estimates = percentile_approx(
        fare_per_mile, list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        trips_df.where(is_positive_finite())
        .where("pickup_zip IS NOT NULL")
        .coalesce(MAX_SKETCHES)
        .groupBy("pickup_zip")
        .agg(
            count("*").alias("total_trips"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.001
) -> DataFrame:
    """Return each column's values, including null, whose relative frequency exceeds ``share``.

    A single scan builds one frequent-items sketch per column. Frequencies are never underestimated and are
    overestimated by less than ``share / 2``, so values slightly below the threshold may also be returned.
    """
    top_k = lit(math.ceil(2 / share))
    max_tracked = lit(math.ceil(10 / share))
    sketches = (
        call_function(
            "approx_top_k", named(c).cast("string"), top_k, max_tracked
        ).alias(c)
        for c in columns
    )
    return (
        df.coalesce(MAX_SKETCHES)
        .select(count("*").alias("_all_rows"), *sketches)
        .unpivot("_all_rows", quote_all(columns), "column_name", "candidates")
        .select(
            "_all_rows",
            "column_name",
            inline("candidates").alias("key_value", "estimated_rows"),
        )
        .where(col("estimated_rows") > col("_all_rows") * share)
        .drop("_all_rows")
    )
