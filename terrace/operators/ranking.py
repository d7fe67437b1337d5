"""Rank rows globally without moving them to a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, rank, size

from terrace.functions.sqltext import named, quote

_MAX_RANGES = 1000


def with_descending_rank(df: DataFrame, column: str, rank_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater ``column``. NaN ranks first and null last.

    Rows are range-partitioned by quantile, ranked within each range, and offset by the row count of the
    higher ranges. The input is scanned three times, so pass a materialized DataFrame.
    """
    num_ranges = min(
        max(df.sparkSession.sparkContext.defaultParallelism, 2), _MAX_RANGES
    )
    bounds = sorted(
        set(
            df.approxQuantile(
                quote(column),
                [step / num_ranges for step in range(1, num_ranges)],
                0.1 / num_ranges,
            )
        )
    )
    value = named(column)
    num_bounds_below = size(F.filter(lit(bounds), lambda bound: bound < value))
    bucketed_df = df.withColumn("_range", len(bounds) - num_bounds_below)

    range_counts = dict(bucketed_df.groupBy("_range").count().collect())
    rank_offsets = lit(
        list(
            accumulate(
                (range_counts.get(index, 0) for index in range(len(bounds))), initial=0
            )
        )
    )
    rank_in_range = rank().over(Window.partitionBy("_range").orderBy(value.desc()))
    return bucketed_df.withColumn(
        rank_col, get(rank_offsets, "_range") + rank_in_range
    ).drop("_range")
