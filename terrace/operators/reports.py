"""Revenue reports that supplement the gold layer. They deduplicate records and exclude non-finite amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, grouping, row_number, when

from terrace.functions import money
from terrace.functions.utc import utc_date
from terrace.operators.cleaning import is_positive_finite
from terrace.operators.dedup import deduplicate_records


def top_zones_by_day(trips_df: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` zones by revenue for each UTC pickup date, breaking ties by ascending zip."""
    dated_df = trips_df.where("pickup_datetime IS NOT NULL").withColumn(
        "pickup_date", utc_date("pickup_datetime")
    )
    day_window = Window.partitionBy("pickup_date").orderBy(
        desc("total_revenue"), "pickup_zip"
    )
    return (
        _aggregate_fares(dated_df, "pickup_date", "pickup_zip")
        .transform(_with_trips_and_revenue)
        .withColumn("revenue_rank", row_number().over(day_window))
        .where(col("revenue_rank") <= top)
        .select(
            "pickup_date", "revenue_rank", "pickup_zip", "total_trips", "total_revenue"
        )
    )


def district_rollup(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Roll up trips and revenue by zone, district and city. Zips missing from ``zones_df`` have a null district.

    Trips are aggregated by zip before joining the zone lookup table, which avoids join skew.
    """
    area_level = when(grouping("district") == 1, "city").when(
        grouping("pickup_zip") == 1, "district"
    )
    return (
        _aggregate_fares(trips_df, "pickup_zip")
        .join(
            zones_df.select(col("zip").alias("pickup_zip"), "district"),
            "pickup_zip",
            "left",
        )
        .rollup("district", "pickup_zip")
        .agg(
            area_level.otherwise("zone").alias("area_level"),
            expr(money.merge_sum_states("fares")).alias("fares"),
        )
        .transform(_with_trips_and_revenue)
        .withColumn("avg_fare", expr(money.mean("fares")))
        .select(
            "area_level",
            "district",
            "pickup_zip",
            "total_trips",
            "total_revenue",
            "avg_fare",
        )
    )


def _aggregate_fares(trips_df: DataFrame, *group_cols: str) -> DataFrame:
    deduplicated_df = deduplicate_records(
        trips_df.where(is_positive_finite()).where("pickup_zip IS NOT NULL"),
        *group_cols,
        "fare_amount",
    )
    return deduplicated_df.groupBy(*group_cols).agg(
        expr(money.build_sum_state("fare_amount")).alias("fares")
    )


def _with_trips_and_revenue(tallied: DataFrame) -> DataFrame:
    return tallied.withColumns(
        {
            "total_trips": col("fares.n"),
            "total_revenue": expr(money.rounded_total("fares")),
        }
    )
