import pytest

from terrace.operators.sketches import (
    daily_trip_sketches,
    estimate_distinct_trips,
    fare_quantiles,
    frequent_values,
)
from tests.support import INF, NAN, assert_rows_equal, hour, trip, trips


def test_trip_id_is_counted_once_across_days_and_zones(spark):
    trips_df = trips(
        spark,
        trip(1, trip_id="", pickup_zip="a"),
        trip(2, trip_id="", pickup_zip="a", received_at=hour(50)),
        trip(3, trip_id="", pickup_zip="b"),
        trip(4, pickup_zip="b"),
        trip(5, trip_id=None),
        trip(6, pickup_zip=None),
    )
    assert_rows_equal(
        estimate_distinct_trips(daily_trip_sketches(trips_df)),
        [("a", 2, 1), ("b", 2, 2), (None, 4, 2)],
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    trips_df = spark.range(600_000).selectExpr(
        "string(id % 200003) AS trip_id",
        "'a' AS pickup_zip",
        "timestamp_seconds(id) AS received_at",
    )
    sketches_df = daily_trip_sketches(trips_df)
    assert max(len(sketch.trip_ids) for sketch in sketches_df.collect()) < 17_000
    for row in estimate_distinct_trips(sketches_df).collect():
        assert row.distinct_trips == pytest.approx(200_003, rel=0.03)


def test_fare_quantiles_are_observed_values_within_rank_tolerance(spark):
    num_rows = 100_003
    fares_df = spark.range(num_rows).selectExpr(
        f"double(id * 7919 % {num_rows} + 1) AS fare_amount", "1D AS trip_distance"
    )
    non_finite_df = trips(
        spark, trip(1, fare_amount=NAN), trip(2, fare_amount=INF)
    ).select(*fares_df.columns)
    [zone] = fare_quantiles(
        fares_df.union(non_finite_df).selectExpr("*", "'a' AS pickup_zip")
    ).collect()
    assert zone.total_trips == num_rows
    for estimate, quantile in ((zone.p50, 0.5), (zone.p90, 0.9), (zone.p99, 0.99)):
        assert (
            estimate.is_integer()
            and abs(estimate - quantile * num_rows) <= 0.001 * num_rows
        )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    num_rows = 400_000
    key_expr = """CASE WHEN id % 3 = 0 THEN NULL WHEN id % 990 = 1 THEN '' WHEN id % 2100 = 2 THEN 'too rare'
        ELSE string(id) END AS key"""
    frequent_df = frequent_values(
        spark.range(num_rows).selectExpr(key_expr), ["key"], share=0.001
    )
    estimates = {row.key_value: row.estimated_rows for row in frequent_df.collect()}
    assert estimates == pytest.approx(
        {None: num_rows / 3, "": num_rows / 990}, abs=0.0005 * num_rows
    )
