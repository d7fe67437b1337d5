from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from terrace.operators.cleaning import (
    clean,
    clean_sql,
    to_silver,
    filter_valid_rows,
    with_ratio,
)
from terrace.operators.columns import conform_to_schema, stamp, standardize_types
from terrace.operators.metrics import (
    by_revenue,
    combine_totals,
    finalize_totals,
    group_metrics,
    group_metrics_sql,
    group_totals,
    merge_affected_totals,
)
from terrace.schemas import TRIPS_BY_ARRIVAL, TRIPS_WITHOUT_TIME
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    collect_dicts,
    make_df,
    hour,
    get_physical_plan,
    trip,
    trips,
    values,
)

MIXED_TRIPS = (
    trip(1, fare_amount=10.5, trip_distance=2.5),
    trip(2, fare_amount=2.01, received_at=hour(9)),
    trip(3, fare_amount=0.0),
    trip(4, trip_distance=0.0),
    trip(5, fare_amount=None),
    trip(6, trip_distance=-1.0),
    trip(7, fare_amount=NAN, pickup_zip="nan"),
    trip(8, fare_amount=1.0, trip_distance=3.0, pickup_zip=None),
    trip(9, pickup_zip=""),
    trip(10, trip_distance=INF, pickup_zip=" 00501"),
)


def test_clean_keeps_positive_fares_and_distances_and_adds_fare_per_mile(spark):
    cleaned_df = clean(trips(spark, *MIXED_TRIPS)).select("record_id", "fare_per_mile")
    assert_rows_equal(
        cleaned_df, [(1, 4.2), (2, 1.01), (7, NAN), (8, 0.33), (9, 5.0), (10, 0.0)]
    )


def test_fare_per_mile_is_zero_for_null_or_non_positive_distance(spark):
    trips_df = trips(
        spark,
        trip(1, trip_distance=0.0),
        trip(2, trip_distance=None),
        trip(3, trip_distance=-1.0),
    )
    assert values(with_ratio(trips_df), "fare_per_mile") == [0.0, 0.0, 0.0]


def test_silver_drops_null_but_not_empty_zips_and_sets_updated_at(spark):
    silver_df = to_silver(trips(spark, *MIXED_TRIPS), hour(99))
    assert_rows_equal(
        silver_df.select("record_id", "updated_at"),
        [(record_id, hour(99)) for record_id in (1, 2, 7, 9, 10)],
    )


def test_default_timestamp_is_stable_across_actions(spark):
    timestamped_df = stamp(spark.range(1), "at")
    assert values(timestamped_df, "at") == values(timestamped_df, "at") != [None]


def test_gold_metrics_match_brute_force_reference(spark):
    assert_rows_equal(
        group_metrics(
            filter_valid_rows(trips(spark, *MIXED_TRIPS)), TRIPS_WITHOUT_TIME
        ),
        brute_force.gold(MIXED_TRIPS),
    )


def test_gold_is_sorted_by_revenue_and_has_latest_timestamp_per_zone(spark):
    gold_rows = collect_dicts(
        by_revenue(group_metrics(clean(trips(spark, *MIXED_TRIPS)), TRIPS_BY_ARRIVAL))
    )
    assert [zone["pickup_zip"] for zone in gold_rows] == [
        "nan",
        "00501",
        "",
        " 00501",
        None,
    ]
    assert gold_rows[1]["last_updated"] == hour(9)


def test_incremental_totals_match_full_aggregation(spark):
    fact = TRIPS_WITHOUT_TIME
    existing_df, new_df = (
        group_totals(filter_valid_rows(trips(spark, *batch)), fact)
        for batch in (MIXED_TRIPS[1:], MIXED_TRIPS[:1])
    )
    assert_rows_equal(
        finalize_totals(combine_totals(existing_df.union(new_df), fact), fact),
        brute_force.gold(MIXED_TRIPS),
    )
    assert_rows_equal(
        finalize_totals(merge_affected_totals(existing_df, new_df, fact), fact),
        brute_force.gold(MIXED_TRIPS[:2]),
    )


@pytest.mark.parametrize("amount", ["fare_amount", "fare in `$`.00"])
def test_sql_and_dataframe_implementations_match(spark, store, amount):
    fact = replace(TRIPS_BY_ARRIVAL, amount=amount)
    bronze_df = trips(spark, *MIXED_TRIPS).withColumnRenamed("fare_amount", amount)
    store.table("landed").overwrite(bronze_df)
    store.table("cleaned").overwrite(store.sql(clean_sql("landed", fact)))
    assert_rows_equal(store.read("cleaned"), clean(bronze_df, fact))

    sql_df = store.sql(group_metrics_sql("cleaned", fact))
    expected_df = group_metrics(clean(bronze_df, fact), fact)
    assert_rows_equal(sql_df, expected_df)
    assert (
        sql_df.select("pickup_zip").collect()
        == by_revenue(expected_df).select("pickup_zip").collect()
    )


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        spark.sql(clean_sql("x') UNION SELECT 1 --"))


def test_gold_plan_prunes_columns_pushes_down_filters_and_shuffles_once(spark, samples):
    source_df = spark.read.parquet(str(samples / "sf0.001" / "raw_trips.parquet"))
    plan = get_physical_plan(group_metrics(clean(source_df), TRIPS_BY_ARRIVAL))
    assert (
        "struct<trip_distance:double,fare_amount:double,pickup_zip:string,received_at:timestamp>"
        in plan
    )
    assert "GreaterThan(fare_amount,0.0), GreaterThan(trip_distance,0.0)" in plan
    assert plan.count(") Exchange") == 1 and plan.count(") HashAggregate") == 2


def test_conform_to_schema_matches_by_name_casts_and_adds_missing_columns_as_null(
    spark,
):
    schema = StructType.fromDDL("a BIGINT, b STRING, c DOUBLE")
    conformed_df = conform_to_schema(
        make_df(spark, "B STRING, extra INT, a INT", [("x", 0, 1)]), schema
    )
    assert conformed_df.dtypes == [("a", "bigint"), ("b", "string"), ("c", "double")]
    assert_rows_equal(conformed_df, [(1, "x", None)])


def test_standardize_types_trims_spaces_and_counts_only_non_blank_cast_failures(spark):
    raw_rows = [
        (1, " 00501 ", " +2 ", "1.5"),
        (2, "  ", "", None),
        (3, "\tx", "2.0", "$3"),
    ]
    raw_df = make_df(spark, "id INT, zip STRING, riders STRING, fare STRING", raw_rows)
    typed_df = standardize_types(
        raw_df, StructType.fromDDL("zip STRING, riders INT, fare DOUBLE")
    )
    assert_rows_equal(
        typed_df,
        [(1, "00501", 2, 1.5, 0), (2, None, None, None, 0), (3, "\tx", None, None, 2)],
    )
