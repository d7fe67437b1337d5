from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from terrace.functions.places import is_valid_position, miles_between
from terrace.functions.sqltext import is_in_list, literal, named
from terrace.functions.utc import (
    subtract_duration,
    instant,
    is_in_date_range,
    utc_date,
    utc_month,
)
from tests.support import NAN, assert_rows_equal, make_df, parse_utc


def make_timestamp_df(spark, *timestamps):
    return make_df(
        spark,
        "at TIMESTAMP",
        [(timestamp and parse_utc(timestamp),) for timestamp in timestamps],
    )


def test_date_and_month_use_utc(spark):
    df = make_timestamp_df(
        spark, "2025-01-31 23:59:59.999999", "2025-02-01", "1969-12-31 23:59:59.5", None
    )
    assert_rows_equal(
        df.select(utc_date("at"), utc_month("at")),
        [
            (date(2025, 1, 31), "2025-01"),
            (date(2025, 2, 1), "2025-02"),
            (date(1969, 12, 31), "1969-12"),
            (None, None),
        ],
    )


def test_subtract_duration_uses_elapsed_time_across_dst(spark):
    assert_rows_equal(
        make_timestamp_df(spark, "2025-03-10").select(
            subtract_duration("at", timedelta(hours=72))
        ),
        [(parse_utc("2025-03-07"),)],
    )


def test_naive_datetime_is_treated_as_utc(spark):
    assert_rows_equal(
        spark.range(1).select(instant(datetime(2025, 6, 1))),
        [(parse_utc("2025-06-01"),)],
    )


def test_date_range_includes_full_start_and_end_days(spark):
    df = make_timestamp_df(
        spark,
        "2025-01-01 23:59:59",
        "2025-01-02",
        "2025-01-03 23:59:59.999999",
        "2025-01-04",
        None,
    )
    in_range_df = df.where(is_in_date_range("at", date(2025, 1, 2), date(2025, 1, 3)))
    assert_rows_equal(
        in_range_df,
        [(parse_utc("2025-01-02"),), (parse_utc("2025-01-03 23:59:59.999999"),)],
    )


def test_valid_coordinates_are_in_range_and_exclude_origin(spark):
    valid = [(180.0, -90.0), (0.0, 1e-300)]
    invalid = [(0.0, -0.0), (181.0, 0.0), (1.0, 91.0), (NAN, 1.0), (None, 1.0)]
    assert_rows_equal(
        make_df(spark, "x DOUBLE, y DOUBLE", valid + invalid).where(
            is_valid_position(("x", "y"))
        ),
        valid,
    )


def test_longitude_degree_is_half_latitude_degree_at_60_north(spark):
    north_and_east = [(0.0, 60.0, 0.0, 61.0), (0.0, 60.0, 1.0, 60.0)]
    segments_df = make_df(
        spark, "x DOUBLE, y DOUBLE, to_x DOUBLE, to_y DOUBLE", north_and_east
    )
    [(north_miles,), (east_miles,)] = segments_df.select(
        miles_between(("x", "y"), ("to_x", "to_y"))
    ).collect()
    assert (north_miles, east_miles) == pytest.approx((69.09, 34.545))


def test_escapes_special_characters_in_literals_and_column_names(spark):
    texts = ["it's", "back\\slash", "${spark.master}", "line\nbreak", "a.b `c`", "ünï"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
    assert (
        make_df(spark, "text STRING", [(text,) for text in texts])
        .where(is_in_list("text", texts))
        .count()
        == 6
    )
    assert (
        spark.range(1)
        .select(lit(7).alias("a.b `c`"))
        .select(named("a.b `c`"))
        .first()[0]
        == 7
    )
