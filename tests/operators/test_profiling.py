from datetime import timedelta

from terrace.operators.profiling import (
    arrival_delays,
    audit_duplicate_keys,
    latest_timestamp,
    profile_columns,
)
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    make_df,
    hour,
    trip,
    trips,
    parse_utc,
)


def test_latest_timestamp_preserves_microseconds_and_is_null_for_empty_input(spark):
    future_timestamp = parse_utc("2037-01-01 00:00:00.000001")
    trips_df = trips(
        spark,
        trip(1),
        trip(2, pickup_datetime=future_timestamp),
        trip(3, pickup_datetime=None),
    )
    assert_rows_equal(
        latest_timestamp(trips_df, "pickup_datetime"), [(future_timestamp,)]
    )
    assert_rows_equal(latest_timestamp(trips(spark), "pickup_datetime"), [(None,)])


def test_profile_normalizes_nans_and_signed_zeros_in_distinct_counts(spark):
    rows = zip(
        [0.0, -0.0, NAN, -NAN, INF, None],
        ["a", "A", "", "  ", "\t", "a"],
        [None] * 6,
        [0.0] * 6,
    )
    df = make_df(
        spark, "number DOUBLE, `a.text` STRING, nothing INT, zero DOUBLE", list(rows)
    )
    assert_rows_equal(
        profile_columns(df),
        [
            ("number", 6, 1, 3, 3),
            ("a.text", 6, 0, 2, 5),
            ("nothing", 6, 6, 0, 0),
            ("zero", 6, 0, 0, 1),
        ],
    )


def test_audit_distinguishes_exact_duplicates_resends_and_amendments(spark):
    original = trip(1, trip_id=None, fare_amount=NAN, received_at=hour(1))
    resent = trip(2, trip_id=None, fare_amount=NAN, received_at=hour(2))
    amended = trip(3, trip_id=None, received_at=hour(3))
    audit_df = audit_duplicate_keys(
        trips(spark, original, original, resent, amended, trip(4, trip_id=""))
    )
    assert_rows_equal(audit_df, [(None, 4, 3, 2, hour(1), hour(3))])


def test_arrival_delay_buckets_include_boundary_values(spark):
    microsecond = timedelta(microseconds=1)
    arrival_times = [
        hour(0) - microsecond,
        hour(0),
        hour(1),
        hour(1) + microsecond,
        hour(24),
        hour(72),
        hour(72) + microsecond,
    ]
    records = [
        trip(record_id, vendor_id=None, received_at=timestamp)
        for record_id, timestamp in enumerate(arrival_times)
    ]
    report_df = arrival_delays(
        trips(
            spark, *records, records[0], trip(9, vendor_id=None, pickup_datetime=None)
        )
    )
    expected_counts = {
        "future": 1,
        "hour": 2,
        "day": 2,
        "three_days": 1,
        "later": 1,
        "unknown": 1,
    }
    assert_rows_equal(
        report_df,
        [(None, bucket, count, count / 8) for bucket, count in expected_counts.items()],
    )
