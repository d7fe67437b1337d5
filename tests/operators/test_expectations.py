import pytest

from terrace.operators.expectations import (
    TRIP_EXPECTATIONS,
    Expectation,
    count_outcomes,
    enforce_expectations,
    get_failing_rows,
)
from tests.support import NAN, assert_rows_equal, trip, trips, values


@pytest.fixture
def rows(spark):
    return trips(
        spark,
        trip(1, fare_amount=NAN, pickup_zip=""),
        trip(2, fare_amount=None),
        trip(3, fare_amount=0.0, trip_distance=-1.0, pickup_zip=None),
    )


def test_expectations_are_evaluated_independently_and_fail_on_null(rows):
    assert_rows_equal(
        count_outcomes(rows, TRIP_EXPECTATIONS),
        [
            ("valid_fare", "warn", 1, 2),
            ("valid_distance", "warn", 2, 1),
            ("has_pickup_zip", "drop", 2, 1),
        ],
    )


def test_empty_input_returns_zero_counts_per_expectation(spark):
    assert_rows_equal(
        count_outcomes(trips(spark), TRIP_EXPECTATIONS).select(
            "passed_rows", "failed_rows"
        ),
        [(0, 0)] * 3,
    )


def test_warn_action_keeps_failing_rows_and_drop_action_removes_them(rows):
    assert values(enforce_expectations(rows, TRIP_EXPECTATIONS), "record_id") == [1, 2]
    assert values(enforce_expectations(rows, []), "record_id") == [1, 2, 3]


def test_failing_rows_list_all_failed_rules(rows):
    assert_rows_equal(
        get_failing_rows(rows, TRIP_EXPECTATIONS).select("record_id", "failed_rules"),
        [(2, "valid_fare"), (3, "valid_fare,valid_distance,has_pickup_zip")],
    )


def test_combined_conditions_preserve_or_grouping(rows):
    conditions = {"ends": "record_id = 1 OR record_id = 3", "late": "record_id > 1"}
    rules = [
        Expectation(name, condition, "drop") for name, condition in conditions.items()
    ]
    assert values(enforce_expectations(rows, rules), "record_id") == [3]


def test_rejects_unknown_action():
    with pytest.raises(ValueError, match="action"):
        Expectation("valid_fare", "fare_amount > 0", "ignore")
