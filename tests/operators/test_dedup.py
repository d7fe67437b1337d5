import pytest

from terrace.operators.dedup import keep_first, keep_latest, deduplicate_records
from terrace.schemas import TRIP_KEY
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    hour,
    get_physical_plan,
    trip,
    trips,
    values,
)

TRIP_VERSIONS = (
    trip(1, trip_id="a", received_at=hour(2)),
    trip(2, trip_id="a", received_at=hour(2), fare_amount=None),
    trip(3, trip_id="a", received_at=hour(1), vendor_id=2),
    trip(4, trip_id="A"),
    trip(4, trip_id="A"),
    trip(5, trip_id=None),
    trip(6, trip_id=None),
    trip(7, trip_id=""),
)


def test_keep_latest_returns_intact_rows_and_breaks_ties_by_highest_record_id(spark):
    assert_rows_equal(
        keep_latest(trips(spark, *TRIP_VERSIONS), TRIP_KEY),
        [TRIP_VERSIONS[index] for index in (1, 3, 6, 7)],
    )


def test_keep_first_returns_earliest_row_per_key(spark):
    assert values(keep_first(trips(spark, *TRIP_VERSIONS), TRIP_KEY), "record_id") == [
        3,
        4,
        5,
        7,
    ]


def test_keep_latest_without_order_returns_one_intact_row_per_composite_key(spark):
    deduped_rows = collect_dicts(
        keep_latest(trips(spark, *TRIP_VERSIONS), ["vendor_id", "trip_id"], order=())
    )
    assert (
        len({(row["vendor_id"], row["trip_id"]) for row in deduped_rows})
        == len(deduped_rows)
        == 5
    )
    assert all(row in TRIP_VERSIONS for row in deduped_rows)


def test_keep_latest_excludes_existing_keys_including_null(spark):
    existing_df = trips(
        spark,
        trip(8, trip_id=None),
        trip(9, trip_id="a"),
        trip(9, trip_id="a"),
        trip(10),
    )
    assert values(
        keep_latest(trips(spark, *TRIP_VERSIONS), TRIP_KEY, unless_in=existing_df),
        "record_id",
    ) == [4, 7]


def test_removes_duplicate_records(spark):
    assert values(
        deduplicate_records(trips(spark, *TRIP_VERSIONS), "fare_amount"), "record_id"
    ) == [1, 2, 3, 4, 5, 6, 7]


def test_hot_keys_are_partially_deduplicated_before_shuffle(spark):
    plan = get_physical_plan(keep_latest(trips(spark, *TRIP_VERSIONS), TRIP_KEY))
    assert plan.index("row_number(), 1, Partial") < plan.index(
        "hashpartitioning(trip_id"
    )


@pytest.mark.parametrize("keys", [[], None, "trip_id", ["no_such_column"]])
def test_rejects_invalid_keys(spark, keys):
    with pytest.raises(ValueError):
        keep_latest(trips(spark), keys)
