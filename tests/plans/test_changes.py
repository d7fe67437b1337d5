"""Tests that the gold, quarantine and audit tables stay consistent as silver changes."""

from datetime import date

import pytest

from terrace.operators.cleaning import filter_valid_rows
from terrace.operators.metrics import group_metrics
from terrace.plans.corrections import (
    backfill_days,
    correct_silver,
    refresh_stale_zones,
    upsert_with_audit,
    with_pickup_date,
)
from terrace.plans.quality import (
    apply_delivery_quality_gate,
    reconcile_layers,
    replay_quarantine,
    quarantine_invalid_rows,
)
from terrace.plans.running_totals import follow_appends, follow_changes, publish_gold
from terrace.schemas import TRIP_KEY, TRIPS_WITHOUT_TIME
from terrace.tables.definition import Definition
from terrace.tables.merge import upsert
from tests import brute_force
from tests.support import (
    NAN,
    assert_rows_equal,
    get_data_files,
    hour,
    trip,
    trips,
    values,
    get_table_versions,
)


@pytest.mark.parametrize("follow", [follow_appends, follow_changes])
def test_totals_match_silver_after_appends_compaction_and_nan_correction(
    spark, store, follow
):
    silver, totals, gold = (store.table(name) for name in ("silver", "totals", "gold"))
    nan_trip = trip(1, fare_amount=NAN)
    other_trip = trip(2)
    corrected_trip = trip(3, trip_id="T1", fare_amount=2.01)
    for row in (nan_trip, other_trip):
        silver.append(filter_valid_rows(trips(spark, row)))
        silver.compact()
        follow(silver, totals, TRIPS_WITHOUT_TIME)
    upsert(silver, filter_valid_rows(trips(spark, corrected_trip)), TRIP_KEY)
    follow(silver, totals, TRIPS_WITHOUT_TIME)
    publish_gold(totals, gold, TRIPS_WITHOUT_TIME)
    assert_rows_equal(gold.read(), brute_force.gold([other_trip, corrected_trip]))


def test_refresh_stale_zones_covers_multiple_corrections_and_removes_empty_zones(
    spark, store
):
    rows = [
        trip(i, pickup_zip=zone)
        for i, zone in enumerate(("left", "voided", "untouched"))
    ]
    store.table("silver").append(filter_valid_rows(trips(spark, *rows)))
    store.table("gold").append(group_metrics(store.read("silver"), TRIPS_WITHOUT_TIME))
    moved_trip = trip(0, pickup_zip="entered")
    voided_trip = trip(1, fare_amount=0.0)
    for correction in (moved_trip, voided_trip):
        correct_silver(store, trips(spark, correction), TRIPS_WITHOUT_TIME)
    refresh_stale_zones(store, TRIPS_WITHOUT_TIME)
    assert_rows_equal(store.read("gold"), brute_force.gold([moved_trip, rows[2]]))

    versions_before = get_table_versions(store)
    refresh_stale_zones(store, TRIPS_WITHOUT_TIME)
    assert get_table_versions(store) == versions_before


def test_retried_upsert_is_audited_once(spark, store):
    store.table("trips").append(trips(spark, trip(1)))
    for _ in range(2):
        source_df = trips(spark, trip(1, tip_amount=1.0), trip(2))
        upsert_with_audit(
            store.table("trips"),
            source_df,
            TRIP_KEY,
            store.table("audit"),
            {"batch": 1},
        )
    assert_rows_equal(
        store.read("audit"),
        [("T1", 1, "updated", "tip_amount"), ("T2", 2, "inserted", None)],
    )
    assert values(store.read("trips"), "tip_amount") == [None, 1.0]


def test_backfill_overwrites_partitions_in_range_even_without_source_rows(spark, table):
    existing_df = with_pickup_date(
        trips(spark, *(trip(day, pickup_datetime=hour(24 * day)) for day in range(3)))
    )
    table.overwrite(
        existing_df, definition=Definition(existing_df.schema, ("pickup_date",))
    )
    files_before = get_data_files(table)
    source_df = trips(
        spark, trip(7, pickup_datetime=hour(0)), trip(8, pickup_datetime=hour(24))
    )
    backfill_days(table, source_df, date(2025, 1, 11), date(2025, 1, 12))
    assert values(table.read(), "record_id") == [0, 8]
    assert len(files_before & get_data_files(table)) == 1
    with pytest.raises(ValueError, match="empty"):
        backfill_days(table, source_df, date(2025, 1, 12), date(2025, 1, 11))


def test_replay_moves_corrected_trips_from_quarantine_to_silver_once(spark, store):
    invalid_trips = [
        *(trip(i, fare_amount=None) for i in (2, 3, 4)),
        trip(5, trip_id="", pickup_zip=None),
    ]
    quarantine_invalid_rows(trips(spark, trip(1), *invalid_trips), store)
    corrections_df = trips(
        spark,
        trip(12, trip_id="T2"),
        trip(13, trip_id="T3", trip_distance=0.0),
        trip(15, trip_id=""),
        trip(16),
    )
    outcomes_df = replay_quarantine(store, corrections_df).select(
        "record_id", "outcome"
    )
    assert_rows_equal(
        outcomes_df,
        [
            (2, "released"),
            (3, "still_invalid"),
            (4, "no_correction"),
            (5, "no_correction"),
        ],
    )
    assert values(store.read("silver"), "record_id") == [1, 12]
    assert values(store.read("quarantine"), "record_id") == [3, 4, 5]

    versions_before = get_table_versions(store)
    replay_quarantine(store, corrections_df)
    assert get_table_versions(store) == versions_before


def test_quality_gate_holds_entire_delivery_only_above_failure_threshold(spark, store):
    at_threshold = [trip(i, vendor_id=1, fare_amount=float(i)) for i in range(5)]
    above_threshold = [
        trip(10 + i, vendor_id=None, fare_amount=float(i)) for i in range(4)
    ]
    apply_delivery_quality_gate(
        trips(spark, *at_threshold, *above_threshold), store, ["vendor_id"], 0.2
    )
    assert values(store.read("silver"), "record_id") == [1, 2, 3, 4]
    assert_rows_equal(store.read("held_deliveries"), above_threshold)


def test_reconciliation_detects_row_missing_from_silver(spark, store):
    store.table("bronze").append(
        trips(spark, trip(1), trip(1), trip(2), trip(3, fare_amount=None))
    )
    store.table("silver").append(filter_valid_rows(trips(spark, trip(1))))
    store.table("gold").append(group_metrics(store.read("silver"), TRIPS_WITHOUT_TIME))
    [zone] = reconcile_layers(store).collect()
    assert (
        zone.bronze_rows
        - zone.dropped_invalid
        - zone.dropped_no_zip
        - zone.dropped_duplicate
        == 2
    )
    assert zone.silver_rows == zone.gold_trips == 1
