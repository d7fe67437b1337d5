import os
from datetime import date, datetime, timedelta

import pytest

from terrace.plans.landed_files import (
    load_json_files,
    stage_csv_files,
    update_layers_from_files,
)
from terrace.plans.loads import ingest_new_rows, load_with_lookback, newer_than_target
from terrace.sources.landing import find_unreadable_files
from tests.support import (
    assert_rows_equal,
    make_df,
    hour,
    get_physical_plan,
    trip,
    trips,
    values,
    get_table_versions,
)

CSV = "pickup_zip,fare_amount,trip_distance\n00501,10,2\n"
JSON = '[{"pickup_zip": "00501", "fare_amount": 5, "trip_distance": 1}]'


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # cut.json is intentionally truncated.
    for name, text in {
        "a.CSV": CSV,
        "b.json": JSON,
        "cut.json": JSON[:-1],
        "c.csv.tmp": CSV,
        "none.json": "",
    }.items():
        (landing_dir / name).write_text(text)
    return landing_dir


@pytest.mark.parametrize(
    ("kind", "earlier", "later"),
    [
        ("TIMESTAMP", hour(1), hour(1) + timedelta(microseconds=1)),
        ("TIMESTAMP_NTZ", datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3, 0)),
        ("DATE", date(2025, 1, 1), date(2025, 1, 2)),
    ],
)
def test_selects_only_rows_strictly_after_watermark(spark, table, kind, earlier, later):
    table.append(make_df(spark, f"at {kind}", [(earlier,), (None,)]))
    source_df = make_df(spark, f"at {kind}", [(None,), (earlier,), (later,)])
    assert values(newer_than_target(source_df, table, "at"), "at") == [later]


def test_selects_all_rows_when_target_or_watermark_is_missing(spark, table):
    source_df = make_df(spark, "at TIMESTAMP", [(None,), (hour(1),)])
    assert newer_than_target(source_df, table, "at").count() == 2
    table.append(source_df.where("at IS NULL"))
    assert newer_than_target(source_df, table, "at").count() == 2


@pytest.mark.parametrize("column", ["in_source", "in_target"])
def test_unknown_column_raises_instead_of_triggering_initial_load(spark, table, column):
    table.append(make_df(spark, "in_target TIMESTAMP", [(hour(1),)]))
    with pytest.raises(ValueError, match=column):
        newer_than_target(make_df(spark, "in_source TIMESTAMP", []), table, column)


def test_watermark_filter_is_pushed_down_to_source_scan(spark, table, samples):
    table.append(trips(spark, trip(1)))
    source_df = spark.read.parquet(str(samples / "sf0.001" / "raw_trips.parquet"))
    assert "GreaterThan(received_at," in get_physical_plan(
        newer_than_target(source_df, table, "received_at")
    )


def test_lookback_loads_late_rows_once_and_clock_skew_does_not_advance_watermark(
    spark, table
):
    initial = [trip(1, pickup_datetime=hour(0)), trip(2, pickup_datetime=hour(9_000))]
    late = [
        trip(3, pickup_datetime=hour(-2)),
        trip(4, pickup_datetime=hour(-2.1)),
        trip(5, pickup_datetime=None),
    ]
    for source_df in (trips(spark, *initial), trips(spark, *initial, *late, *late)):
        watermark_filter = "pickup_datetime <= received_at"
        load_with_lookback(
            source_df,
            table,
            "pickup_datetime",
            ["record_id"],
            timedelta(hours=2),
            watermark_filter,
        )
    assert values(table.read(), "record_id") == [1, 2, 3]


def test_late_rows_at_arrival_watermark_are_not_lost(spark, table):
    early = trip(1, received_at=hour(1))
    tied = trip(2, received_at=hour(1))
    later = trip(3, received_at=hour(2))
    ingest_new_rows(trips(spark, early), table)
    ingest_new_rows(trips(spark, early, early, tied, later), table)
    assert values(table.read(), "record_id") == [1, 1, 2, 3]


def test_rows_at_watermark_are_loaded_once_without_newer_rows(spark, table):
    tied = [trip(i, received_at=hour(1)) for i in (1, 2)]
    for source_rows in (tied[:1], tied, tied):
        ingest_new_rows(trips(spark, *source_rows), table)
    assert (values(table.read(), "record_id"), table.current().number) == ([1, 2], 2)


def test_backdated_file_is_loaded_once_and_hidden_files_are_reported(
    spark, store, landing
):
    update_layers_from_files(str(landing), store)
    (landing / "_backlog").mkdir()
    for name in ("old.csv", "_u.csv", ".v.csv", "_backlog/w.csv", "_SUCCESS"):
        (landing / name).write_text(CSV)
    os.utime(landing / "old.csv", (1, 1))
    for _ in range(2):
        update_layers_from_files(str(landing), store)
    assert values(store.read("bronze"), "file_name") == ["a.CSV", "b.json", "old.csv"]
    assert values(
        store.read("rejected_files").where("reason = 'hidden'"), "file_name"
    ) == [".v.csv", "_u.csv", "w.csv"]
    assert "LocalTableScan" not in get_physical_plan(
        find_unreadable_files(spark, str(landing))
    )


def test_rejected_files_are_reported_by_name(store, landing):
    stage_csv_files(str(landing), store)
    assert_rows_equal(
        store.read("staging").select("file_name", "fare_amount"), [("a.CSV", "10")]
    )
    assert_rows_equal(
        store.read("rejected_files"),
        [("c.csv.tmp", "unsupported"), ("none.json", "empty")],
    )
    load_json_files(str(landing), store)
    assert_rows_equal(
        store.read("bronze").select("file_name", "fare_amount"), [("b.json", 5.0)]
    )
    assert values(
        store.read("rejected_files").where("reason = 'broken'"), "file_name"
    ) == ["cut.json"]


def test_each_landed_file_is_loaded_or_reported_once(store, landing):
    update_layers_from_files(str(landing), store)
    versions_before = get_table_versions(store)
    update_layers_from_files(str(landing), store)
    assert get_table_versions(store) == versions_before
    for name in ("later.csv", "later [2].csv"):
        (landing / name).write_text(CSV)
    update_layers_from_files(str(landing), store)
    assert_rows_equal(
        store.read("gold").select("total_trips", "total_revenue"), [(4, 35.0)]
    )
    assert values(store.read("rejected_files"), "reason") == [
        "broken",
        "empty",
        "unsupported",
    ]
