import os
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from terrace.functions.utc import WATERMARK_SHIFT
from terrace.schemas import TRIP_KEY
from terrace.sources.replay import land_rows
from terrace.streaming.corrections import (
    apply_corrections,
    as_versions,
    stream_corrected_gold,
)
from terrace.streaming.dedup import deduplicate_unbounded, deduplicate_within_watermark
from terrace.streaming.hourly import stream_hourly_metrics
from terrace.streaming.ingest import (
    ingest_with_schema_evolution,
    ingest_json_lines,
    ingest_stream,
)
from terrace.streaming.layers import stream_layers
from terrace.streaming.quality import daily_failure_rates
from terrace.streaming.runner import append_stream, file_stream
from terrace.tables.ddl import execute_ddl
from tests import brute_force
from tests.support import (
    NAN,
    assert_rows_equal,
    with_failing_column,
    make_df,
    hour,
    trip,
    trips,
    parse_utc,
    values,
)


def read_stream_state(spark, tmp_path):
    """Read the state store of the only stateful stream checkpointed under ``tmp_path``."""
    [state_dir] = tmp_path.glob("**/checkpoints/*/state")
    return spark.read.format("statestore").load(str(state_dir.parent))


def test_failed_batch_commits_no_rows_and_is_ingested_once_after_restart(store, land):
    bronze = store.stream_table("bronze")
    ingest_stream(land(trip(1), trip(1)), bronze)
    stream = land(trip(2))
    with pytest.raises(StreamingQueryException, match="task lost"):
        ingest_stream(with_failing_column(stream, "trip_id"), bronze)
    assert values(bronze.read(), "record_id") == [1, 1]
    for _ in range(2):
        ingest_stream(stream, bronze)
    assert values(bronze.read(), "record_id") == [1, 1, 2]


def test_glob_characters_in_file_name_do_not_duplicate_other_files(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for record_id, name in enumerate(("trips.parquet", "trips [1].parquet")):
        pq.write_table(pa.table({"record_id": [record_id]}), landing_dir / name)
    ingest_stream(file_stream(spark, str(landing_dir)), store.stream_table("bronze"))
    assert values(store.read("bronze"), "record_id") == [0, 1]


def test_dropped_stream_table_is_reloaded_from_start(store, land):
    stream = land(trip(1))
    ingest_stream(stream, store.stream_table("bronze"))
    store.drop("bronze")
    assert store.names() == []
    ingest_stream(stream, store.stream_table("bronze"))
    assert values(store.read("bronze"), "record_id") == [1]


def test_replayed_json_lines_batch_adds_no_duplicates_to_bronze_or_quarantine(
    spark, store, tmp_path, crash
):
    # The second line is intentionally truncated.
    lines_df = make_df(
        spark,
        "line_id INT, payload STRING",
        [(1, '{"vendor_id": 4}'), (2, '{"vendor_id"'), (3, " ")],
    )
    land_rows(lines_df, str(tmp_path / "lines"))
    stream = file_stream(spark, str(tmp_path / "lines"), lines_df.schema)
    ingest_json_lines(stream, store.table("bronze"), store.table("quarantine"))
    crash()
    ingest_json_lines(stream, store.table("bronze"), store.table("quarantine"))
    assert_rows_equal(store.read("bronze").select("line_id", "vendor_id"), [(1, 4)])
    assert_rows_equal(store.read("quarantine"), [(2, '{"vendor_id"', "malformed")])


def test_schema_evolution_keeps_new_columns_in_mixed_schema_batch(table, tmp_path):
    landing_dir = tmp_path / "landing area"
    landing_dir.mkdir()
    pq.write_table(pa.table({"id": [1]}), landing_dir / "old.parquet")
    ingest_with_schema_evolution(str(landing_dir), table)
    pq.write_table(pa.table({"id": [2]}), landing_dir / "old [again].parquet")
    pq.write_table(
        pa.table({"fee": [0.5], "id": [3]}), landing_dir / "100% new.parquet"
    )
    ingest_with_schema_evolution(str(landing_dir), table)
    assert_rows_equal(table.read(), [(1, None), (2, None), (3, 0.5)])


def test_stream_layers_counts_replayed_batch_and_late_duplicate_once(
    store, land, crash
):
    first = [trip(1), trip(2, fare_amount=None)]
    second = [trip(1), trip(3, trip_id="T1", pickup_zip="")]
    stream_layers(land(*first), store)
    crash()
    stream_layers(land(*second), store)
    assert values(store.read("bronze"), "record_id") == [1, 1, 2, 3]
    assert_rows_equal(
        store.read("reporting").drop("last_updated"),
        brute_force.gold(brute_force.records(first + second)),
    )
    rates_df = daily_failure_rates(store.read("expectation_counts")).drop(
        "received_date"
    )
    assert_rows_equal(
        rates_df,
        [
            ("valid_fare", 4, 1, 0.25),
            ("valid_distance", 4, 0, 0.0),
            ("has_pickup_zip", 4, 0, 0.0),
        ],
    )


def test_skewed_key_is_partially_deduplicated_before_stateful_operator(
    spark, store, tmp_path
):
    skewed_df = spark.range(0, 30_000, 1, 2).selectExpr("IF(id < 3, id, NULL) AS key")
    land_rows(skewed_df, str(tmp_path / "hot"))
    deduplicated_df = deduplicate_unbounded(
        file_stream(spark, str(tmp_path / "hot"), skewed_df.schema), ["key"]
    )
    query = (
        store.stream_table("kept")
        .sink(deduplicated_df)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert values(store.read("kept"), "key") == [None, 0, 1, 2]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_ids_are_deduplicated_within_watermark_then_evicted_from_state(
    spark, store, land, tmp_path
):
    for record_id, (trip_id, hours) in enumerate(
        [("a", 0), ("a", 0.9), ("b", 10), ("c", 10.5)]
    ):
        stream = land(trip(record_id, trip_id=trip_id, received_at=hour(hours)))
        append_stream(
            deduplicate_within_watermark(stream, TRIP_KEY, timedelta(hours=1)),
            store.stream_table("trips"),
        )
    assert values(store.read("trips"), "record_id") == [0, 2, 3]
    assert values(read_stream_state(spark, tmp_path).select("key.*"), "trip_id") == [
        "b",
        "c",
    ]


def test_older_correction_does_not_overwrite_newer_one(spark, table, land, crash):
    table.append(
        as_versions(
            trips(spark, trip(90, trip_id="a"), trip(91, trip_id="b")), corrected=False
        )
    )
    apply_corrections(land(trip(5, trip_id="a"), trip(6, trip_id=None)), table)
    crash()
    apply_corrections(land(trip(4, trip_id="a"), trip(3, trip_id="c")), table)
    assert_rows_equal(
        table.read().select("record_id", "corrected"),
        [(5, True), (91, False), (3, True)],
    )


def test_gold_retracts_replaced_rows_and_applies_correction_received_before_its_trip(
    store, land
):
    nan_trip = trip(1, fare_amount=NAN, pickup_zip="emptied")
    voided_trip = trip(2, fare_amount=0.0)
    stream_corrected_gold(land(nan_trip), land(voided_trip, feed="corrections"), store)
    assert_rows_equal(store.read("gold"), brute_force.gold([nan_trip]))
    stream_corrected_gold(
        land(trip(9, trip_id="T2")), land(trip(1), feed="corrections"), store
    )
    assert_rows_equal(store.read("gold"), brute_force.gold([trip(1)]))


def test_open_windows_update_closed_windows_are_evicted_and_clock_skew_does_not_advance_watermark(
    spark, store, land, crash, tmp_path
):
    def run_batch(*pickups_and_arrivals):
        records = (
            trip(0, pickup_datetime=hour(pickup), received_at=hour(arrival))
            for pickup, arrival in pickups_and_arrivals
        )
        stream_hourly_metrics(
            land(*records), store.table("hourly"), store.stream_table("aside")
        )

    run_batch((0, 0), (9_000, 1))
    run_batch((0.5, 24.5), (0.5, 25), (100, 100))
    crash()
    run_batch((101, 101))
    expected = [(hour(0), 2, 20.0), (hour(100), 1, 10.0), (hour(101), 1, 10.0)]
    assert_rows_equal(store.read("hourly").drop("pickup_zip"), expected)
    assert values(store.read("aside"), "received_at") == [hour(1), hour(25)]
    open_window_starts = values(
        read_stream_state(spark, tmp_path).select("key.window.*"), "start"
    )
    assert [start - WATERMARK_SHIFT for start in open_window_starts] == [
        hour(100),
        hour(101),
    ]


def test_backdated_file_is_loaded_exactly_once(store, land, tmp_path):
    bronze = store.stream_table("bronze")
    ingest_stream(land(trip(1)), bronze)
    files_before = set((tmp_path / "trips").iterdir())
    stream = land(trip(2))
    for file in set((tmp_path / "trips").iterdir()) - files_before:
        os.utime(file, (1, 1))
    for _ in range(2):
        ingest_stream(stream, bronze)
    assert values(bronze.read(), "record_id") == [1, 2]


def test_pre_epoch_rows_are_not_dropped_by_watermarks(store, land):
    times = [parse_utc("1969-07-20 20:00"), parse_utc("1970-01-01")]
    stream = land(
        *(trip(i, pickup_datetime=ts, received_at=ts) for i, ts in enumerate(times))
    )
    append_stream(
        deduplicate_within_watermark(stream, TRIP_KEY, timedelta(hours=1)),
        store.stream_table("trips"),
    )
    stream_hourly_metrics(stream, store.table("hourly"), store.stream_table("aside"))
    assert (
        values(store.read("trips"), "received_at")
        == values(store.read("hourly"), "hour_start")
        == times
    )


def test_stream_and_batch_tables_reject_mismatched_writers_and_support_drop_table(
    spark, store, land
):
    ingest_stream(land(trip(1)), store.stream_table("streamed"))
    store.table("batch").append(trips(spark, trip(1)))
    with pytest.raises(ValueError, match="only its stream"):
        store.table("streamed").append(trips(spark, trip(2)))
    with pytest.raises(ValueError, match="is a batch table"):
        ingest_stream(land(trip(2)), store.stream_table("batch"))
    execute_ddl(store, "DROP TABLE IF EXISTS streamed", "DROP TABLE batch")
    assert store.names() == []
