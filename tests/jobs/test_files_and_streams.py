"""Tests for file and streaming jobs with no SQL equivalent, using Python references and round trips."""

from datetime import timedelta
from itertools import pairwise

from terrace.jobs import ingestion, streams
from terrace.schemas import RECORD_SCHEMA
from tests import brute_force
from tests.brute_force import group_by_keys
from tests.support import assert_rows_equal, collect_dicts


def parse_files(inputs, suffix, parse):
    files = (
        file
        for file in inputs.rows("trip_files")
        if file["file_name"].lower().endswith(suffix)
    )
    return [
        {"file_id": file["file_id"], **record}
        for file in files
        for record in parse(file["content"]) or ()
    ]


def number_or_none(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def assert_whole_source_rows(rows, source_rows):
    source_by_id = {row["record_id"]: row for row in source_rows}
    actual = [{name: row[name] for name in RECORD_SCHEMA.names} for row in rows]
    assert_rows_equal(actual, [source_by_id[row["record_id"]] for row in rows])


def test_csv_ingestion_matches_python_reader(spark, town):
    assert_rows_equal(
        ingestion.ingest_csv_files(spark, town.path),
        parse_files(town, ".csv", brute_force.csv_file),
    )


def test_json_ingestion_matches_python_reader(spark, town):
    assert_rows_equal(
        ingestion.ingest_json_files(spark, town.path),
        parse_files(town, ".json", brute_force.json_file),
    )


def test_gold_counts_csv_and_json_records_once(spark, town):
    records = parse_files(town, ".json", brute_force.json_file) + [
        {
            **record,
            **{
                name: number_or_none(record[name])
                for name in ("fare_amount", "trip_distance")
            },
        }
        for record in parse_files(town, ".csv", brute_force.csv_file)
    ]
    expected = brute_force.gold(list(filter(brute_force.is_measurable, records)))
    assert_rows_equal(ingestion.landed_files_to_gold(spark, town.path), expected)


def test_bronze_stream_matches_source(spark, town):
    bronze_df = streams.stream_bronze_ingest(spark, town.path)
    assert_rows_equal(bronze_df.drop("ingestion_timestamp"), town.rows())
    batch_times = {row["ingestion_timestamp"] for row in collect_dicts(bronze_df)}
    assert len(batch_times) == 3 and None not in batch_times


def test_non_blank_json_lines_are_ingested_or_quarantined(spark, town):
    lines = (
        line for line in town.rows("trip_json_lines") if line["payload"].strip(" ")
    )
    parsed = (
        (line["line_id"], *brute_force.parse_json_line(line["payload"]))
        for line in lines
    )
    expected = [
        (line_id, status, *fields.values()) for line_id, status, fields in parsed
    ]
    assert_rows_equal(streams.stream_json_ingest(spark, town.path), expected)


def test_silver_stream_keeps_one_intact_valid_row_per_trip(spark, town):
    valid_rows = list(filter(brute_force.is_valid, town.rows()))
    silver_rows = collect_dicts(streams.stream_silver_dedup(spark, town.path))
    assert_rows_equal(
        [(row["trip_id"],) for row in silver_rows],
        [(trip_id,) for trip_id in group_by_keys(valid_rows, "trip_id")],
    )
    assert_whole_source_rows(silver_rows, valid_rows)
    ratios = [
        (
            row["record_id"],
            brute_force.divide_to_cents([row["fare_amount"]], row["trip_distance"]),
        )
        for row in silver_rows
    ]
    assert_rows_equal(
        [(row["record_id"], row["fare_per_mile"]) for row in silver_rows], ratios
    )


def test_stream_dedup_emits_every_trip_without_duplicates_within_horizon(spark, town):
    deduped_rows = collect_dicts(streams.stream_dedup_within_horizon(spark, town.path))
    assert_whole_source_rows(deduped_rows, town.rows())
    rows_by_trip = group_by_keys(deduped_rows, "trip_id")
    assert rows_by_trip.keys() == group_by_keys(town.rows(), "trip_id").keys()
    for rows in rows_by_trip.values():
        arrival_times = sorted(row["received_at"] for row in rows)
        assert all(
            later - earlier >= timedelta(hours=48)
            for earlier, later in pairwise(arrival_times)
        )
