from pyspark.sql.functions import spark_partition_id

from terrace.functions.utc import utc_date
from terrace.sources.landing import read_landing, find_unreadable_files
from terrace.sources.replay import (
    land_in_batches,
    restore_files,
    split_by_time,
    repartition_by_day,
    with_archived_names,
)
from tests.support import assert_rows_equal, make_df, hour, trip, trips, values


def test_row_at_cutoff_goes_to_later_batch(spark):
    df = trips(spark, *(trip(i, received_at=hour(i)) for i in range(5)))
    assert [
        values(batch, "record_id") for batch in split_by_time(df, [hour(1), hour(3)])
    ] == [[0], [1, 2], [3, 4]]


def test_batches_land_one_at_a_time_in_given_order_including_empty_batches(
    spark, tmp_path
):
    records = [trip(i, received_at=hour(i)) for i in (0, 3, 4)]
    batches = land_in_batches(
        trips(spark, *records), [hour(1), hour(3)], (3, 2, 1), str(tmp_path / "landing")
    )
    for landing_dir, expected in zip(
        batches, (records[1:], records[1:], records), strict=True
    ):
        assert_rows_equal(spark.read.parquet(landing_dir), expected)


def test_repartition_by_day_separates_days_and_splits_skewed_days(spark):
    df = spark.range(0, 120, 1, 4).selectExpr(
        "timestamp_seconds(IF(id < 100, 0, id % 2 + 1) * 86400) AS received_at"
    )
    partitions_df = (
        repartition_by_day(df, rows_per_task=50)
        .select(spark_partition_id(), utc_date("received_at"))
        .distinct()
    )
    assert [
        (partition, day.day)
        for partition, day in sorted(partitions_df.collect(), key=lambda row: row[::-1])
    ] == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_restored_files_round_trip_without_path_traversal(spark, tmp_path):
    archive = [
        (1, "a.csv", "é\r\n"),
        (2, "a.csv", "b"),
        (3, "../_x y.JSON", "[]"),
        (4, "none.csv", ""),
    ]
    landing_dir = str(tmp_path / "landing area")
    restore_files(
        make_df(spark, "file_id BIGINT, file_name STRING, content STRING", archive),
        landing_dir,
    )
    assert_rows_equal(
        read_landing(spark, landing_dir),
        [("1_a.csv", "é\r\n"), ("2_a.csv", "b"), ("3_..-_x-y.JSON", "[]")],
    )
    assert values(find_unreadable_files(spark, landing_dir), "file_name") == [
        "4_none.csv"
    ]


def test_rejected_files_are_reported_with_original_names(spark, tmp_path):
    names = ["März trips (1).csv", "long" * 100 + ".json"]
    files = [(*file, "") for file in enumerate(names)]
    archive_df = make_df(
        spark, "file_id BIGINT, file_name STRING, content STRING", files
    )
    restore_files(archive_df, str(tmp_path))
    report_df = with_archived_names(
        find_unreadable_files(spark, str(tmp_path)), archive_df
    )
    assert_rows_equal(report_df, [(*file, "empty") for file in enumerate(names)])
