from pathlib import Path

import pytest

from terrace.tables.definition import Definition, SchemaConflictError
from terrace.tables.writers import (
    TableExistsError,
    append_deduplicated,
    export_table,
    write_bronze,
    write_gold,
    write_reporting,
    write_silver,
    write_table,
)
from tests.support import assert_rows_equal, make_df, values

SCHEMA = "pickup_zip STRING, trips BIGINT"
EXISTING_ROWS = [("10001", 150), ("10002", 200)]
NEW_ROWS = [("10001", 160), ("10003", 100)]


@pytest.mark.parametrize(
    ("write", "arguments", "expected"),
    [
        (write_table, (), [100, 150, 160, 200]),
        (write_table, ("ignore",), [150, 200]),
        (write_bronze, ("merge", ["pickup_zip"]), [100, 150, 200]),
        (write_silver, ("merge", ["pickup_zip"]), [100, 160, 200]),
        (write_gold, (), [100, 160]),
        (write_reporting, (), [100, 160]),
        (write_reporting, ("merge",), [100, 160, 200]),
    ],
)
def test_each_writer_applies_its_write_mode_to_existing_rows(
    spark, table, write, arguments, expected
):
    write(make_df(spark, SCHEMA, EXISTING_ROWS), table, *arguments)
    write(make_df(spark, SCHEMA, NEW_ROWS), table, *arguments)
    assert values(table.read(), "trips") == expected


def test_error_mode_raises_even_if_existing_table_is_empty(spark, table):
    write_table(make_df(spark, SCHEMA, []), table, "error")
    with pytest.raises(TableExistsError):
        write_table(make_df(spark, SCHEMA, NEW_ROWS), table, "error")
    assert table.read().isEmpty()


@pytest.mark.parametrize("write", [write_table, write_bronze, write_silver, write_gold])
@pytest.mark.parametrize(
    ("mode", "complaint"), [("upsert", "unknown write mode"), ("merge", "keys must")]
)
def test_unknown_mode_and_merge_without_keys_are_rejected(
    spark, table, write, mode, complaint
):
    with pytest.raises(ValueError, match=complaint):
        write(make_df(spark, SCHEMA, NEW_ROWS), table, mode)
    assert not table.exists()


@pytest.mark.parametrize(("write", "rows"), [(write_bronze, 4), (write_silver, 2)])
def test_silver_deduplicates_by_key_and_bronze_keeps_duplicates(
    spark, table, write, rows
):
    write(make_df(spark, SCHEMA, EXISTING_ROWS * 2), table, keys=["pickup_zip"])
    assert table.read().count() == rows


def test_append_deduplicates_within_batch_only_and_rejects_new_columns(spark, table):
    batch_df = make_df(spark, SCHEMA, [(None, 1), (None, 2)])
    for _ in range(2):
        append_deduplicated(batch_df, table, ["pickup_zip"], ["trips"])
    with pytest.raises(SchemaConflictError, match="extra"):
        append_deduplicated(
            batch_df.selectExpr("*", "1 AS extra"), table, ["pickup_zip"]
        )
    assert_rows_equal(table.read(), [(None, 2), (None, 2)])


@pytest.mark.parametrize(
    "partition_by", [(), ("pickup_zip",)], ids=["whole table", "matching partitions"]
)
def test_deduplication_against_target_skips_existing_keys_including_null(
    spark, table, partition_by
):
    target_df = make_df(spark, SCHEMA, [*EXISTING_ROWS, (None, 1)])
    table.overwrite(target_df, definition=Definition(target_df.schema, partition_by))
    append_deduplicated(
        make_df(spark, SCHEMA, [*NEW_ROWS, (None, 2)]),
        table,
        ["pickup_zip"],
        against_target=True,
    )
    assert values(table.read(), "trips") == [1, 100, 150, 200]


def test_export_writes_plain_parquet_without_stale_partitions(spark, table):
    export_table(make_df(spark, SCHEMA, EXISTING_ROWS), table, ["pickup_zip"])
    folder = export_table(make_df(spark, SCHEMA, NEW_ROWS), table, ["pickup_zip"])
    assert sorted(entry.name for entry in Path(folder).iterdir()) == [
        "pickup_zip_key=10001",
        "pickup_zip_key=10003",
    ]
    assert_rows_equal(
        spark.read.parquet(folder).select("pickup_zip", "trips"), NEW_ROWS
    )


@pytest.mark.parametrize("partition_by", [["month"], ["pickup_zip", "trips"]])
def test_partitioning_by_unknown_or_all_columns_is_rejected(spark, table, partition_by):
    with pytest.raises(ValueError, match="partition"):
        export_table(make_df(spark, SCHEMA, EXISTING_ROWS), table, partition_by)


def test_latest_export_preserves_zips_when_read_by_table_name_or_path(spark, schema):
    zips = ["", None, "００４４１", "N/A", "n/a", "00501", " 501"]
    table_name = f"{schema.name}.export"
    expected = list(zip(zips, range(len(zips))))
    export_table(make_df(spark, SCHEMA, EXISTING_ROWS), table_name, ["pickup_zip"])
    folder = export_table(make_df(spark, SCHEMA, expected), table_name, ["pickup_zip"])
    for export_df in (
        spark.newSession().read.table(table_name),
        spark.read.parquet(folder),
    ):
        assert_rows_equal(export_df.select("pickup_zip", "trips"), expected)
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == len(
        zips
    ) and schema.names() == ["export"]
