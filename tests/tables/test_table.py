from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from terrace.tables.definition import (
    AUTO_COMPACT,
    SIZED_WRITES,
    Definition,
    SchemaConflictError,
)
from terrace.tables.merge import upsert
from terrace.tables.table import MissingTableError, Table
from terrace.tables.versions import ConcurrentWriteError
from tests.support import (
    NAN,
    assert_rows_equal,
    with_failing_column,
    get_data_files,
    make_df,
    get_physical_plan,
    values,
    append_as_files,
)

SCHEMA = "id INT, name STRING"


def test_reading_missing_table_raises_and_new_table_is_empty(spark, table):
    with pytest.raises(MissingTableError):
        table.read()
    table.create(Definition(make_df(spark, SCHEMA, []).schema))
    assert table.read().dtypes == [("id", "int"), ("name", "string")]
    assert table.read().isEmpty()


def test_append_matches_columns_by_name_and_evolves_schema_without_rewrite(
    spark, table
):
    table.append(make_df(spark, SCHEMA, [(1, "a")]))
    files_before = get_data_files(table)
    table.append(make_df(spark, "fee DOUBLE, ID SMALLINT", [(0.5, 2)]))
    table.append(make_df(spark, "name STRING, id INT", [("c", 3)]))
    assert_rows_equal(
        Table(spark, table.path).read(),
        [(1, "a", None), (2, None, 0.5), (3, "c", None)],
    )
    assert files_before < get_data_files(table)


@pytest.mark.parametrize("write", [Table.append, Table.overwrite])
@pytest.mark.parametrize("schema", ["id STRING", "id BIGINT"])
def test_conflicting_column_type_is_rejected(spark, table, write, schema):
    table.create(Definition(make_df(spark, SCHEMA, []).schema))
    with pytest.raises(SchemaConflictError, match="'id' is INT"):
        write(table, make_df(spark, schema, [(None,)]))
    assert table.current().operation == "create"


def test_self_overwrite_preserves_reader_snapshot(spark, table):
    table.append(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    snapshot_df = table.read()
    table.overwrite(table.read().where("id = 2"))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([1, 2], [2])


@pytest.mark.parametrize("write", [Table.append, Table.overwrite])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(make_df(spark, SCHEMA, [(1, "a")]))
    new_df = make_df(spark, SCHEMA, [(2, "b")])
    with pytest.raises((PySparkException, Py4JJavaError), match="task lost"):
        write(table, new_df.union(with_failing_column(new_df.repartition(2), "name")))
    assert_rows_equal(Table(spark, table.path).read(), [(1, "a")])


def test_append_skips_already_committed_batch(spark, table):
    for batch_id, value in ((0, 1), (0, 2), (1, 3)):
        Table(spark, table.path).append(
            make_df(spark, "id INT", [(value,)]), progress={"feed": batch_id}
        )
    assert values(table.read(), "id") == [1, 3]


def test_concurrent_write_from_stale_version_fails(spark, table):
    table.append(make_df(spark, SCHEMA, [(1, "a")]))
    rewrite_scope = table.portion(lambda df: df)
    Table(spark, table.path).append(make_df(spark, SCHEMA, [(2, "b")]))
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(rewrite_scope, make_df(spark, SCHEMA, [(3, "c")]))
    assert values(table.read(), "id") == [1, 2]


def test_drop_resets_schema_progress_and_checkpoint(spark, table):
    table.append(make_df(spark, SCHEMA, [(1, "a")]), progress={"feed": 5})
    checkpoint = table.checkpoint_path("feed")
    table.drop()
    assert not table.exists() and table.checkpoint_path("feed") != checkpoint
    table.append(make_df(spark, "id STRING", [("new",)]), progress={"feed": 0})
    assert_rows_equal(table.read(), [("new",)])


def test_arbitrary_strings_round_trip_as_partition_values(spark, table):
    zips = [
        None,
        "",
        " ",
        "00501",
        "N/A",
        "n/a",
        "a=b%2F",
        "００５０１",
        "~",
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    expected = [
        (zip_code, date(2025, 1, 1) if row_id % 2 else None, row_id)
        for row_id, zip_code in enumerate(zips)
    ]
    df = make_df(spark, "zip STRING, day DATE, id INT", expected)
    table.overwrite(df, definition=Definition(df.schema, ("zip", "day")))
    assert_rows_equal(table.read(), expected)
    assert [
        values(table.read().where(f"zip = '{zip_code}'"), "id")
        for zip_code in ("", "00501")
    ] == [[1], [3]]
    scans = [
        line
        for line in get_physical_plan(table.read().where("zip = '00501'")).splitlines()
        if "PartitionFilters" in line
    ]
    assert "= 00501" in scans[0]


def test_unused_folders_excludes_retained_versions(spark, table):
    for row_id in range(3):
        table.overwrite(make_df(spark, "id INT", [(row_id,)]))
    [oldest_folder] = table.unused_folders(keep_versions=2)
    assert_rows_equal(spark.read.parquet(oldest_folder), [(0,)])
    assert values(table.history(), "operation") == ["overwrite"] * 3


def test_remove_unused_deletes_own_folders_and_only_reports_those_from_earlier_runs(
    spark, table
):
    Table(spark, table.path).overwrite(make_df(spark, "id INT", [(0,)]))
    for row_id in (1, 2, 3):
        table.overwrite(make_df(spark, "id INT", [(row_id,)]))
    [earlier_run_folder] = table.remove_unused(keep_versions=2)
    assert table.unused_folders(keep_versions=2) == [earlier_run_folder]
    assert [
        values(df, "id")
        for df in (spark.read.parquet(earlier_run_folder), table.read(table.version(3)))
    ] == [[0], [2]]


def test_read_matching_prunes_partitions_by_batch_keys(spark, table):
    df = make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, ""), (4, None)])
    table.overwrite(df, definition=Definition(df.schema, ("name",)))
    batch_df = make_df(spark, "name STRING", [("a",), ("",), (None,)])
    assert values(table.read_matching(batch_df, ["name"]), "id") == [1, 3, 4]


def test_published_view_reflects_every_write_and_reads_table_files(spark, table):
    def assert_view_is_current():
        view_df = spark.newSession().read.table("published")
        assert view_df.dtypes == table.read().dtypes and set(
            view_df.inputFiles()
        ) == get_data_files(table)
        assert_rows_equal(view_df, table.read())

    df = make_df(
        spark,
        "id BIGINT, name STRING, fee DOUBLE",
        [(1, "00501", 0.5), (None, "", 1.5)],
    )
    table.create(Definition(df.schema, ("id", "name")))
    table.publish_as("default.published")
    assert_view_is_current()
    table.append(df)
    table.append(make_df(spark, "name STRING, tip DOUBLE", [("b", 2.0)]))
    assert_view_is_current()
    upsert(table, make_df(spark, "name STRING, tip DOUBLE", [("", 3.0)]), ["name"])
    assert_view_is_current()
    table.overwrite(df.where("id = 1"))
    assert_view_is_current()
    table.drop()
    assert not spark.catalog.tableExists("published")


def test_compaction_combines_small_files_and_preserves_rows(table):
    rows_by_file = [[(1, NAN), (1, NAN)], [(None, None)], [(2, 0.5)]]
    append_as_files(table, "id INT, fare DOUBLE", *rows_by_file)
    snapshot_df = table.read()
    report = table.compact()
    assert (report.files_before, report.files_after) == (
        3,
        1,
    ) and report.bytes_after < report.bytes_before
    assert_rows_equal(table.read(), [row for rows in rows_by_file for row in rows])
    assert snapshot_df.count() == 4
    compacted_version = table.current()
    assert table.compact().files_after == 1 and table.current() == compacted_version


def test_compaction_skips_large_files(spark, table):
    table.append(spark.range(0, 50_000, 1, 1).selectExpr("xxhash64(id) AS id"))
    large_files = get_data_files(table)
    append_as_files(table, "id BIGINT", [(1,)], [(2,)])
    assert table.compact(100_000).files_after == 2
    assert large_files < get_data_files(table)


def test_compaction_works_within_each_partition(spark, table):
    table.create(Definition(make_df(spark, SCHEMA, []).schema, ("name",)))
    for rows in ([(1, "a"), (2, "b")], [(3, "a")]):
        table.append(make_df(spark, SCHEMA, rows))
    partition_b_files = {path for path in get_data_files(table) if "name_key=b" in path}
    assert table.compact().files_after == 2 and partition_b_files < get_data_files(
        table
    )
    assert_rows_equal(table.read(), [(1, "a"), (2, "b"), (3, "a")])


@pytest.mark.parametrize("switch", [SIZED_WRITES, AUTO_COMPACT])
def test_table_property_combines_small_files_automatically(spark, table, switch):
    df = spark.range(0, 40, 1, 40)
    table.overwrite(df, definition=Definition(df.schema, properties={switch: "true"}))
    assert table.usage()[0] == 1
    assert values(table.read(), "id") == list(range(40))


def test_sized_write_coalesces_small_tasks_and_splits_skewed_partition(spark, store):
    df = spark.range(0, 200_000, 1, 16).selectExpr("xxhash64(id) AS id", "'hot' AS zip")
    store.table("joined").append(df, file_bytes=64_000_000)
    store.table("split").overwrite(
        df, definition=Definition(df.schema, ("zip",)), file_bytes=200_000
    )
    assert store.table("joined").usage()[0] == 1
    assert store.table("split").usage()[0] >= 4
