import pytest
from pyspark.sql.functions import col, isnull, lit, sign

from terrace.operators import joins
from terrace.tables.definition import Definition
from terrace.tables.merge import (
    AmbiguousMergeError,
    insert_missing,
    replace_where,
    upsert,
)
from tests.support import (
    assert_rows_equal,
    get_data_files,
    make_df,
    hour,
    values,
    append_in_batches,
)

SCHEMA = "id STRING, fare DOUBLE, zip STRING"


@pytest.fixture(params=["broadcast", "joined"])
def either_join(request, monkeypatch):
    """Run a test twice: with the batch below and above the broadcast threshold."""
    if request.param == "joined":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.usefixtures("either_join")
def test_upsert_updates_matches_inserts_new_rows_and_skips_unaffected_folders(
    spark, table
):
    append_in_batches(
        table,
        SCHEMA,
        [("a", 1.0, "x"), ("a", 2.0, "x"), ("A", 3.0, "x")],
        [(None, 4.0, "x")],
    )
    files_before = get_data_files(table)
    unmatched = [
        (None, 6.0, "y"),
        (None, 7.0, "y"),
        ("new", 8.0, "y"),
        ("new", 8.0, "y"),
    ]
    upsert(table, make_df(spark, SCHEMA, [("a", None, "y"), *unmatched]), ["id"])
    assert_rows_equal(
        table.read(),
        [
            ("a", None, "y"),
            ("a", None, "y"),
            ("A", 3.0, "x"),
            (None, 4.0, "x"),
            *unmatched,
        ],
    )
    assert len(files_before & get_data_files(table)) == 1


@pytest.mark.usefixtures("either_join")
def test_null_safe_upsert_matches_null_keys(spark, table):
    table.append(
        make_df(spark, SCHEMA, [(None, 1.0, None), (None, 2.0, ""), ("", 3.0, None)])
    )
    upsert(
        table,
        make_df(spark, SCHEMA, [(None, 4.0, ""), ("", 5.0, "")]),
        ["zip", "id"],
        null_safe=True,
    )
    assert values(table.read(), "fare") == [1.0, 3.0, 4.0, 5.0]


@pytest.mark.usefixtures("either_join")
def test_upsert_handles_skewed_keys_on_both_sides(spark, table):
    table.append(
        spark.range(0, 30_000, 1, 4).selectExpr(
            "IF(id % 3 = 0, 0, id) AS id", "0 AS load"
        )
    )
    skewed_df = spark.range(20_000, 50_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, -1, id) AS id"
    )
    upsert(table, skewed_df.union(spark.range(1)).withColumn("load", lit(1)), ["id"])
    counts_df = table.read().groupBy(sign("id"), "load").count()
    assert_rows_equal(
        counts_df,
        [(-1.0, 1, 10_000), (0.0, 1, 10_000), (1.0, 0, 13_333), (1.0, 1, 20_000)],
    )


def test_upsert_updates_and_inserts_only_specified_columns(spark, table):
    table.append(make_df(spark, SCHEMA, [("a", 1.0, "x")]))
    source_df = make_df(
        spark, SCHEMA + ", note STRING", [("a", 2.0, "y", "-"), ("b", 3.0, "y", "-")]
    )
    upsert(table, source_df, ["id"], update=["fare"], insert=["id", "zip"])
    assert_rows_equal(table.read(), [("a", 2.0, "x"), ("b", None, "y")])


def test_upsert_accepts_column_subset_and_special_column_names(spark, table):
    table.append(
        make_df(
            spark,
            "`trip id` INT, `fare.usd` DOUBLE, source STRING, target INT",
            [(1, 1.0, "meter", 7)],
        )
    )
    upsert(
        table,
        make_df(spark, "`fare.usd` DOUBLE, `TRIP ID` INT", [(2.0, 1), (3.0, 2)]),
        ["trip id"],
    )
    assert_rows_equal(table.read(), [(1, 2.0, "meter", 7), (2, 3.0, None, None)])


@pytest.mark.usefixtures("either_join")
def test_update_condition_filters_updates_but_not_deletes(spark, table):
    table.append(make_df(spark, SCHEMA, [(key, 5.0, "x") for key in "abc"]))
    source_df = make_df(
        spark,
        SCHEMA,
        [("a", 4.0, "y"), ("b", 6.0, "y"), ("c", 4.0, None), ("d", 6.0, None)],
    )
    upsert(
        table,
        source_df,
        ["id"],
        only_when="source.fare > target.fare",
        delete_when=isnull("zip"),
    )
    assert_rows_equal(table.read(), [("a", 5.0, "x"), ("b", 6.0, "y")])


def test_nondeterministic_source_is_merged_consistently(spark, table):
    table.append(spark.range(0, 200, 2, 4).withColumn("load", lit(0)))
    random_offset = "int(double(reflect('java.lang.Math', 'random')) < 0.5)"
    upsert(
        table,
        spark.range(0, 200, 2).selectExpr(f"id + {random_offset} AS id", "1 AS load"),
        ["id"],
    )
    assert table.read().where("load = 1").count() == 100
    assert table.read().count() == table.read().select("id").distinct().count()


def test_ambiguous_merge_raises_with_duplicate_keys(spark, table):
    table.append(
        make_df(spark, SCHEMA, [("a", 1.0, "x"), ("b", 1.0, "x"), (None, 1.0, "x")])
    )
    version_before = table.current()
    with pytest.raises(AmbiguousMergeError) as exc_info:
        upsert(
            table,
            make_df(
                spark,
                SCHEMA,
                [(key, 2.0, "y") for key in ("a", "a", "b", "c", "c", None, None)],
            ),
            ["id"],
        )
    assert_rows_equal(exc_info.value.keys, [("a", 2, 1)])
    assert table.current() == version_before


@pytest.mark.parametrize(
    "arguments",
    [
        {"keys": []},
        {"keys": "id"},
        {"keys": ["zip"]},
        {"keys": ["tip"], "update": [], "insert": []},
        {"keys": ["id"], "update": ["zip"], "insert": []},
        {"keys": ["id"], "update": [], "insert": ["tip"]},
    ],
)
def test_invalid_keys_and_columns_are_rejected_before_writing(spark, table, arguments):
    table.create(Definition(make_df(spark, SCHEMA, []).schema))
    with pytest.raises(ValueError, match="keys must|lacks the columns"):
        upsert(
            table, make_df(spark, "id STRING, tip DOUBLE", [("a", 1.0)]), **arguments
        )
    assert table.current().operation == "create"


def test_upsert_creates_missing_target_and_skips_retried_or_empty_batches(spark, table):
    upsert(
        table, make_df(spark, SCHEMA, [(None, 1.0, "x")]), ["id"], progress={"batch": 1}
    )
    first_version = table.current()
    upsert(
        table, make_df(spark, SCHEMA, [(None, 1.0, "x")]), ["id"], progress={"batch": 1}
    )
    upsert(table, make_df(spark, SCHEMA, []), ["id"])
    assert table.current() == first_version and table.read().count() == 1


def test_moving_row_between_partitions_does_not_rewrite_other_files(spark, table):
    df = make_df(spark, SCHEMA, [("a", 1.0, "N/A 1"), ("b", 1.0, ""), ("c", 1.0, None)])
    table.overwrite(df, definition=Definition(df.schema, ("zip",)))
    files_before = get_data_files(table)
    upsert(table, make_df(spark, SCHEMA, [("a", 2.0, "")]), ["id"])
    assert_rows_equal(table.read(), [("a", 2.0, ""), ("b", 1.0, ""), ("c", 1.0, None)])
    assert len(files_before & get_data_files(table)) == 2


@pytest.mark.usefixtures("either_join")
def test_each_single_day_batch_rewrites_only_its_partition(spark, table):
    schema = "id INT, at TIMESTAMP, load INT"
    df = make_df(
        spark, schema, [(row_id, hour(12 * row_id), 0) for row_id in range(10)]
    )
    table.overwrite(df, definition=Definition(df.schema, ("at",)))
    for row_id in (0, 2, 4):
        files_before = get_data_files(table)
        upsert(table, make_df(spark, schema, [(row_id, hour(12 * row_id), 1)]), ["id"])
        [replaced_file] = files_before - get_data_files(table)
        assert f"/at_day=2025-01-{10 + row_id // 2}/" in replaced_file
    assert_rows_equal(
        table.read(),
        [(row_id, hour(12 * row_id), int(row_id in (0, 2, 4))) for row_id in range(10)],
    )


@pytest.mark.parametrize(
    "partition_by", [(), ("id",)], ids=["whole table", "matching partitions"]
)
def test_insert_missing_preserves_existing_rows_and_source_duplicates(
    spark, table, partition_by
):
    existing_rows = [("a", 1.0, "x"), ("a", 1.0, "x"), ("", 1.0, "x"), (None, 1.0, "x")]
    df = make_df(spark, SCHEMA, existing_rows)
    table.overwrite(df, definition=Definition(df.schema, partition_by))
    files_before = get_data_files(table)
    insert_missing(
        table,
        make_df(spark, SCHEMA, [(key, 2.0, "y") for key in ("a", "", None, "A", "A")]),
        ["id"],
    )
    assert_rows_equal(
        table.read(),
        [*existing_rows, (None, 2.0, "y"), ("A", 2.0, "y"), ("A", 2.0, "y")],
    )
    assert files_before < get_data_files(table)


def test_replace_where_removes_stale_rows_and_ignores_source_rows_outside_predicate(
    spark, table
):
    append_in_batches(
        table, SCHEMA, [("a", 1.0, "x"), ("b", 1.0, None)], [("c", 1.0, "y")]
    )
    replace_where(
        table,
        make_df(spark, SCHEMA, [("d", 2.0, "x"), ("e", 2.0, "y")]),
        col("zip") == "x",
    )
    assert values(table.read(), "id") == ["b", "c", "d"]
