"""Tests for writes to catalog tables, as seen by plain Spark readers that do not use this library."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from terrace.plans.corrections import merge_batch_into_layers
from terrace.plans.layers import layer_definitions
from terrace.plans.loads import load_new_rows
from terrace.tables.definition import Definition, SchemaConflictError
from terrace.tables.merge import upsert
from terrace.tables.writers import write_bronze, write_table
from tests.support import (
    assert_rows_equal,
    with_failing_column,
    get_data_files,
    make_df,
    hour,
    trip,
    trips,
    values,
)

SCHEMA = "id STRING, fare DOUBLE, zip STRING"


def test_read_by_name_reflects_append_merge_and_overwrite(spark, schema):
    name = f"{schema.name}.trips"
    write_table(make_df(spark, SCHEMA, [("a", 1.0, "x")]), name)
    write_table(make_df(spark, "tip DOUBLE, ID STRING", [(0.5, "b")]), name)
    assert_rows_equal(
        spark.read.table(name), [("a", 1.0, "x", None), ("b", None, None, 0.5)]
    )
    write_table(
        make_df(spark, SCHEMA, [("b", 2.0, "y"), ("c", 3.0, "y")]),
        name,
        "merge",
        ["id"],
    )
    write_bronze(
        make_df(spark, SCHEMA, [("c", 0.0, "z"), ("d", 4.0, "z")]),
        name,
        "merge",
        ["id"],
    )
    assert values(spark.read.table(name), "fare") == [1.0, 2.0, 3.0, 4.0]
    write_table(spark.read.table(name).where("id = 'b'"), name, "overwrite")
    assert_rows_equal(spark.read.table(name), [("b", 2.0, "y", 0.5)])


def test_failed_overwrite_leaves_table_unchanged(spark, schema):
    table = schema.table("trips")
    table.append(make_df(spark, SCHEMA, [("a", 1.0, "x")]))
    with pytest.raises((PySparkException, Py4JJavaError), match="task lost"):
        table.overwrite(with_failing_column(table.read(), "zip"))
    assert_rows_equal(table.read(), [("a", 1.0, "x")])


@pytest.mark.parametrize("creator", ["plain SQL", "this library"])
def test_merge_rewrites_only_affected_partitions(spark, schema, creator):
    table = schema.table("trips")
    if creator == "plain SQL":
        spark.sql(
            f"CREATE TABLE {table.name} ({SCHEMA}) USING parquet PARTITIONED BY (zip)"
        )
    else:
        table.create(Definition(make_df(spark, SCHEMA, []).schema, ("zip",)))
    table.append(
        make_df(
            spark,
            SCHEMA,
            [
                ("a", 1.0, "N/A 1"),
                ("b", 1.0, None),
                ("c", 1.0, "00501"),
                ("d", 1.0, "old"),
            ],
        )
    )
    files_before = get_data_files(table)
    updates = [
        ("a", 2.0, "N/A 1"),
        ("b", 2.0, None),
        ("d", 2.0, "00501"),
        ("e", 2.0, "new"),
    ]
    upsert(table, make_df(spark, SCHEMA, updates), ["id"])
    assert_rows_equal(
        spark.read.table(table.name).select("id", "fare", "zip"),
        [*updates, ("c", 1.0, "00501")],
    )
    [unchanged_file] = files_before & get_data_files(table)
    assert "=00501/" in unchanged_file


def test_watermark_reflects_external_writes_and_unknown_columns_are_rejected(
    spark, schema
):
    name = f"{schema.name}.events"
    source_df = make_df(
        spark, "id INT, at TIMESTAMP", [(n, hour(n)) for n in (1, 2, 3, 3)]
    )
    load_new_rows(source_df.where("id = 1"), name, "at", ["id"])
    spark.newSession().sql(
        f"INSERT INTO {name} VALUES (0, TIMESTAMP '2025-01-10 02:00:00Z')"
    )
    load_new_rows(source_df, name, "at", ["id"])
    with pytest.raises(SchemaConflictError, match="extra"):
        load_new_rows(source_df.selectExpr("*", "1 AS extra"), name, "at", ["id"])
    assert values(spark.read.table(name), "id") == [0, 1, 3]


def test_catalog_layers_have_declared_columns_comments_and_properties(spark, schema):
    merge_batch_into_layers(trips(spark, trip(1)), schema)
    for name, expected in layer_definitions().items():
        actual = schema.table(name).definition()
        assert (actual.schema, actual.comment) == (expected.schema, expected.comment)
        assert actual.properties.items() >= expected.properties.items()


def test_rejects_progress_that_cannot_be_committed_with_data(spark, schema):
    with pytest.raises(ValueError, match="progress"):
        schema.table("trips").append(make_df(spark, SCHEMA, []), progress={"batch": 1})
    assert schema.names() == []
