from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from terrace.plans.full_refresh import refresh_layers
from terrace.plans.incremental_run import update_layers
from terrace.plans.layers import layer_ddl, layer_definitions
from terrace.tables.ddl import create_statement, execute_ddl
from terrace.tables.definition import Definition
from terrace.tables.folders import scratch_folder
from tests.support import assert_rows_equal, make_df, trip, trips


def test_layer_ddl_creates_declared_tables_and_is_idempotent(spark, store):
    execute_ddl(store, *layer_ddl())
    initial_versions = {name: store.table(name).current() for name in store.names()}
    execute_ddl(store, *layer_ddl())
    assert list(initial_versions) == ["bronze", "gold", "silver"]
    for name, version in initial_versions.items():
        assert version.definition == layer_definitions()[name]
        assert version == store.table(name).current()
    assert (
        not spark.catalog.listDatabases("terrace_ddl_*")
        and spark.catalog.currentDatabase() == "default"
    )


def test_definition_round_trips_through_ddl(spark, store):
    schema = make_df(
        spark, "`fare.usd` DECIMAL(9, 2), stops ARRAY<STRING>, day DATE", []
    ).schema
    definition = Definition(
        schema, ("day",), "It's a \\ comment", {"owner's note": "${unset}"}
    )
    execute_ddl(store, create_statement("trips", definition))
    assert store.table("trips").current().definition == definition


def test_ddl_alters_and_drops_populated_table(spark, store):
    store.table("trips").append(make_df(spark, "id INT", [(1,)]))
    execute_ddl(store, "ALTER TABLE trips ADD COLUMNS (tip DOUBLE)")
    assert_rows_equal(store.read("trips"), [(1, None)])
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        execute_ddl(store, "CREATE TABLE trips (id INT) USING parquet")
    execute_ddl(store, "DROP TABLE trips", "DROP TABLE IF EXISTS trips")
    assert store.names() == []


@pytest.mark.parametrize(
    "statement",
    [
        "ALTER TABLE a RENAME TO b",
        "CREATE TABLE b USING parquet AS SELECT 1 AS id",
        "TRUNCATE TABLE a",
        "ALTER TABLE a SET LOCATION 'elsewhere'",
    ],
)
def test_ddl_that_moves_or_writes_data_is_rejected(spark, store, statement):
    store.table("a").create(Definition(spark.range(1).schema))
    with pytest.raises(ValueError, match="write"):
        execute_ddl(store, statement)
    assert store.names() == ["a"]


def test_tables_are_listed_by_pattern_and_dropping_missing_table_is_noop(spark, store):
    for name in ("Gold_2024", "gold_2025", "silver"):
        store.table(name).create(Definition(spark.range(1).schema))
    store.drop("gold_2025")
    store.drop("never_there")
    assert (store.names("GOLD*"), store.names("*24|s*")) == (
        ["gold_2024"],
        ["gold_2024", "silver"],
    )


def test_published_layers_stay_current_in_catalog(spark, store, schema):
    refresh_layers(trips(spark, trip(1)), store)
    store.publish(schema.name)
    update_layers(trips(spark, trip(1), trip(2)), store)
    assert schema.names() == ["bronze", "gold", "reporting", "silver"]
    assert_rows_equal(
        spark.sql(f"SELECT total_trips FROM {schema.name}.reporting"), [(2,)]
    )


def test_path_traversal_in_table_name_is_rejected(store):
    with pytest.raises(ValueError, match="table name"):
        store.table("../other")


def test_sql_resolves_store_tables_and_preserves_session_temp_views(spark, store):
    store.table("fares").append(spark.range(5))
    spark.range(1).createTempView("fares")
    assert_rows_equal(
        store.sql("SELECT count(*) FROM Fares WHERE id > :least", {"least": 1}), [(3,)]
    )
    assert spark.table("fares").count() == 1
    spark.catalog.dropTempView("fares")


def test_scratch_folder_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    with scratch_folder(spark, "test") as folder:
        spark.range(1).write.parquet(folder)
        assert Path(folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(folder).exists() and Path(folder).parent.exists()
