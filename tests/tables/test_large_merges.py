"""For batches too large to broadcast, merge cost scales with the changed rows rather than the table size."""

import pytest
from pyspark.sql.functions import explode, expr, lit, timestamp_seconds

from terrace.jobs.common import write_partitioned
from terrace.operators import joins, positions
from terrace.session import temporary_settings
from terrace.tables.merge import upsert
from tests.costs import costs_of, wide_rows
from tests.support import assert_rows_equal

NUM_ROWS = 4_000
TABLE_BYTES = 1_024 * NUM_ROWS


@pytest.fixture(autouse=True)
def large_batches(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def stored(spark, table):
    return write_partitioned(table, wide_rows(spark, 0, NUM_ROWS), "at")


@pytest.fixture
def batch(spark):
    """Return updates for 80 existing rows, spread across all day partitions, and 10 new rows."""
    return wide_rows(spark, 0, NUM_ROWS + 500, 50, load=1)


def test_unmatched_target_rows_are_not_shuffled(spark, stored, batch):
    expected = stored.read().where("id % 50 <> 0").union(batch)
    with costs_of(spark) as metrics:
        upsert(stored, batch, ["id"], only_when="source.load > target.load")
    assert_rows_equal(stored.read(), expected)
    assert 0 < metrics.shuffled_bytes < TABLE_BYTES / 4


def test_merge_is_correct_when_row_positions_cannot_be_broadcast(
    stored, batch, monkeypatch
):
    monkeypatch.setattr(positions, "MAX_BLOCKS", 0)
    expected = stored.read().where("id % 50 <> 0").union(batch)
    upsert(stored, batch, ["id"])
    assert_rows_equal(stored.read(), expected)


def test_partitioned_write_respects_advisory_partition_size(spark, table):
    df = wide_rows(spark, 0, NUM_ROWS).withColumn("day", lit(1))
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": TABLE_BYTES // 4}
    ):
        write_partitioned(table, df, "day")
    assert table.usage()[0] == 4


def test_moving_rows_between_partitions_does_not_shuffle_old_partition(
    spark, stored, batch
):
    move_condition = "id % 50 = 0 AND at = timestamp_seconds(0)"
    moved_df = batch.where(move_condition).withColumn(
        "at", timestamp_seconds(lit(86_400))
    )
    expected = stored.read().where(f"NOT ({move_condition})").union(moved_df)
    folders_before = set(stored.current().folders)
    with costs_of(spark) as metrics:
        upsert(stored, moved_df, ["id"])
    assert_rows_equal(stored.read(), expected)
    [replaced_folder] = folders_before - set(stored.current().folders)
    assert replaced_folder.endswith("at_day=1970-01-01")
    assert metrics.shuffled_bytes < TABLE_BYTES / 8


def test_partial_update_applies_to_duplicate_keys_without_shuffling_target(
    spark, stored, batch
):
    stored.append(wide_rows(spark, 0, 100))
    updated_df = stored.read().withColumn("load", expr("int(id % 50 = 0)"))
    expected = updated_df.unionByName(
        batch.where(f"id >= {NUM_ROWS}").select("id", "load"), allowMissingColumns=True
    )
    with costs_of(spark) as metrics:
        upsert(stored, batch, ["id"], update=["load"], insert=["id", "load"])
    assert_rows_equal(stored.read(), expected)
    assert metrics.shuffled_bytes < TABLE_BYTES / 4


def test_delete_by_key_does_not_shuffle_target(spark, stored, batch):
    expected = stored.read().where("id % 50 <> 0")
    with costs_of(spark) as metrics:
        upsert(stored, batch.select("id"), ["id"], delete_when=True, is_stored=True)
    assert_rows_equal(stored.read(), expected)
    assert metrics.shuffled_bytes < TABLE_BYTES / 4


@pytest.mark.parametrize("null_safe", [False, True])
def test_partial_composite_key_matches_are_not_shuffled(spark, table, null_safe):
    target_df = wide_rows(spark, 0, NUM_ROWS).withColumns(
        {"vendor": expr("nullif(id % 100, 0)"), "id": expr("7L")}
    )
    source_df = wide_rows(spark, 7, 8, load=1).withColumn(
        "vendor", explode(expr("array(NULL, 1L, 100L)"))
    )
    write_partitioned(table, target_df, "at")
    with costs_of(spark) as metrics:
        upsert(table, source_df, ["vendor", "id"], null_safe=null_safe)
    changed_counts_df = table.read().where("load = 1").groupBy("vendor").count()
    assert_rows_equal(
        changed_counts_df, [(None, 40 if null_safe else 1), (1, 40), (100, 1)]
    )
    assert table.read().where("load = 0").count() == NUM_ROWS - (
        80 if null_safe else 40
    )
    assert metrics.shuffled_bytes < TABLE_BYTES / 4


def test_merge_into_catalog_table_does_not_shuffle_target(spark, schema, batch):
    table = write_partitioned(
        schema.table("trips"), wide_rows(spark, 0, NUM_ROWS), "at"
    )
    with costs_of(spark) as metrics:
        upsert(table.name, batch, ["id"])
    result_df = spark.sql(f"SELECT id, at, text, load FROM {table.name}")
    assert_rows_equal(
        result_df, wide_rows(spark, 0, NUM_ROWS).where("id % 50 <> 0").union(batch)
    )
    assert metrics.shuffled_bytes < TABLE_BYTES / 4


def test_deletes_and_skipped_updates_do_not_shuffle_target(spark, stored, batch):
    skip_condition = f"id % 100 = 50 AND id < {NUM_ROWS // 2}"
    unchanged_df = stored.read().where(f"id % 50 <> 0 OR {skip_condition}")
    expected = unchanged_df.union(
        batch.where(f"id % 100 <> 0 AND NOT ({skip_condition})")
    )
    with costs_of(spark) as metrics:
        upsert(
            stored,
            batch,
            ["id"],
            only_when=f"target.id >= {NUM_ROWS // 2}",
            delete_when=expr("id % 100 = 0"),
        )
    assert_rows_equal(stored.read(), expected)
    assert metrics.shuffled_bytes < TABLE_BYTES / 4


def test_insert_heavy_batch_is_shuffled_once(spark, stored):
    source_df = wide_rows(spark, NUM_ROWS - 50, 2 * NUM_ROWS - 50, load=1)
    expected = stored.read().where(f"id < {NUM_ROWS - 50}").union(source_df)
    with costs_of(spark) as metrics, temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        upsert(stored, source_df, ["id"], progress={"batch": 2})
    assert_rows_equal(stored.read(), expected)
    assert stored.has_reached({"batch": 2})
    assert metrics.shuffled_bytes < 1.5 * TABLE_BYTES


def test_merge_keeps_null_keys_from_both_sides_and_adds_one_file_per_partition(
    spark, table, batch
):
    nullable_key_exprs = {"id": expr("IF(id % 3 = 0, NULL, id)")}
    target_df = wide_rows(spark, 0, NUM_ROWS).withColumns(nullable_key_exprs)
    source_df = batch.withColumns(nullable_key_exprs)
    write_partitioned(table, target_df, "at")
    with costs_of(spark) as metrics:
        upsert(table, source_df, ["id"])
    assert_rows_equal(
        table.read(), target_df.where("id IS NULL OR id % 50 <> 0").union(source_df)
    )
    assert table.usage()[0] == 2 * 4
    assert metrics.shuffled_bytes < TABLE_BYTES / 4
