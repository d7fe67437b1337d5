"""Merging a multi-file broadcast batch must not run every file's join in one task and inflate its memory."""

import pytest

from terrace.jobs.common import write_partitioned
from terrace.session import temporary_settings
from terrace.tables.merge import upsert
from tests.costs import costs_of, wide_rows
from tests.support import assert_rows_equal


@pytest.fixture
def stored(spark):
    return wide_rows(spark, 0, 400)


@pytest.fixture
def batch(spark):
    """Return updates for the last 100 existing rows, and 100 new rows."""
    return wide_rows(spark, 300, 500, load=1)


@pytest.fixture
def assert_even_memory(spark, store, stored):
    """Return a helper that merges a batch from 1 file and from 16 files, then compares peak task memory."""

    def check_peak_memory(batch, keys, expected, *, by_day=True, **upsert_kwargs):
        peak_memory = {}
        for num_files in (1, 16):
            target = store.table(f"target_{num_files}")
            source = store.table(f"source_{num_files}")
            source.overwrite(batch.repartition(num_files))
            if by_day:
                write_partitioned(target, stored, "at")
            else:
                target.overwrite(stored.coalesce(1))
            with temporary_settings(
                spark, {"spark.sql.files.minPartitionNum": 16}
            ), costs_of(spark) as metrics:
                upsert(target, source.read(), keys, is_stored=True, **upsert_kwargs)
            assert_rows_equal(target.read(), expected)
            peak_memory[num_files] = metrics.most_task_memory
        assert 0 < peak_memory[16] < 1.5 * peak_memory[1]
        return target

    return check_peak_memory


def test_partitioned_merge(stored, batch, assert_even_memory):
    assert_even_memory(batch, ["id"], stored.where("id < 300").union(batch))


def test_unpartitioned_merge_adds_one_file(stored, batch, assert_even_memory):
    target = assert_even_memory(
        batch, ["id"], stored.where("id < 300").union(batch), by_day=False
    )
    assert target.usage()[0] == 2


def test_merge_with_column_subset(stored, batch, assert_even_memory):
    updated_df = stored.selectExpr("id", "at", "text", "int(id >= 300) AS load")
    inserted_df = batch.where("id >= 400").select("id", "load")
    expected = updated_df.unionByName(inserted_df, allowMissingColumns=True)
    assert_even_memory(batch, ["id"], expected, update=["load"], insert=["id", "load"])


def test_insert_only_merge_on_string_key(stored, batch, assert_even_memory):
    assert_even_memory(
        batch.union(stored.where("id = 0")), ["text"], stored.union(batch)
    )


def test_merge_on_composite_key(stored, batch, assert_even_memory):
    assert_even_memory(batch, ["at", "id"], stored.where("id < 300").union(batch))
