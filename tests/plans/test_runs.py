"""End-to-end tests of pipeline runs from source to reporting."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from terrace.jobs.recovery import (
    RunStoppedError,
    FaultInjectingStore,
    FailAfterWriteTable,
    FailDuringWriteTable,
)
from terrace.operators.expectations import DROP, Expectation
from terrace.plans.corrections import merge_batch_into_layers
from terrace.plans.datasets import Dataset, topological_order, refresh_datasets
from terrace.plans.full_refresh import refresh_layers
from terrace.plans.incremental_run import update_layers
from terrace.plans.layers import layer_definitions
from terrace.plans.run_log import expectation_history
from terrace.plans.sql_run import refresh_layers_in_sql
from terrace.tables.store import Store
from tests import brute_force
from tests.support import (
    NAN,
    assert_rows_equal,
    with_failing_column,
    hour,
    trip,
    trips,
    values,
    get_table_versions,
)

FIRST_BATCH = [
    trip(1),
    trip(1),
    trip(2, fare_amount=0.0),
    trip(3, pickup_zip=None),
    trip(4, pickup_zip="", fare_amount=NAN),
]
SECOND_BATCH = [
    trip(5, trip_id="T1", fare_amount=99.0),
    trip(6, trip_id="T2"),
    trip(7, pickup_zip="00777"),
]


def assert_reporting_matches(store, rows):
    assert_rows_equal(
        store.read("reporting").drop("last_updated"), brute_force.gold(rows)
    )


def test_repeated_full_refresh_produces_same_rows_in_declared_tables(spark, store):
    for _ in range(2):
        refresh_layers(trips(spark, *FIRST_BATCH), store, hour(9))
    assert {
        name: store.table(name).current().definition for name in store.names()
    } == layer_definitions()
    assert values(store.read("bronze"), "ingestion_timestamp") == [hour(9)] * 5
    assert values(store.read("silver"), "record_id") == [1, 1, 4]
    assert_reporting_matches(store, FIRST_BATCH)
    counts_df = expectation_history(store.table("silver")).select(
        "run_time", "expectation", "failed_rows"
    )
    expected_failures = {"valid_fare": 1, "valid_distance": 0, "has_pickup_zip": 1}
    assert_rows_equal(
        counts_df, [(hour(9), *failure) for failure in expected_failures.items()] * 2
    )


def test_sql_refresh_applies_table_prefix_and_keeps_null_zone(spark, store):
    refresh_layers_in_sql(trips(spark, *FIRST_BATCH), store, prefix="taxi_")
    assert store.names() == ["taxi_bronze", "taxi_gold", "taxi_silver"]
    assert values(store.read("taxi_gold"), "pickup_zip") == [None, "", "00501"]


def test_incremental_runs_keep_first_valid_row_per_trip_and_skip_writes_without_new_data(
    spark, store
):
    update_layers(trips(spark, *FIRST_BATCH), store, hour(1))
    update_layers(trips(spark, *FIRST_BATCH, *SECOND_BATCH), store, hour(2))
    assert store.read("bronze").count() == len(FIRST_BATCH) + len(SECOND_BATCH)
    expected = {1: hour(1), 4: hour(1), 6: hour(2), 7: hour(2)}
    assert_rows_equal(
        store.read("silver").select("record_id", "updated_at"), expected.items()
    )
    assert_reporting_matches(
        store,
        [
            row
            for row in brute_force.records(FIRST_BATCH + SECOND_BATCH)
            if row["record_id"] in expected
        ],
    )

    versions_before = get_table_versions(store)
    update_layers(trips(spark, *FIRST_BATCH, *SECOND_BATCH), store, hour(3))
    assert get_table_versions(store) == versions_before


def test_incremental_run_resumes_from_full_refresh_without_rewriting_silver(
    spark, store
):
    refresh_layers(trips(spark, *FIRST_BATCH), store, hour(1))
    store.table("bronze").compact()
    update_layers(trips(spark, *FIRST_BATCH, *SECOND_BATCH), store, hour(2), keys=())
    assert values(store.read("silver"), "updated_at") == [hour(1)] * 3 + [hour(2)] * 3
    assert_reporting_matches(store, FIRST_BATCH + SECOND_BATCH)


@pytest.mark.parametrize("stop", [FailDuringWriteTable, FailAfterWriteTable])
def test_run_recovers_from_failure_at_each_table_without_data_loss_or_duplicates(
    spark, store, stop
):
    update_layers(trips(spark, *FIRST_BATCH), store, keys=())
    source_df = trips(spark, *FIRST_BATCH, *SECOND_BATCH)
    for name in ("bronze", "silver", "gold_totals", "gold", "reporting"):
        assert_reporting_matches(store, FIRST_BATCH)
        with pytest.raises(RunStoppedError):
            update_layers(
                source_df,
                FaultInjectingStore(Store(spark, store.root), name, stop),
                keys=(),
            )
    update_layers(source_df, Store(spark, store.root), keys=())
    assert (store.read("bronze").count(), store.read("silver").count()) == (8, 6)
    assert_reporting_matches(store, FIRST_BATCH + SECOND_BATCH)


def test_merge_with_batch_id_is_idempotent(spark, store):
    batch = [trip(1), trip(2, trip_id="T1", fare_amount=20.0), trip(3, trip_id=None)]
    for _ in range(2):
        merge_batch_into_layers(trips(spark, *batch), store, progress={"batch": 1})
    assert store.read("bronze").count() == 3
    assert_reporting_matches(store, batch[1:])
    assert_rows_equal(store.read("export"), store.read("reporting"))


def test_merge_without_keys_raises_before_writing(spark, store):
    with pytest.raises(ValueError, match="keys must"):
        merge_batch_into_layers(trips(spark, *FIRST_BATCH), store, keys=())
    assert store.names() == []


def declared(**dependencies):
    return [
        Dataset(name, tuple(inputs), lambda *dfs: dfs[0])
        for name, inputs in dependencies.items()
    ]


def test_only_changed_and_downstream_datasets_are_rebuilt_in_topological_order():
    datasets = declared(a="bc", b="c", c="d", d="", e="d")
    assert [dataset.name for dataset in topological_order(datasets, changed=["c"])] == [
        "c",
        "b",
        "a",
    ]


@pytest.mark.parametrize(
    ("datasets", "complaint"),
    [
        (declared(a="b", b="a", c=""), "cycle"),
        (declared(a="z"), "unknown"),
        (declared(a="") * 2, "same name"),
    ],
)
def test_invalid_dataset_declarations_raise_before_writing(store, datasets, complaint):
    with pytest.raises(ValueError, match=complaint):
        refresh_datasets(store, datasets)
    assert store.names() == []


def test_failed_dataset_keeps_existing_rows_and_blocks_downstream_datasets(
    spark, store
):
    def refresh(num_rows, transform):
        intermediate = Dataset(
            "b",
            ("a",),
            transform,
            expectations=[Expectation("positive", "id > 0", DROP)],
        )
        refresh_datasets(
            store,
            [
                Dataset("a", (), lambda: spark.range(num_rows)),
                intermediate,
                *declared(c="b"),
            ],
        )

    refresh(3, lambda df: df)
    version_before = store.table("c").current()
    with pytest.raises((PySparkException, Py4JJavaError), match="task lost"):
        refresh(9, lambda df: with_failing_column(df, "id"))
    assert (store.read("a").count(), values(store.read("b"), "id")) == (9, [1, 2])
    assert store.table("c").current() == version_before
