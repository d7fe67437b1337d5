"""Jobs that ingest files, untyped exports and sources with differing schemas."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from terrace.jobs.common import (
    add_literal_columns,
    load,
    create_store,
    run_time,
    stored,
)
from terrace.operators.columns import standardize_types
from terrace.plans.landed_files import (
    REJECTED_FILES,
    STAGING,
    load_json_files,
    stage_csv_files,
    update_layers_from_files,
)
from terrace.plans.layers import BRONZE, GOLD
from terrace.schemas import TRIP_SCHEMA, TRIPS_WITHOUT_TIME
from terrace.sources.replay import RESTORED_FILE_ID, restore_files, with_archived_names
from terrace.tables.folders import scratch_folder
from terrace.tables.store import Store
from terrace.tables.writers import write_bronze


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage records from the landed CSV files as strings, regardless of column order."""
    store = create_store(spark)
    with _restored_landing(store, data_dir) as landing_dir:
        stage_csv_files(landing_dir, store)
    return _select_with_file_id(store.read(STAGING))


def ingest_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from the landed JSON files into bronze, rejecting malformed files."""
    store = create_store(spark)
    with _restored_landing(store, data_dir) as landing_dir:
        load_json_files(landing_dir, store, run_time(1))
    return _select_with_file_id(store.read(BRONZE))


def landed_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a landing directory of CSV and JSON files through to gold. The second run finds no new files."""
    store = create_store(spark)
    with _restored_landing(store, data_dir) as landing_dir:
        for run_number in (1, 2):
            update_layers_from_files(
                landing_dir, store, run_time(run_number), TRIPS_WITHOUT_TIME
            )
    return store.read(GOLD)


def standardize_trip_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the all-string export to the trip schema and write it, counting failed casts per row."""
    return stored(
        standardize_types(load(spark, data_dir, "text_trips"), TRIP_SCHEMA),
        create_store(spark),
        "typed_trips",
    )


def append_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three sources with differing columns to one bronze table, evolving its schema as needed."""
    bronze = create_store(spark).table(BRONZE)
    for load_number, table_name in enumerate(
        ("raw_trips", "booked_trips", "trip_corrections"), start=1
    ):
        write_bronze(
            add_literal_columns(
                load(spark, data_dir, table_name), load_number=load_number
            ),
            bronze,
        )
    return bronze.read()


@contextmanager
def _restored_landing(store: Store, data_dir: str) -> Iterator[str]:
    """Yield a temporary landing directory containing the archived trip files.

    On normal exit, update the rejected files table with the original file names.
    """
    archive = load(store.spark, data_dir, "trip_files")
    with scratch_folder(store.spark, "landing") as landing_dir:
        restore_files(archive, landing_dir)
        yield landing_dir
    if store.table(REJECTED_FILES).exists():
        store.table(REJECTED_FILES).overwrite(
            with_archived_names(store.read(REJECTED_FILES), archive)
        )


def _select_with_file_id(df: DataFrame) -> DataFrame:
    return df.selectExpr(f"{RESTORED_FILE_ID} AS file_id", *TRIP_SCHEMA.names)
