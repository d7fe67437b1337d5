"""Ingest CSV and JSON files from a landing directory and record the rejected files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from terrace.functions.utc import now
from terrace.operators.columns import convert_text, stamp
from terrace.operators.expectations import TRIP_EXPECTATIONS, Expectation
from terrace.plans.incremental_run import update_gold, update_silver
from terrace.plans.layers import BRONZE, create_layers
from terrace.schemas import INGESTED_AT, TRIP_SCHEMA, TRIPS, Fact
from terrace.session import cached
from terrace.sources.csv_text import parse_csv_records
from terrace.sources.json_text import explode_json_records, parse_json_files
from terrace.sources.landing import (
    IS_CSV,
    IS_JSON,
    many_files_per_task,
    read_landing,
    stream_landing,
    find_unreadable_files,
)
from terrace.streaming.runner import for_each_batch
from terrace.tables.store import Store
from terrace.tables.versions import Progress

STAGING = "staging"
REJECTED_FILES = "rejected_files"


def stage_csv_files(
    landing_dir: str, store: Store, schema: StructType = TRIP_SCHEMA
) -> None:
    """Overwrite the staging table with the records of all CSV files, as strings, plus their ``file_name``."""
    files_df = read_landing(store.spark, landing_dir)
    with many_files_per_task(store.spark):
        store.table(STAGING).overwrite(
            parse_csv_records(files_df.where(IS_CSV), schema.names)
        )
        store.table(REJECTED_FILES).overwrite(
            _find_unsupported_files(files_df).union(
                find_unreadable_files(store.spark, landing_dir)
            )
        )


def load_json_files(
    landing_dir: str,
    store: Store,
    run_time: datetime | None = None,
    schema: StructType = TRIP_SCHEMA,
) -> None:
    """Overwrite bronze with the records of all JSON files. Malformed files are skipped and recorded as rejected."""
    files_df = read_landing(store.spark, landing_dir)
    with many_files_per_task(store.spark), cached(
        parse_json_files(files_df.where(IS_JSON), schema.names)
    ) as parsed_df:
        store.table(BRONZE).overwrite(
            _to_bronze(explode_json_records(parsed_df), schema, run_time)
        )
        rejected_df = (
            _find_malformed_files(parsed_df)
            .union(_find_unsupported_files(files_df))
            .union(find_unreadable_files(store.spark, landing_dir))
        )
        store.table(REJECTED_FILES).overwrite(rejected_df)


def update_layers_from_files(
    landing_dir: str,
    store: Store,
    run_time: datetime | None = None,
    fact: Fact = TRIPS,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
    files_per_batch: int = 1_000_000,
) -> None:
    """Incrementally load new trip files through bronze, silver and gold."""
    run_time = run_time or now()
    bronze = store.table(BRONZE)
    rejected_files = store.table(REJECTED_FILES)
    create_layers(store, TRIP_SCHEMA, fact)

    def load_batch(batch_df: DataFrame, progress: Progress) -> None:
        with cached(batch_df) as files_df, cached(
            parse_json_files(files_df.where(IS_JSON), TRIP_SCHEMA.names)
        ) as parsed_df:
            records_df = parse_csv_records(
                files_df.where(IS_CSV), TRIP_SCHEMA.names
            ).union(explode_json_records(parsed_df))
            bronze.append(
                _to_bronze(records_df, TRIP_SCHEMA, run_time), progress=progress
            )
            rejected_files.append(
                _find_malformed_files(parsed_df).union(
                    _find_unsupported_files(files_df)
                ),
                progress=progress,
            )

    with many_files_per_task(store.spark):
        for_each_batch(
            stream_landing(store.spark, landing_dir, files_per_batch),
            bronze,
            "landed_files",
            load_batch,
        )
        unreported_df = find_unreadable_files(store.spark, landing_dir)
        if rejected_files.exists():
            unreported_df = unreported_df.join(
                rejected_files.read(), "file_name", "left_anti"
            )
        if not unreported_df.isEmpty():
            rejected_files.append(unreported_df)
    update_silver(store, run_time, fact, expectations)
    update_gold(store, fact)


def _to_bronze(
    records_df: DataFrame, schema: StructType, run_time: datetime | None
) -> DataFrame:
    return stamp(
        convert_text(records_df, schema, "bad_values", subseconds=True),
        INGESTED_AT,
        run_time,
    )


def _find_unsupported_files(files_df: DataFrame) -> DataFrame:
    return files_df.where(f"NOT ({IS_CSV} OR {IS_JSON})").selectExpr(
        "file_name", "'unsupported' AS reason"
    )


def _find_malformed_files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("objects IS NULL").selectExpr(
        "file_name", "'broken' AS reason"
    )
