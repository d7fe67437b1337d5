"""Input, date and storage helpers shared by the built-in jobs."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from terrace.schemas import RECORD_SCHEMA
from terrace.session import new_shared_path
from terrace.sources.replay import split_by_time
from terrace.tables.catalog import CatalogSchema
from terrace.tables.definition import Definition
from terrace.tables.store import Store
from terrace.tables.table import Table

FEBRUARY = datetime(2025, 2, 1, tzinfo=timezone.utc)
MARCH = datetime(2025, 3, 1, tzinfo=timezone.utc)

_DECLARED_SCHEMAS = {"raw_trips": RECORD_SCHEMA, "trip_corrections": RECORD_SCHEMA}


def load(spark: SparkSession, data_dir: str, table: str = "raw_trips") -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(_DECLARED_SCHEMAS[table])
        if table in _DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{table}.parquet")


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in the session's shared directory."""
    return Store(spark, new_shared_path(spark, "terrace"))


def create_schema(spark: SparkSession, name: str | None = None) -> CatalogSchema:
    """Return a catalog schema, creating it in the shared directory if missing. Defaults to a new, unique name."""
    return CatalogSchema(
        spark, name or f"terrace_{uuid.uuid4().hex}", new_shared_path(spark, "schema")
    )


def write_partitioned(
    table: Table, df: DataFrame, partition_col: str = "pickup_datetime"
) -> Table:
    """Overwrite a merge target table with ``df``, partitioned by pickup day by default."""
    table.overwrite(df, definition=Definition(df.schema, partition_by=(partition_col,)))
    return table


def stored(df: DataFrame, store: Store, name: str) -> DataFrame:
    """Overwrite a table with ``df`` and read it back."""
    store.table(name).overwrite(df)
    return store.table(name).read()


def run_time(run_number: int) -> datetime:
    """Return a run's timestamp. Runs are at midnight UTC on consecutive days starting June 1, 2025."""
    return datetime(2025, 6, run_number, tzinfo=timezone.utc)


def split_deliveries(df: DataFrame) -> dict[int, DataFrame]:
    """Split rows into deliveries 1 to 3: those received before, during and after February 2025."""
    return dict(enumerate(split_by_time(df, [FEBRUARY, MARCH]), start=1))


def cumulative_deliveries(df: DataFrame) -> dict[int, DataFrame]:
    """Return a cumulative snapshot of the source after each delivery."""
    return {
        1: split_by_time(df, [FEBRUARY])[0],
        2: split_by_time(df, [MARCH])[0],
        3: df,
    }


def add_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Add constant columns that record provenance, such as the load number."""
    return df.withColumns({name: lit(value) for name, value in literals.items()})
