"""Read a source by name or path."""

from __future__ import annotations

from datetime import datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrace.operators.columns import conform_to_schema, stamp
from terrace.schemas import INGESTED_AT
from terrace.tables.table import Table

DEFAULT_SOURCE = "raw_trips"

Source = DataFrame | str | None


def read_source(
    spark: SparkSession, source: Source = None, schema: StructType | None = None
) -> DataFrame:
    """Resolve a DataFrame, a catalog table or view name, or a path. Defaults to the ``raw_trips`` table.

    A string containing a slash is a path, and its suffix selects the format: ``.csv`` for files with the
    same header, ``.json`` for one array per file, and ``.jsonl`` for one object per line. Any other path
    is read as a store table or plain Parquet. If ``schema`` is given, columns are matched by name and
    cast; otherwise CSV values remain strings.
    """
    if isinstance(source, DataFrame):
        df = source
    elif source and "/" in source:
        df = _read_path(spark, source, schema)
    else:
        df = spark.read.table(source or DEFAULT_SOURCE)
    return conform_to_schema(df, schema) if schema else df


def read_stamped(
    spark: SparkSession, source: Source = None, run_time: datetime | None = None
) -> DataFrame:
    """Read a source as is for bronze, adding the run time as ``ingestion_timestamp``."""
    return stamp(read_source(spark, source), INGESTED_AT, run_time)


def _read_path(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    suffix = PurePosixPath(path).suffix.lower()
    if suffix == ".csv":
        return spark.read.csv(
            path, header=True, multiLine=True, escape='"', enforceSchema=False
        )
    if suffix in (".json", ".jsonl"):
        return spark.read.json(path, schema, multiLine=suffix == ".json")
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
