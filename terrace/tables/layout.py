"""Physical Parquet layout: one folder per write, with partition folders below it.

Not every string is a safe partition folder name: Spark reads empty strings back as null, and file systems
reject long names. Timestamps would create one folder per distinct value. These partition columns therefore stay
in the data files, where any reader can get their original values, and folders use a derived *partition key*:
``<name>_key`` is the string itself if path-safe or else ``~<hash>``, and ``<name>_day`` is a timestamp's UTC date.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, md5, when
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from terrace.functions.sqltext import literal, named, quote, quote_all, type_name
from terrace.functions.utc import utc_date
from terrace.session import (
    SORTED_SCANS,
    limit_listing_parallelism,
    parquet_defaults,
    temporary_settings,
    filter_unset_settings,
)
from terrace.tables.definition import FILE_BYTES, Definition

# Column holding each row's folder, relative to the table's data path: "_write=<write>/<partition folders>".
FOLDER = "_folder"

_WRITE_PREFIX = "_write="
_FOLDER_NAME = f"url_decode(replace(regexp_extract(_metadata.file_path, '.*/({_WRITE_PREFIX}.*)/'), '+', '%2B'))"

_PLAIN_TEXT = r"\A[A-Za-z0-9][A-Za-z0-9-]{0,63}\z"

# Approximate ratio of shuffle size to Parquet file size for the same rows.
_SHUFFLE_INFLATION = 2


def new_write_folder_name(version: int) -> str:
    """Generate a write folder name for a version. The random suffix avoids collisions with failed attempts."""
    return f"{_WRITE_PREFIX}{version}-{uuid.uuid4().hex[:12]}"


def is_write(name: str) -> bool:
    return name.startswith(_WRITE_PREFIX)


def version_of(folder: str) -> int:
    return int(folder.removeprefix(_WRITE_PREFIX).partition("-")[0])


def get_write_folder(folder: str) -> str:
    return folder.partition("/")[0]


def get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def physical_partition_field(column: StructField) -> StructField:
    """Return the field used for partitioning on disk: the derived partition key, or the column itself."""
    if isinstance(column.dataType, StringType):
        return StructField(f"{column.name}_key", StringType())
    return (
        StructField(f"{column.name}_day", DateType())
        if isinstance(column.dataType, TimestampType)
        else column
    )


def folder_value(column: StructField) -> Column:
    """Return the expression that computes the column's ``physical_partition_field``."""
    value = named(column.name)
    if isinstance(column.dataType, StringType):
        return when(value.rlike(_PLAIN_TEXT), value).otherwise(
            concat(lit("~"), md5(value))
        )
    return (
        utc_date(quote(column.name))
        if isinstance(column.dataType, TimestampType)
        else value
    )


def to_physical_definition(definition: Definition) -> Definition:
    """Return the definition seen by plain Parquet readers, which includes and is partitioned by the derived keys."""
    partition_fields = [
        physical_partition_field(definition.schema[name])
        for name in definition.partition_by
    ]
    derived_keys = [
        field for field in partition_fields if field.name not in definition.partition_by
    ]
    conflicting_names = {name.lower() for name in definition.schema.names}.intersection(
        key.name.lower() for key in derived_keys
    )
    if conflicting_names:
        raise ValueError(
            f"the names {sorted(conflicting_names)} are needed for partition folders"
        )
    schema = StructType([*definition.schema, *derived_keys])
    partition_by = tuple(field.name for field in partition_fields)
    return Definition(schema, partition_by, definition.comment, definition.properties)


def with_partition_keys(
    df: DataFrame, partition_columns: Iterable[StructField]
) -> DataFrame:
    """Add derived partition keys for the partition columns that need them."""
    key_exprs = {
        physical_partition_field(column).name: folder_value(column)
        for column in partition_columns
    }
    return df.withColumns(key_exprs) if key_exprs else df


def write_files(
    df: DataFrame,
    physical_definition: Definition,
    folder: str,
    file_bytes: int | None,
    prepartitioned_df: DataFrame | None = None,
) -> None:
    """Write a DataFrame that already has its partition keys to a new folder.

    ``prepartitioned_df`` holds additional rows read from the table's own partitions, so it needs no shuffle.
    """
    df, settings = rebalance_for_write(df, physical_definition, file_bytes)
    if prepartitioned_df is not None:
        df = df.union(prepartitioned_df)
    with parquet_defaults(df.sparkSession), settings:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(
            folder, partitionBy=list(physical_definition.partition_by) or None
        )


def rebalance_for_write(
    df: DataFrame, physical_definition: Definition, file_bytes: int | None
) -> tuple[DataFrame, AbstractContextManager[None]]:
    """Return the DataFrame to write and a context manager that applies the write settings.

    If the table is partitioned or ``file_bytes`` is set, a rebalance shuffle first clusters rows by partition,
    coalescing small tasks and splitting skewed partitions. Otherwise each task writes its rows without a shuffle.

    If the caller or the table sets a target file size, tasks are sized to match. This also affects every
    upstream join and sort, so the session's advisory partition size is kept when no target is set.
    """
    settings = (
        filter_unset_settings(df.sparkSession, SORTED_SCANS)
        if physical_definition.partition_by
        else {}
    )
    if file_bytes or physical_definition.partition_by:
        df = df.hint("rebalance", *map(named, physical_definition.partition_by))
        if file_bytes or FILE_BYTES in physical_definition.properties:
            task_bytes = _SHUFFLE_INFLATION * (
                file_bytes or physical_definition.file_bytes
            )
            settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = task_bytes
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = 1
        # In a partitioned write, tasks write to different folders, so higher parallelism does not add files.
        settings["spark.sql.adaptive.coalescePartitions.parallelismFirst"] = bool(
            physical_definition.partition_by
        )
    return df, temporary_settings(df.sparkSession, settings)


def read_files(
    spark: SparkSession,
    definition: Definition,
    data_path: str,
    folders: Iterable[str],
    partition_filter: Column | None = None,
) -> DataFrame:
    """Read the folders with an optional partition key filter, adding ``FOLDER``. Columns missing from a file are null."""
    physical_definition = to_physical_definition(definition)
    reader = spark.read.schema(physical_definition.schema)
    paths = [f"{data_path}/{folder}" for folder in folders]
    if paths and definition.partition_by:
        reader = reader.option("basePath", data_path)
    with limit_listing_parallelism(spark):
        df = reader.parquet(*paths).selectExpr("*", f"{_FOLDER_NAME} AS {FOLDER}")
    if partition_filter is not None:
        df = df.where(partition_filter)

    partition_keys = dict(
        zip(definition.partition_by, physical_definition.partition_by)
    )
    string_keys = {
        name: named(key)
        for name, key in partition_keys.items()
        if isinstance(physical_definition.schema[key].dataType, StringType)
    }
    if string_keys:
        # Read unhashed strings from the folder name so that filters on them get partition pruning.
        is_hashed = reduce(
            or_, (key.startswith("~").eqNullSafe(True) for key in string_keys.values())
        )
        df = df.where(~is_hashed).withColumns(string_keys).union(df.where(is_hashed))
    return df.selectExpr(*quote_all(definition.schema.names), FOLDER)


def select_statement(
    definition: Definition, path: str, num_file_columns: int, base_path: str
) -> str:
    """Build SQL that reads, without this library, files containing the table's first ``num_file_columns`` columns."""
    file_fields = definition.schema.fields[:num_file_columns]
    missing_fields = definition.schema.fields[num_file_columns:]
    select_exprs = [
        f"CAST({quote(c.name)} AS {type_name(c.dataType)}) AS {quote(c.name)}"
        for c in file_fields
    ]
    select_exprs += [
        f"CAST(NULL AS {type_name(c.dataType)}) AS {quote(c.name)}"
        for c in missing_fields
    ]
    source_clause = (
        f"FROM parquet.{quote(path)} WITH ('basePath' = {literal(base_path)})"
        if file_fields
        else "WHERE false"
    )
    return f"SELECT {', '.join(select_exprs)} {source_clause}"


def build_folder_glob(data_path: str, folders: Sequence[str]) -> str:
    """Build a single glob pattern that matches the given folders."""
    return f"{data_path}/{{{','.join(folders)}}}"


def scan_partition_settings(
    spark: SparkSession, task_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily configure scans to pack each task with as many whole files as fit in ``task_bytes``."""
    settings = {
        "maxPartitionBytes": task_bytes,
        "openCostInBytes": 0,
        "minPartitionNum": 1,
    }
    return temporary_settings(
        spark, {f"spark.sql.files.{name}": value for name, value in settings.items()}
    )
