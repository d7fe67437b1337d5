"""Replay historical data to the incremental and streaming jobs as it originally arrived."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    map_from_arrays,
    regexp_replace,
    right,
    spark_partition_id,
    unix_date,
)

from terrace.functions.utc import instant, utc_date
from terrace.session import parquet_defaults, temporary_settings
from terrace.tables.folders import Folder

# SQL that extracts a restored file's ID from its file name prefix.
RESTORED_FILE_ID = "try_cast(substring_index(file_name, '_', 1) AS BIGINT)"

_MAX_OPEN_FILES = 8


def split_by_time(
    df: DataFrame, cutoffs: Sequence[datetime], column: str = "received_at"
) -> list[DataFrame]:
    """Split rows into consecutive batches at ascending cutoffs. A row at a cutoff goes to the later batch."""
    batches, timestamp = [], col(column)
    for cutoff in map(instant, cutoffs):
        batches.append(df.where(timestamp < cutoff))
        df = df.where(timestamp >= cutoff)
    return [*batches, df]


def repartition_by_day(
    df: DataFrame, column: str = "received_at", rows_per_task: int = 1_000_000
) -> DataFrame:
    """Repartition so that no partition or output file mixes UTC days. High-volume days get multiple partitions."""
    day = unix_date(utc_date(column))
    partitions_per_day = {
        key: math.ceil(count / rows_per_task)
        for key, count in sorted(df.groupBy(day).count().collect())
    }
    if not partitions_per_day:
        return df
    bounds = list(accumulate(partitions_per_day.values(), initial=0))
    days, offsets, counts = (
        lit(np.array(list(values), "int32"))
        for values in (partitions_per_day, bounds[:-1], partitions_per_day.values())
    )
    partition_id = (
        map_from_arrays(days, offsets)[day]
        + spark_partition_id() % map_from_arrays(days, counts)[day]
    )
    return (
        df.withColumn("_task", partition_id)
        .repartitionById(bounds[-1], "_task")
        .drop("_task")
    )


def land_rows(df: DataFrame, landing_dir: str) -> None:
    """Append rows to a landing directory as new Parquet files."""
    with parquet_defaults(df.sparkSession):
        df.write.mode("append").parquet(landing_dir)


def land_in_batches(
    df: DataFrame,
    cutoffs: Sequence[datetime],
    batch_order: Sequence[int],
    landing_dir: str,
    column: str = "received_at",
) -> Iterator[str]:
    """Publish the ``split_by_time`` batches, numbered from 1, to a new directory in ``batch_order``.

    After each batch, yield a glob matching all batches landed so far. The data is read and written once.
    """
    spark = df.sparkSession
    batch_id_col = sum(
        ((col(column) >= instant(cutoff)).cast("int") for cutoff in cutoffs), lit(1)
    )
    # With one concurrent writer per batch, a task does not have to sort its rows.
    writer_settings = {
        "spark.sql.maxConcurrentOutputFileWriters": min(
            len(cutoffs) + 2, _MAX_OPEN_FILES
        )
    }
    with parquet_defaults(spark), temporary_settings(spark, writer_settings):
        df.withColumn("_waiting", batch_id_col).write.partitionBy("_waiting").parquet(
            landing_dir
        )
    landing = Folder(spark, landing_dir)
    for batch_id in batch_order:
        if landing.has(f"_waiting={batch_id}"):
            landing.rename(f"_waiting={batch_id}", f"landed-{batch_id}")
        yield f"{landing_dir}/landed-*"


def restore_files(archive_df: DataFrame, landing_dir: str) -> None:
    """Restore files to a landing directory from a table of ``file_id``, ``file_name`` and ``content``.

    The executors write each file as ``<file_id>_<file_name>`` to avoid collisions. Names are sanitized
    and truncated for the file system; ``with_archived_names`` recovers the originals for reports. A
    retried task rewrites the same files, so start readers only after this returns.
    """
    landing = Folder(archive_df.sparkSession, landing_dir)
    landing.create()
    uri = landing.arrow_uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                with file_system.open_output_stream(
                    f"{base}/{name}", compression=None
                ) as file:
                    file.write(content.as_buffer())
        yield from ()

    safe_name = right(regexp_replace("file_name", "[^A-Za-z0-9._-]", "-"), lit(200))
    files_df = archive_df.select(
        concat_ws("_", "file_id", safe_name).alias("name"), "content"
    )
    files_df.mapInArrow(write_files, "name STRING").write.format("noop").mode(
        "append"
    ).save()


def with_archived_names(report_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Replace each restored ``file_name`` with its ``file_id`` and original name from the archive."""
    keyed_report_df = report_df.withColumn("file_id", expr(RESTORED_FILE_ID)).drop(
        "file_name"
    )
    return archive_df.select("file_id", "file_name").join(keyed_report_df, "file_id")
