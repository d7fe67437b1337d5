"""Cluster utilities: shipping code to executors, reliable checkpointing and size-limited broadcasts."""

from __future__ import annotations

import gc
import io
import math
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

import terrace
from terrace.operators.joins import get_shuffle_partitions
from terrace.session import (
    LineageCut,
    default_settings,
    new_shared_path,
    parquet_defaults,
)
from terrace.tables.folders import Folder, lineage_cutter

# With a few numeric columns, this many rows take about 64 MB in a hash table.
MAX_BROADCAST_ROWS = 1_000_000

# Once an intermediate result is materialized, its shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

# When both are enabled, adaptive query execution (AQE) coalesces small shuffle partitions.
_COALESCE_CONF_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

# Minimum and maximum input bytes per output file.
_LEAST_FILE_BYTES = 2**20
_MOST_FILE_BYTES = 32 * 2**20

_applications_with_code: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Prepare the session to run this package's text processing code on Python workers.

    Sets an Arrow batch byte limit for the rest of the session unless one is already configured. Otherwise
    every task would hold several copies of Spark's default batch of 10,000 documents in memory.
    """
    if not spark.conf.get(_BATCH_BYTES_SETTING, None):
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _send_package(spark)


def _send_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed there."""
    sc = spark.sparkContext
    package_dir = Path(terrace.__file__).parent
    if sc.applicationId in _applications_with_code or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    folder = Folder(spark, new_shared_path(spark, "code"))
    folder.publish("terrace-code.zip", zip_buffer.getvalue())
    sc.addPyFile(f"{folder.path}/terrace-code.zip")
    _applications_with_code.add(sc.applicationId)


def release_memory() -> None:
    """Release unused memory to the OS. Reference cycles and allocator pools would otherwise retain it while idle."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@contextmanager
def stored_steps(spark: SparkSession, label: str) -> Iterator[LineageCut]:
    """Yield a function that checkpoints a DataFrame to shared storage until the context exits."""
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF), lineage_cutter(
        spark, label
    ) as checkpoint:
        yield lambda df: checkpoint(repartition_if_small(df))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write rows to a new folder under ``spark.checkpoint.dir``, which stays, and read them back."""
    spark = df.sparkSession
    path = new_shared_path(spark, label)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF), parquet_defaults(spark):
        repartition_if_small(df).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` into a few partitions if its input is small and AQE partition coalescing is disabled.

    Otherwise each shuffle partition writes a tiny file. Every file needs writer buffers and, on a local
    disk, executor subprocesses. Upstream stages keep their full parallelism.
    """
    spark = df.sparkSession
    if all(spark.conf.get(key).lower() == "true" for key in _COALESCE_CONF_KEYS):
        return df
    input_bytes = _estimate_input_bytes(df)
    if input_bytes >= get_shuffle_partitions(df) * _LEAST_FILE_BYTES:
        return df
    parallelism = min(
        input_bytes / _LEAST_FILE_BYTES, spark.sparkContext.defaultParallelism
    )
    return df.repartition(
        math.ceil(max(parallelism, input_bytes / _MOST_FILE_BYTES, 1))
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum the size estimates of the optimized plan's leaf nodes. Spark assumes a source of unknown size is huge."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    This triggers a count, and expects a materialized DataFrame with bounded row width. Without the hint,
    the join shuffles both sides and AQE splits skewed partitions.
    """
    return broadcast(df) if df.count() <= max_rows else df


def seeded_sample(
    df: DataFrame, total_rows: int, sample_size: int, row_hash: Column
) -> DataFrame:
    """Return the ``sample_size`` rows, out of ``total_rows``, with the smallest 64-bit ``row_hash``.

    Rows are prefiltered by a hash threshold; otherwise every task would send its full top-k to a single task.
    """
    fraction = min((2 * sample_size + 100) / max(total_rows, 1), 1)
    return (
        df.where(row_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(row_hash)
        .limit(sample_size)
    )
