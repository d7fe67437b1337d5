"""Spark session setup, temporary config overrides and the shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Materializes a DataFrame to reliable storage and truncates its lineage, like ``DataFrame.checkpoint``.
LineageCut = Callable[[DataFrame], DataFrame]

_PARQUET_DEFAULTS = {
    # Writes about as fast as Snappy, with files a third smaller.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    # Unlike Spark's default INT96 timestamps, these have statistics that enable data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Smaller input partitions for tasks that sort their input: rows are about six times larger in memory than in Parquet.
SORTED_SCANS = {"spark.sql.files.maxPartitionBytes": "32m"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Jobs produce the same results in any other session."""
    builder = SparkSession.builder.appName("terrace").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``, where data outlives any executor.

    Only a session that runs on one machine may leave the setting out, and then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="terrace-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply Spark SQL settings within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> dict[str, object]:
    """Return the settings that are not already set on the session."""
    return {
        key: value for key, value in settings.items() if not spark.conf.get(key, None)
    }


def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Like ``temporary_settings``, but values already set on the session take precedence."""
    return temporary_settings(spark, filter_unset_settings(spark, settings))


def parquet_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the library's default Parquet write settings within the block."""
    return default_settings(spark, _PARQUET_DEFAULTS)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to two tasks per core. By default, Spark starts one per directory or file."""
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    return temporary_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": max_tasks}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the block. Lineage is preserved, so executor loss only causes recomputation."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
