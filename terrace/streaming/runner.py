"""Start streaming queries and run them until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from terrace.schemas import RECORD_SCHEMA
from terrace.session import default_settings, is_local, parquet_defaults
from terrace.sources.landing import LANDING_READ_OPTIONS
from terrace.tables.definition import AUTO_COMPACT
from terrace.tables.stream_table import StreamTable
from terrace.tables.table import Table
from terrace.tables.versions import Progress

BatchHandler = Callable[[DataFrame, Progress], None]

# Every micro-batch writes new files, so enable auto-compaction on the target tables.
STREAM_PROPERTIES = {AUTO_COMPACT: "true"}

# Applied unless the session overrides them. RocksDB lets state exceed executor memory, changelog
# checkpointing uploads only each batch's state changes, and expired state is evicted by the next
# batch instead of by an extra no-data batch.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType = RECORD_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a landing directory, oldest first, without partition discovery."""
    reader = spark.readStream.schema(schema).options(**LANDING_READ_OPTIONS)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(landing_dir)


def append_stream(df: DataFrame, table: StreamTable) -> None:
    run_available_now(df.sparkSession, table.sink(df))


def for_each_batch(
    df: DataFrame, table: Table, stream_name: str, handler: BatchHandler
) -> None:
    run_available_now(df.sparkSession, batch_sink(df, table, stream_name, handler))


def batch_sink(
    df: DataFrame, table: Table, stream_name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer that passes each batch and its progress to ``handler``, checkpointing alongside ``table``.

    Spark replays a batch after a failure. Table writes that pass the progress skip already committed batches.
    """
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, {stream_name: batch_id})
    )
    return writer.option("checkpointLocation", table.checkpoint_path(stream_name))


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run queries concurrently over the available data. If one fails, stop them all and raise its error."""
    defaults = {
        **_STREAM_DEFAULTS,
        "spark.sql.shuffle.partitions": _state_partitions(spark),
    }
    queries = []
    try:
        with parquet_defaults(spark), default_settings(spark, defaults):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _state_partitions(spark: SparkSession) -> int:
    """Return the state partition count: one per core.

    The count is fixed for the life of a checkpoint, so a cluster, which may scale up later, gets at
    least ``spark.sql.shuffle.partitions``.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
