"""Prevent tasks from hanging on deadlocked or unresponsive Python workers."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import SparkSession

from terrace.session import temporary_settings, filter_unset_settings

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Batches are only a few megabytes, so a healthy worker goes without I/O for seconds at most.
_MOST_SILENT_SECONDS = 120


def with_buffered_output(func: BatchFunction) -> BatchFunction:
    """Wrap a ``mapInArrow`` function so that it yields output only after consuming all its input.

    Spark sends input and receives output over one socket. If both are large and overlap, the buffers fill
    in both directions and the two sides deadlock. The wrapper spills output to a task-local temporary file
    instead, so it is not held in memory.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        read_options = pa.ipc.IpcReadOptions(use_threads=False)
        with tempfile.TemporaryFile() as spill_file:
            for output_batch in func(batches):
                with pa.ipc.new_stream(
                    spill_file, output_batch.schema, options=write_options
                ) as writer:
                    writer.write_batch(output_batch)
            end_offset = spill_file.tell()
            spill_file.seek(0)
            while spill_file.tell() < end_offset:
                yield from pa.ipc.open_stream(spill_file, options=read_options)

    return wrapper


def idle_worker_timeout(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, fail any task whose Python worker exceeds the idle timeout so that Spark can retry it.

    Does nothing if the session already configures either idle worker setting.
    """
    settings = {
        "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": _MOST_SILENT_SECONDS,
        "spark.sql.execution.pyspark.udf.killOnIdleTimeout": True,
    }
    return temporary_settings(
        spark, settings if filter_unset_settings(spark, settings) == settings else {}
    )
