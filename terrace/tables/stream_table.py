"""An append-only table written by one streaming query and usable as a streaming source by others."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from terrace.operators.columns import conform_to_schema
from terrace.tables.definition import Definition
from terrace.tables.table import Table

# By default, the file source silently skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}


class StreamTable:
    """A table backed by a Spark file sink, with its checkpoint stored alongside the data.

    The sink's metadata log exposes each micro-batch to readers atomically and exactly once. Rows from
    any other writer would be invisible to readers, so the table rejects those writes.
    """

    def __init__(self, table: Table):
        self.spark = table.spark
        self.path = table.path
        self._table = table

    def exists(self) -> bool:
        return self._table.exists()

    def drop(self) -> None:
        """Drop the table without deleting its files. A stream that writes to it again starts from the beginning."""
        self._table.drop()

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Create the table or evolve its schema for a stream, and return a writer that appends to it."""
        base_state = self._table.latest()
        if base_state.definition and not base_state.is_sink:
            raise ValueError(
                f"{self._table.name} is a batch table; a stream can write to it with for_each_batch"
            )
        definition = (base_state.definition or Definition(stream_df.schema)).widened(
            stream_df.schema
        )
        if definition != base_state.definition:
            new_state = replace(base_state, definition=definition, is_sink=True)
            self._table.publish(
                new_state, "alter" if base_state.definition else "create"
            )
        writer = conform_to_schema(stream_df, definition.schema).writeStream.format(
            "parquet"
        )
        return writer.options(
            path=self._table.sink_path(),
            checkpointLocation=self._table.checkpoint_path("sink"),
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self._table.current().definition.schema)
        return reader.options(**UNLIMITED_FILE_AGE_OPTIONS).parquet(
            self._table.sink_path()
        )
