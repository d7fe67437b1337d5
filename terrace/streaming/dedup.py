"""Deduplicate a stream by key, tracking previously seen keys in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from terrace.functions.sqltext import named, quote_all
from terrace.functions.utc import to_micros, watermark_time
from terrace.operators.columns import require_keys


def deduplicate_unbounded(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, however late duplicates arrive. State retains every key, but not the full rows."""
    return _deduplicate_map_side(df, keys).dropDuplicates(list(keys))


def deduplicate_within_watermark(
    df: DataFrame,
    keys: Sequence[str],
    watermark_delay: timedelta,
    arrival_column: str = "received_at",
) -> DataFrame:
    """Drop a key's duplicates for at least ``watermark_delay``, then evict the key to keep state bounded.

    Batches must be ordered by ``arrival_column``; rows more than ``watermark_delay`` late are dropped.
    """
    if watermark_delay <= timedelta(0):
        raise ValueError("the horizon must be positive")
    timestamped_df = _deduplicate_map_side(df, keys).withColumn(
        "_arrival", watermark_time(named(arrival_column))
    )
    watermarked_df = timestamped_df.withWatermark(
        "_arrival", f"{to_micros(watermark_delay)} microseconds"
    )
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_arrival")


def _deduplicate_map_side(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, before the shuffle.

    Streaming deduplication has no map-side step, and no stateless built-in supported on streams
    provides one. Without this, all rows for a hot key would be shuffled to a single task.
    """
    require_keys(df.columns, keys, "the stream")
    key_columns = df.selectExpr(*quote_all(keys)).columns

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(keep_first_per_key, df.schema)
