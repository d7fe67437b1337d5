"""Streaming aggregation of trip counts and revenue by pickup hour and zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, window

from terrace.functions import money
from terrace.functions.utc import (
    WATERMARK_SHIFT,
    subtract_duration,
    to_micros,
    watermark_time,
)
from terrace.operators.expectations import TRIP_EXPECTATIONS, meets_all
from terrace.streaming.runner import STREAM_PROPERTIES, batch_sink, run_available_now
from terrace.tables.definition import Definition
from terrace.tables.merge import upsert
from terrace.tables.stream_table import StreamTable
from terrace.tables.table import Table
from terrace.tables.versions import Progress


def stream_hourly_metrics(
    df: DataFrame,
    hourly_table: Table,
    side_output: StreamTable,
    allowed_lateness: timedelta = timedelta(hours=24),
) -> None:
    """Aggregate valid rows received within ``allowed_lateness`` of pickup; send other valid rows to ``side_output``.

    Batches must be ordered by ``received_at``. Only on-time rows advance the watermark, so it trails
    arrival time by at least ``allowed_lateness``: closed windows are evicted from state, and clock skew
    cannot close a window early. Open windows are also written, and are updated as new rows arrive.
    """
    is_on_time = col("pickup_datetime").between(
        subtract_duration("received_at", allowed_lateness), col("received_at")
    )
    valid_df = df.where(meets_all(TRIP_EXPECTATIONS))
    hourly_df = (
        valid_df.where(is_on_time)
        .select(
            watermark_time("pickup_datetime").alias("shifted"),
            "pickup_zip",
            "fare_amount",
        )
        .withWatermark("shifted", f"{to_micros(allowed_lateness)} microseconds")
        .groupBy(window("shifted", "1 hour"), "pickup_zip")
        .agg(
            count("*").alias("total_trips"),
            expr(money.build_sum_state("fare_amount")).alias("fares"),
        )
        .withColumn("hour_start", subtract_duration("window.start", WATERMARK_SHIFT))
        .withColumn("total_revenue", expr(money.rounded_total("fares")))
        .select("hour_start", "pickup_zip", "total_trips", "total_revenue")
    )

    def upsert_batch(updates_df: DataFrame, _: Progress) -> None:
        # Do not skip a replayed batch: evaluating it is what commits the streaming state. Its values
        # are totals rather than deltas, so the upsert is idempotent.
        upsert(hourly_table, updates_df, ["hour_start", "pickup_zip"])

    hourly_table.create(
        Definition(hourly_df.schema, ("hour_start",), properties=STREAM_PROPERTIES)
    )
    run_available_now(
        df.sparkSession,
        batch_sink(hourly_df, hourly_table, "hours", upsert_batch).outputMode("update"),
        side_output.sink(valid_df.where(~is_on_time.eqNullSafe(True))),
    )
