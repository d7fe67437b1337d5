"""Count a stream's expectation passes and failures per batch and UTC arrival date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from terrace.functions.utc import utc_date
from terrace.operators.cleaning import with_ratio
from terrace.operators.expectations import (
    TRIP_EXPECTATIONS,
    Expectation,
    count_outcomes,
    meets_all,
)
from terrace.streaming.runner import STREAM_PROPERTIES, batch_sink, run_available_now
from terrace.tables.definition import Definition
from terrace.tables.stream_table import StreamTable
from terrace.tables.table import Table

EXPECTATION_COUNTS = "expectation_counts"


def stream_to_silver(
    df: DataFrame,
    silver: StreamTable,
    counts_table: Table,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
) -> None:
    """Append rows that meet all expectations to silver, and each batch's pass/fail counts to ``counts_table``."""
    valid_df = with_ratio(df.where(meets_all(expectations)))
    run_available_now(
        df.sparkSession,
        silver.sink(valid_df),
        expectation_counts_sink(df, counts_table, expectations),
    )


def expectation_counts_sink(
    df: DataFrame, counts_table: Table, expectations: Sequence[Expectation]
) -> DataStreamWriter:
    """Return a writer that appends each batch's pass/fail counts exactly once, reading only the required columns."""
    precomputed_rules = [
        replace(rule, condition=f"_verdict_{index}")
        for index, rule in enumerate(expectations)
    ]
    evaluated_df = df.select(
        utc_date("received_at").alias("received_date"),
        *(
            expr(rule.condition).alias(precomputed.condition)
            for rule, precomputed in zip(expectations, precomputed_rules)
        ),
    )

    def count_by_day(batch_df: DataFrame) -> DataFrame:
        return count_outcomes(batch_df, precomputed_rules, by=["received_date"])

    counts_table.create(
        Definition(count_by_day(evaluated_df).schema, properties=STREAM_PROPERTIES)
    )
    return batch_sink(
        evaluated_df,
        counts_table,
        "expectations",
        lambda batch_df, progress: counts_table.append(
            count_by_day(batch_df), progress=progress
        ),
    )


def daily_failure_rates(counts_df: DataFrame) -> DataFrame:
    """Aggregate stored pass/fail counts into a failure rate per day and expectation."""
    failed_count = F.sum("failed_rows")
    checked_count = F.sum("passed_rows") + failed_count
    return counts_df.groupBy("received_date", "expectation").agg(
        checked_count.alias("checked_rows"),
        failed_count.alias("failed_rows"),
        (failed_count / checked_count).alias("failure_rate"),
    )
