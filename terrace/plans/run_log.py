"""Expectation metrics, stored in the commit metadata (``notes``) of the corresponding table version."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from terrace.functions.utc import to_micros
from terrace.operators.expectations import Expectation, count_outcomes
from terrace.tables.table import Table

_COMMIT_METADATA_SCHEMA = """STRUCT<run_micros: BIGINT, expectations: ARRAY<STRUCT<
    stage: STRING, expectation: STRING, action: STRING, passed_rows: BIGINT, failed_rows: BIGINT>>>"""


def build_expectation_metadata(
    stages: Mapping[str, DataFrame], expectations: Sequence[Expectation]
) -> dict[str, object]:
    """Return commit metadata with the pass and fail counts for each stage and expectation.

    The counts come from a separate narrow scan. Observing metrics during the write would be
    cheaper, but double-counts when a lost executor's shuffle output is recomputed.
    """
    if not expectations:
        return {}
    return {
        "expectations": [
            {"stage": stage, **outcome.asDict()}
            for stage, df in stages.items()
            for outcome in count_outcomes(df, expectations).collect()
        ]
    }


def build_run_metadata(run_time: datetime) -> dict[str, object]:
    """Return commit metadata identifying the run that a write belongs to."""
    return {"run_micros": to_micros(run_time)}


def expectation_history(table: Table) -> DataFrame:
    """Return the passed and failed row counts per table version, stage and expectation."""
    run_time_expr = "timestamp_micros(notes.run_micros) AS run_time"
    return table.history(_COMMIT_METADATA_SCHEMA).selectExpr(
        "version", "committed_at", run_time_expr, "inline(notes.expectations)"
    )
