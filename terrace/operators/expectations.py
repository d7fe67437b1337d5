"""Data-quality expectations: named SQL conditions whose failing rows are counted or dropped."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from terrace.functions.sqltext import quote_all

WARN = "warn"
DROP = "drop"

FAILED_RULES = "failed_rules"


@dataclass(frozen=True)
class Expectation:
    """A row fails unless ``condition`` is true. ``warn`` keeps failing rows and ``drop`` removes them."""

    name: str
    condition: str
    action: str = WARN

    def __post_init__(self) -> None:
        if self.action not in (WARN, DROP):
            raise ValueError(
                f"the action of {self.name!r} must be {WARN!r} or {DROP!r}, not {self.action!r}"
            )

    def fails(self) -> Column:
        return expr(f"({self.condition}) IS NOT TRUE")


TRIP_EXPECTATIONS = (
    Expectation("valid_fare", "fare_amount > 0"),
    Expectation("valid_distance", "trip_distance > 0"),
    Expectation("has_pickup_zip", "pickup_zip IS NOT NULL", DROP),
)


def meets_all(expectations: Sequence[Expectation]) -> Column:
    """Return a nullable predicate for rows that meet every expectation. It supports predicate pushdown."""
    return expr(" AND ".join(f"({rule.condition})" for rule in expectations) or "true")


def fails_any(expectations: Sequence[Expectation]) -> Column:
    """Return a non-nullable predicate for rows that fail at least one expectation."""
    return ~meets_all(expectations).eqNullSafe(True)


def enforce_expectations(
    df: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Remove the rows that fail a ``drop`` expectation."""
    return df.where(meets_all([rule for rule in expectations if rule.action == DROP]))


def get_failing_rows(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Return the rows that fail any expectation, with the failed expectation names in ``failed_rules``."""
    failed_names = (when(rule.fails(), rule.name) for rule in expectations)
    return df.where(fails_any(expectations)).withColumn(
        FAILED_RULES, concat_ws(",", *failed_names)
    )


def count_outcomes(
    df: DataFrame, expectations: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``by`` group and expectation, with its action, ``passed_rows`` and ``failed_rows``.

    Each expectation is evaluated independently on all rows, in a single scan of the referenced columns.
    """
    if not expectations:
        raise ValueError("there are no expectations to count")
    total_count = count("*")

    def build_outcome(rule: Expectation) -> Column:
        failed_count = count_if(rule.fails())
        return struct(
            lit(rule.name), lit(rule.action), total_count - failed_count, failed_count
        )

    counts_df = df.groupBy(*quote_all(by)).agg(
        array(*map(build_outcome, expectations)).alias("_outcomes")
    )
    outcomes = inline("_outcomes").alias(
        "expectation", "action", "passed_rows", "failed_rows"
    )
    return counts_df.select(*quote_all(by), outcomes)
