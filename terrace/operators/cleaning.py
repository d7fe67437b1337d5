"""Bronze-to-silver cleaning: keep rows with a positive amount and quantity, and derive their ratio."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from terrace.functions.money import rounded_quotient
from terrace.functions.numbers import is_finite
from terrace.functions.sqltext import literal, quote
from terrace.operators.columns import stamp
from terrace.operators.expectations import (
    TRIP_EXPECTATIONS,
    Expectation,
    enforce_expectations,
)
from terrace.schemas import TRIPS, UPDATED_AT, Fact


def is_clean(fact: Fact = TRIPS) -> Column:
    """Check that amount and quantity are positive. Null fails; NaN passes, as Spark orders it above all numbers."""
    return expr(_is_clean_sql(fact))


def is_positive_finite(fact: Fact = TRIPS) -> Column:
    """Check that amount and quantity are positive and finite, as required for computing statistics."""
    return (
        is_clean(fact) & is_finite(quote(fact.amount)) & is_finite(quote(fact.quantity))
    )


def with_ratio(rows: DataFrame, fact: Fact = TRIPS) -> DataFrame:
    """Add the amount-to-quantity ratio, rounded to cents. The ratio is 0 unless the quantity is positive."""
    return rows.withColumn(fact.ratio, expr(_ratio_sql(fact)))


def clean(rows: DataFrame, fact: Fact = TRIPS) -> DataFrame:
    """Filter a batch or streaming DataFrame to its clean rows and add the ratio column."""
    return with_ratio(rows.where(is_clean(fact)), fact)


def clean_sql(table: str = "bronze", fact: Fact = TRIPS) -> str:
    """Return the SQL equivalent of ``clean`` for the given table or view."""
    return f"""
        SELECT *, {_ratio_sql(fact)} AS {quote(fact.ratio)}
        FROM IDENTIFIER({literal(table)})
        WHERE {_is_clean_sql(fact)}"""


def filter_valid_rows(
    rows: DataFrame,
    fact: Fact = TRIPS,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
) -> DataFrame:
    """Keep the clean rows, add the ratio column and enforce the expectations."""
    return enforce_expectations(clean(rows, fact), expectations)


def to_silver(
    bronze_df: DataFrame,
    run_time: datetime | None = None,
    fact: Fact = TRIPS,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
) -> DataFrame:
    """Return the valid rows with ``updated_at`` set to the run time."""
    return stamp(filter_valid_rows(bronze_df, fact, expectations), UPDATED_AT, run_time)


def _is_clean_sql(fact: Fact) -> str:
    return f"{quote(fact.amount)} > 0 AND {quote(fact.quantity)} > 0"


def _ratio_sql(fact: Fact) -> str:
    amount = quote(fact.amount)
    quantity = quote(fact.quantity)
    return f"IF({quantity} > 0, {rounded_quotient(amount, quantity)}, 0D)"
