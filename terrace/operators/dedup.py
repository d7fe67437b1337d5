"""Deduplicate rows by key. Null is treated as a regular key value, and values from different rows are never mixed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, isnotnull, struct

from terrace.functions.sqltext import quote_all
from terrace.operators.columns import require_columns, require_keys
from terrace.schemas import ARRIVAL_ORDER


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
    *,
    unless_in: DataFrame | None = None,
) -> DataFrame:
    """Return the latest row per key by the ``order`` columns, or an arbitrary one if ``order`` is empty.

    Keys that already exist in ``unless_in`` are excluded without an additional shuffle.
    """
    return _deduplicate_by_order(df, keys, order, desc_nulls_last, unless_in)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
    *,
    unless_in: DataFrame | None = None,
) -> DataFrame:
    """Like ``keep_latest``, but return the earliest row per key."""
    return _deduplicate_by_order(df, keys, order, asc_nulls_last, unless_in)


def deduplicate_records(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct rows of ``record_id`` and the given columns. Only those columns are shuffled."""
    return df.select("record_id", *columns).distinct()


def _deduplicate_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sort_direction: Callable[[str], Column],
    existing_df: DataFrame | None,
) -> DataFrame:
    require_keys(df.columns, keys, "the batch")
    require_columns(df.columns, order, "the batch")
    if existing_df is None:
        return _first_per_key(
            df, keys, [sort_direction(column) for column in quote_all(order or keys)]
        )
    # Existing keys get a null _row, which is cheap to shuffle and sorts ahead of all incoming rows with that key.
    packed_df = df.select(*quote_all(keys), struct("*").alias("_row"))
    candidates_df = packed_df.unionByName(
        existing_df.select(*quote_all(keys)), allowMissingColumns=True
    )
    sort_exprs = [
        isnotnull("_row"),
        *(sort_direction(f"_row.{column}") for column in quote_all(order)),
    ]
    return (
        _first_per_key(candidates_df, keys, sort_exprs)
        .where("_row IS NOT NULL")
        .select("_row.*")
    )


def _first_per_key(
    df: DataFrame, keys: Sequence[str], sort_exprs: Sequence[Column]
) -> DataFrame:
    # Spark also applies "_place = 1" before the shuffle (a partial WindowGroupLimit), so each input
    # task emits only one row per key, regardless of skew.
    row_number = F.row_number().over(
        Window.partitionBy(*quote_all(keys)).orderBy(*sort_exprs)
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")
