"""Compare the source of an upsert with its target, without changing either."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from terrace.functions.sqltext import quote, quote_all
from terrace.operators.columns import columns_except
from terrace.operators.joins import join_on


def find_ambiguous_keys(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Return the target keys that match multiple source rows, with ``source_rows`` and ``target_rows`` counts."""
    duplicate_keys_df = (
        source_df.groupBy(*quote_all(keys))
        .agg(count("*").alias("source_rows"))
        .where("source_rows > 1")
    )
    target_counts_df = target_df.groupBy(*quote_all(keys)).agg(
        count("*").alias("target_rows")
    )
    return join_on(duplicate_keys_df, target_counts_df, keys, null_safe=null_safe)


def describe_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Annotate each source row with the change an upsert would make. Both sides must have one row per key.

    ``change_type`` is inserted, updated or unchanged, and ``changed_columns`` lists an updated
    row's differing columns in table order. The ``ignore`` columns are not compared.
    """
    target_only_cols = columns_except(target_df.columns, source_df.columns)
    compare_cols = columns_except(
        target_df.columns, [*keys, *ignore, *target_only_cols]
    )
    before_df = target_df.select(
        *quote_all(keys), struct(*quote_all(compare_cols)).alias("_before")
    )
    diff_exprs = (
        when(expr(f"{quote(name)} IS DISTINCT FROM _before.{quote(name)}"), name)
        for name in compare_cols
    )
    differences = col("_differences")
    change_type = (
        when(differences.isNull(), "inserted")
        .when(differences == "", "unchanged")
        .otherwise("updated")
    )
    return (
        join_on(source_df, before_df, keys, "left")
        .withColumn(
            "_differences", when(isnotnull("_before"), concat_ws(",", *diff_exprs))
        )
        .withColumns(
            {
                "change_type": change_type,
                "changed_columns": nullif(differences, lit("")),
            }
        )
        .drop("_before", "_differences")
    )
