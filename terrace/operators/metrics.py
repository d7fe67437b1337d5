"""Aggregate silver rows into gold metrics: count, total and averages per group.

Rounded averages are not additive, so metrics are derived from *totals*: unrounded partial aggregates.
Totals from separate batches merge exactly, so an incrementally maintained gold table matches a
full rebuild. Every step is a hash aggregate with partial aggregation before the shuffle, so
skewed groups add no extra cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, desc, expr, lit

from terrace.functions import money
from terrace.functions.sqltext import literal, quote, quote_all
from terrace.schemas import TRIPS, Fact


def group_metrics(silver_df: DataFrame, fact: Fact = TRIPS) -> DataFrame:
    """Compute gold metrics per group. The result is unsorted, since writing it to a table needs no ordering."""
    return finalize_totals(group_totals(silver_df, fact), fact)


def by_revenue(gold_df: DataFrame, fact: Fact = TRIPS) -> DataFrame:
    """Sort gold rows by total descending, then by group."""
    return gold_df.orderBy(desc(quote(fact.total)), *quote_all(fact.group))


def group_metrics_sql(
    table: str = "silver", fact: Fact = TRIPS, *, ordered: bool = True
) -> str:
    """Return ``group_metrics`` as a SQL query over a table or view, sorted like ``by_revenue`` if ``ordered``."""
    group_by = ", ".join(quote_all(fact.group))
    return f"""
        SELECT {", ".join(_metric_exprs(fact))}
        FROM (SELECT {group_by}, {", ".join(_totals(fact))} FROM IDENTIFIER({literal(table)}) GROUP BY {group_by})
        {f"ORDER BY {quote(fact.total)} DESC, {group_by}" if ordered else ""}"""


def group_totals(silver_df: DataFrame, fact: Fact = TRIPS) -> DataFrame:
    """Return one row of unrounded totals per group."""
    return silver_df.groupBy(*quote_all(fact.group)).agg(*map(expr, _totals(fact)))


def combine_totals(totals_df: DataFrame, fact: Fact = TRIPS) -> DataFrame:
    """Merge partial totals into one row per group."""
    return totals_df.groupBy(*quote_all(fact.group)).agg(
        *map(expr, _merge_totals_exprs(fact))
    )


def merge_affected_totals(
    existing_df: DataFrame, new_df: DataFrame, fact: Fact = TRIPS
) -> DataFrame:
    """Merge existing and new totals, returning only the groups present in ``new_df``."""
    return (
        new_df.withColumn("_added", lit(True))
        .unionByName(
            existing_df.select(*quote_all(new_df.columns)), allowMissingColumns=True
        )
        .groupBy(*quote_all(fact.group))
        .agg(*map(expr, _merge_totals_exprs(fact)), bool_or("_added").alias("_added"))
        .where("_added")
        .drop("_added")
    )


def finalize_totals(
    totals_df: DataFrame, fact: Fact = TRIPS, *, keep_totals: bool = False
) -> DataFrame:
    """Convert totals to rounded gold metrics, optionally followed by the unrounded totals columns."""
    totals_cols = (
        [name for name in totals_df.columns if name not in fact.group]
        if keep_totals
        else []
    )
    return totals_df.selectExpr(*_metric_exprs(fact), *totals_cols)


def _totals(fact: Fact) -> list[str]:
    return [
        "count(1) AS _rows",
        f"{money.build_sum_state(quote(fact.amount))} AS _amount",
        f"{money.build_sum_state(quote(fact.ratio))} AS _ratio",
        f"{money.build_sum_state(quote(fact.quantity))} AS _quantity",
        *([f"max({quote(fact.time)}) AS _latest"] if fact.time else []),
    ]


def _merge_totals_exprs(fact: Fact) -> list[str]:
    return [
        "sum(_rows) AS _rows",
        *(
            f"{money.merge_sum_states(name)} AS {name}"
            for name in ("_amount", "_ratio", "_quantity")
        ),
        *(["max(_latest) AS _latest"] if fact.time else []),
    ]


def _metric_exprs(fact: Fact) -> list[str]:
    return [
        *quote_all(fact.group),
        f"_rows AS {quote(fact.count)}",
        f"{money.rounded_total('_amount')} AS {quote(fact.total)}",
        f"{money.rounded_mean('_amount')} AS {quote(fact.avg_amount)}",
        f"{money.rounded_mean('_ratio')} AS {quote(fact.avg_ratio)}",
        f"{money.rounded_mean('_quantity')} AS {quote(fact.avg_quantity)}",
        *([f"_latest AS {quote(fact.latest)}"] if fact.time else []),
    ]
