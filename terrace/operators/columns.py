"""Helpers for column validation, schema alignment, audit timestamps and type conversion."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from terrace.functions.parsing import parse_strictly
from terrace.functions.sqltext import quote, quote_all, type_name
from terrace.functions.utc import instant, now


def require_columns(
    available: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise ValueError if any required column is missing. Matching is case-insensitive, as in Spark."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise ValueError(f"{dataset_name} lacks the columns {missing}")


def require_keys(
    available: Iterable[str], keys: Sequence[str] | None, dataset_name: str
) -> None:
    """Raise ValueError unless ``keys`` is a non-empty sequence of available column names."""
    if not keys or isinstance(keys, str):
        raise ValueError("keys must be a list of at least one column name")
    require_columns(available, keys, dataset_name)


def columns_except(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, matching by name and filling missing columns with null."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    source_cols = {name.lower(): quote(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({source_cols.get(c.name.lower(), 'NULL')} AS {type_name(c.dataType)}) AS {quote(c.name)}"
            for c in schema
        )
    )


def stamp(df: DataFrame, column: str, timestamp: datetime | None = None) -> DataFrame:
    """Add a literal timestamp column (default: now) that stays the same if the DataFrame is recomputed."""
    return df.withColumn(column, instant(timestamp or now()))


def standardize_types(
    df: DataFrame, schema: StructType, error_count_col: str = "bad_values"
) -> DataFrame:
    """Parse the string columns named in ``schema``, after trimming spaces and replacing empty strings with null."""
    require_columns(df.columns, schema.names, "the text table")
    trimmed_cols = {
        name: expr(f"nullif(trim({quote(name)}), '')") for name in schema.names
    }
    return convert_text(df.withColumns(trimmed_cols), schema, error_count_col)


def convert_text(
    df: DataFrame, schema: StructType, error_count_col: str, *, subseconds: bool = False
) -> DataFrame:
    """Parse the string columns named in ``schema`` into their declared types, leaving other columns unchanged.

    Values that fail to parse become null and are counted per row in the new ``error_count_col`` column.
    """
    raw_cols = {column.name: f"_text_{index}" for index, column in enumerate(schema)}
    parse_exprs = [
        f"{parse_strictly(raw_cols[c.name], c.dataType, subseconds=subseconds)} AS {quote(c.name)}"
        for c in schema
    ]
    error_count_expr = " + ".join(
        f"int({raw_cols[name]} IS NOT NULL AND {quote(name)} IS NULL)"
        for name in schema.names
    )
    parsed_df = df.withColumnsRenamed(raw_cols).selectExpr("*", *parse_exprs)
    return parsed_df.selectExpr(
        *quote_all(df.columns), f"{error_count_expr} AS {quote(error_count_col)}"
    )
