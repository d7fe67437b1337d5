"""Quote and escape identifiers and literals for Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def quote(name: str) -> str:
    """Quote a single identifier, which may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def named(name: str) -> Column:
    """Return the column with this exact name. ``F.col`` would parse a dot as nested field access."""
    return col(quote(name))


def literal(text: str) -> str:
    """Escape text as a SQL string literal, preventing Spark's ``${variable}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def identifier(name: str) -> str:
    """Wrap an optionally qualified table, view or schema name in ``IDENTIFIER`` to prevent SQL injection."""
    return f"IDENTIFIER({literal(name)})"


def is_in_list(expression: str, values: Iterable[str | int]) -> Column:
    """Build an IN predicate for a long list, where ``isin`` would make one JVM call per value."""
    values_sql = ", ".join(
        literal(value) if isinstance(value, str) else str(value) for value in values
    )
    return expr(f"{expression} IN ({values_sql})" if values_sql else "false")


def type_name(data_type: DataType) -> str:
    """Return the DDL type string for a CAST or column definition, with all nested fields nullable."""
    if isinstance(data_type, StructType):
        return (
            "STRUCT<"
            + ", ".join(f"{quote(f.name)}: {type_name(f.dataType)}" for f in data_type)
            + ">"
        )
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{type_name(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"MAP<{type_name(data_type.keyType)}, {type_name(data_type.valueType)}>"
    return data_type.simpleString().upper()
