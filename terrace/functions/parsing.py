"""Strict parsing of strings into typed values.

Spark's built-in casts accept many malformed values, such as ``1d`` or ``NaN`` for a double and
``2025`` for a timestamp. Here a string must match the expected format, or the result is null.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from terrace.functions.sqltext import literal, type_name

_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIME = _DATE + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION = r"(?:\.[0-9]{1,9})?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})?"


def parse_strictly(text: str, data_type: DataType, *, subseconds: bool = False) -> str:
    """Parse a string as ``data_type``, returning null for invalid input instead of raising an error.

    Integers are ASCII digits with an optional sign. Other numbers must be finite and may have a decimal point
    and an exponent. Timestamps are ``yyyy-MM-dd HH:mm:ss``, with ``T`` allowed as the separator, and are in
    UTC unless ``Z`` or an offset follows; ``subseconds`` also allows fractional seconds.
    """
    cast_expr = f"try_cast({text} AS {type_name(data_type)})"
    local_time_pattern = _LOCAL_TIME + (_FRACTION if subseconds else "")
    if isinstance(data_type, IntegralType):
        is_valid = _matches_pattern(text, _INTEGER)
    elif isinstance(data_type, FractionalType):
        is_valid = f"abs({cast_expr}) < double('Infinity') AND {_matches_pattern(text, _NUMBER)}"
    elif isinstance(data_type, DateType):
        is_valid = _matches_pattern(text, _DATE)
    elif isinstance(data_type, TimestampNTZType):
        is_valid = _matches_pattern(text, local_time_pattern)
    elif isinstance(data_type, TimestampType):
        is_valid = _matches_pattern(text, local_time_pattern + _ZONE)
        has_zone = f"endswith({text}, 'Z') OR substr({text}, -6, 1) IN ('+', '-')"
        cast_expr = (
            f"try_cast(IF({has_zone}, {text}, concat({text}, 'Z')) AS TIMESTAMP_LTZ)"
        )
    else:
        return cast_expr
    return f"IF({is_valid}, {cast_expr}, NULL)"


def _matches_pattern(text: str, pattern: str) -> str:
    anchored_pattern = literal(rf"\A{pattern}\z")
    return f"{text} RLIKE {anchored_pattern}"
