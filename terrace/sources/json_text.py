"""Parse JSON records with an explicit schema.

Fields are read as strings and cast individually, so an invalid value does not affect other fields.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from terrace.functions.sqltext import literal, quote, quote_all
from terrace.operators.columns import convert_text

OK = "ok"
BAD_TYPE = "bad_type"
MALFORMED = "malformed"

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"


def parse_json_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each file's ``content`` with parsed ``objects``, or null if it is not a single array of objects."""
    passthrough_cols = quote_all(name for name in files_df.columns if name != "content")
    parsed_df = files_df.selectExpr(
        *passthrough_cols,
        f"{_strict_parse_sql('content', columns, in_array=True)} AS _items",
    )
    return parsed_df.selectExpr(
        *passthrough_cols,
        "IF(exists(_items, item -> item IS NULL), NULL, _items) AS objects",
    )


def explode_json_records(parsed_df: DataFrame) -> DataFrame:
    """Explode the output of ``parse_json_files`` into one row per object, with its fields as strings."""
    return parsed_df.selectExpr("* EXCEPT (objects)", "inline(objects)")


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line with a non-blank ``payload``, adding a ``status`` and the columns of ``schema``.

    The status is ``malformed`` unless the payload is exactly one complete object, and ``bad_type`` if
    any value fails to cast.
    """
    passthrough_cols = quote_all(lines_df.columns)
    parsed_df = (
        lines_df.where("trim(payload) <> ''")
        .selectExpr(
            "*",
            f"{_strict_parse_sql('payload', schema.names, in_array=False)} AS _object",
        )
        .selectExpr(*passthrough_cols, "_object IS NULL AS _malformed", "_object.*")
    )
    status_expr = f"CASE WHEN _malformed THEN '{MALFORMED}' WHEN _failures > 0 THEN '{BAD_TYPE}' ELSE '{OK}' END"
    typed_df = convert_text(parsed_df, schema, "_failures", subseconds=True)
    return typed_df.selectExpr(
        *passthrough_cols, f"{status_expr} AS status", *quote_all(schema.names)
    )


def _strict_parse_sql(json_expr: str, columns: Sequence[str], *, in_array: bool) -> str:
    """Build SQL that parses exactly one JSON object, or one array of objects, and otherwise returns null.

    Spark stops after the first JSON value and ignores trailing content. To detect this, the input is
    parsed as ``[input, sentinel]``, where the sentinel is second only if there is no trailing content.
    The sentinel contains the input's hash, so the input cannot spoof it.
    """
    schema_ddl = (
        "STRUCT<" + ", ".join(f"{quote(name)}: STRING" for name in columns) + ">"
    )
    sentinel_prefix = "{" + json.dumps(columns[0]) + ':"'
    sentinel_suffix = '"}'
    sentinel_expr = "parsed.pair[1]"
    if in_array:
        schema_ddl = f"ARRAY<{schema_ddl}>"
        sentinel_prefix = f"[{sentinel_prefix}"
        sentinel_suffix = f"{sentinel_suffix}]"
        sentinel_expr = f"get({sentinel_expr}, 0)"
    hash_expr = f"string(xxhash64({json_expr}))"
    concat_args = (
        literal('{"pair":['),
        json_expr,
        literal("," + sentinel_prefix),
        hash_expr,
        literal(sentinel_suffix + "]}"),
    )
    parse_expr = f"from_json(concat({', '.join(concat_args)}), {literal(f'pair ARRAY<{schema_ddl}>, corrupt STRING')}, {_STRICT_JSON_OPTIONS})"
    is_well_formed = f"parsed.corrupt IS NULL AND size(parsed.pair) = 2 AND {sentinel_expr}.{quote(columns[0])} = {hash_expr}"
    # The single-element array binds the parsed value to a lambda variable, so it is evaluated only once.
    return f"transform(array({parse_expr}), parsed -> IF({is_well_formed}, parsed.pair[0], NULL))[0]"
