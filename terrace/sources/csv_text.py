"""Parse CSV files with differing headers.

Spark's CSV reader applies one header to all files and maps columns by position. This parser maps them
by each file's own header, in one pass of built-in functions with no shuffle, for any number of headers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from terrace.functions.sqltext import literal, quote, quote_all

# A cell is quoted text, where "" escapes a quote, or unquoted text up to a comma or line ending. The
# possessive quantifiers never backtrack, so a long cell cannot cause a stack overflow.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = f"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def parse_csv_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each file's ``content`` into one row per data record, with ``columns`` as strings.

    Other input columns are passed through. Empty cells, missing cells and columns absent from the
    header are null; unknown columns, extra cells and empty lines are ignored.
    """
    passthrough_cols = quote_all(name for name in files_df.columns if name != "content")
    column_names_sql = ", ".join(map(literal, columns))
    value_exprs = [
        f"nullif(get(_cells, _positions[{index}]), '') AS {quote(name)}"
        for index, name in enumerate(columns)
    ]
    return (
        files_df.selectExpr(
            *passthrough_cols,
            f"array_remove(regexp_extract_all(content, {literal(_RECORD_PATTERN)}, 0), '') AS _records",
        )
        .selectExpr("*", f"{_split_cells_sql('get(_records, 0)')} AS _header")
        .selectExpr(
            "*",
            f"transform(array({column_names_sql}), name -> int(array_position(_header, name)) - 1) AS _positions",
        )
        .selectExpr(
            *passthrough_cols,
            "_positions",
            "explode(slice(_records, 2, size(_records))) AS _record",
        )
        .selectExpr(
            *passthrough_cols, "_positions", f"{_split_cells_sql('_record')} AS _cells"
        )
        .selectExpr(*passthrough_cols, *value_exprs)
    )


def _split_cells_sql(record_expr: str) -> str:
    raw_cells_expr = f"regexp_extract_all(concat({record_expr}, ','), {literal(f'({_CELL_PATTERN}),')}, 1)"
    unquote_expr = """IF(cell LIKE '"%"', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return f"""IF(contains({record_expr}, '"'), transform({raw_cells_expr}, cell -> {unquote_expr}), split({record_expr}, ','))"""
