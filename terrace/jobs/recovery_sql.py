"""Independent DuckDB reference queries for the expected output of the ``recovery`` jobs."""

from terrace.jobs import duckdb_sql as sql

MEDALLION_RESTART_AFTER_STOP_SQL = " UNION ALL ".join(
    f"""SELECT {run_number} AS run_number, '{layer}' AS layer, {row_count_expr} AS row_count, count(*) AS trip_count
        FROM raw_trips WHERE {sql.DELIVERY} <= {run_number} AND {condition}"""
    for run_number in (1, 2, 3)
    for layer, row_count_expr, condition in (
        ("bronze", "count(*)", "true"),
        ("silver", "count(*)", sql.VALID),
        ("gold", "count(DISTINCT pickup_zip)", sql.VALID),
        ("reporting", "count(DISTINCT pickup_zip)", sql.VALID),
    )
)
