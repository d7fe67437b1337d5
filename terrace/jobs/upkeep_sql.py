"""Independent DuckDB reference queries for the expected output of the ``upkeep`` jobs."""

from terrace.jobs import duckdb_sql as sql

TABLE_WRITE_MODES_SQL = " UNION ALL ".join(
    f"""SELECT '{mode}' AS write_mode, {exists} AS target_existed, {exists and mode == "error"} AS refused,
            count(*) FILTER ({exists and mode != "overwrite"} AND o_orderstatus = 'F') AS old_rows,
            count(*) FILTER ({not exists or mode in ("append", "overwrite")} AND o_orderstatus IS DISTINCT FROM 'F')
                AS new_rows
        FROM orders"""
    for mode in ("append", "overwrite", "ignore", "error")
    for exists in (True, False)
)

SILVER_EXPORT_BY_MONTH_VENDOR_SQL = f"""
    SELECT *, {sql.ratio()} AS fare_per_mile, strftime({sql.utc_date("pickup_datetime")}, '%Y-%m') AS pickup_month
    FROM raw_trips WHERE {sql.VALID}"""

COMPACT_TABLE_SQL = "SELECT * FROM raw_trips"

BACKFILL_DATE_RANGE_SQL = f"""
    SELECT *, {sql.ratio()} AS fare_per_mile, {sql.utc_date("pickup_datetime")} AS pickup_date,
        (pickup_date BETWEEN DATE '2025-02-15' AND DATE '2025-03-07') IS TRUE AS backfilled
    FROM raw_trips WHERE {sql.VALID} AND (backfilled OR {sql.DELIVERY} < 3)"""
