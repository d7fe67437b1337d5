"""Independent DuckDB reference queries for the expected output of the ``statements`` jobs."""

from terrace.jobs import duckdb_sql as sql
from terrace.jobs.statements import VENDOR_SHARES

CREATE_LAYER_TABLES_SQL = """
    WITH source AS (
        SELECT list(column_name || ' ' || CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(column_type, ' ', 1)) END) || ['ingestion_timestamp timestamp'] AS bronze
        FROM (DESCRIBE raw_trips)),
    layers AS (
        SELECT 'bronze' AS layer, bronze AS entries, (SELECT count(*) FROM raw_trips) AS table_rows FROM source
        UNION ALL SELECT 'silver', bronze || ['fare_per_mile double', 'updated_at timestamp'], 0 FROM source
        UNION ALL SELECT 'gold', ['pickup_zip string', 'total_trips bigint', 'total_revenue double', 'avg_fare double',
            'avg_fare_per_mile double', 'avg_trip_distance double', 'last_updated timestamp'], 0)
    SELECT layer, split_part(entry, ' ', 1) AS column_name, CAST(ordinal AS INT) AS ordinal,
        split_part(entry, ' ', 2) AS data_type, true AS is_nullable, table_rows
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS ordinal FROM layers)"""

CLEAN_BOOKED_TRIPS_SQL = (
    f"SELECT *, {sql.ratio()} AS fare_per_mile FROM booked_trips WHERE {sql.CLEAN}"
)

BOOKED_ZONE_METRICS_SQL = sql.gold("booked_trips", sql.CLEAN)

MEDALLION_SQL_RUN_SQL = sql.gold("raw_trips", sql.CLEAN)

VENDOR_SHARES_SQL = f"""
    WITH silver AS (SELECT * FROM raw_trips WHERE {sql.VALID}), gold AS ({sql.gold("silver")})
    SELECT * FROM ({VENDOR_SHARES})"""
