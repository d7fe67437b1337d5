"""Independent DuckDB reference queries for the ``catalog`` jobs."""

from terrace.jobs import duckdb_sql as sql

_VALID_WITH_TRIP_ID = f"{sql.VALID} AND trip_id IS NOT NULL"

MEDALLION_CATALOG_ENVIRONMENTS_SQL = f"""
    WITH
    states(run_number, environment, batches) AS (
        VALUES (1, 'prod', [1]), (2, 'prod', [1]), (2, 'dev', [2]), (3, 'prod', [1, 2]), (3, 'dev', [2])),
    arrived AS (SELECT *, 1 AS batch FROM raw_trips UNION ALL SELECT *, 2 FROM trip_corrections),
    bronze AS (SELECT * FROM states JOIN arrived ON list_contains(batches, batch)),
    silver AS (
        SELECT * FROM bronze WHERE {_VALID_WITH_TRIP_ID}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY run_number, environment, trip_id ORDER BY batch DESC, received_at DESC, record_id DESC))
    SELECT run_number, environment, layer, pickup_zip, count(*) AS total_trips, {sql.total()} AS total_revenue
    FROM (SELECT *, 'bronze' AS layer FROM bronze
        UNION ALL SELECT *, unnest(['silver', 'gold', 'reporting', 'export']) FROM silver)
    GROUP BY 1, 2, 3, 4"""

CATALOG_SHARED_TABLE_LOAD_SQL = f"""
    SELECT DISTINCT *, IF({sql.DELIVERY} = 1, 1, 2) AS load_number FROM raw_trips WHERE {sql.DELIVERY} <> 2
    UNION ALL SELECT *, 0 FROM raw_trips WHERE {sql.DELIVERY} = 2"""

_WIDER_TRIPS = "SELECT *, NULL::VARCHAR AS booking_channel, NULL::DOUBLE AS booking_fee, NULL::VARCHAR AS rider_note"
_MIGRATED = f"{_WIDER_TRIPS} FROM raw_trips UNION ALL BY NAME FROM booked_trips"
_MIGRATION_STEPS = (
    {"bronze": "FROM raw_trips LIMIT 0", "staging": "FROM booked_trips LIMIT 0"},
    {"bronze": "FROM raw_trips", "staging": "FROM booked_trips"},
    {"bronze": f"{_WIDER_TRIPS} FROM raw_trips", "staging": "FROM booked_trips"},
    {"bronze": _MIGRATED, "staging": "FROM booked_trips"},
    {"bronze": _MIGRATED},
)

CATALOG_SCHEMA_MIGRATION_SQL = " UNION ALL ".join(
    f"""
    SELECT {step} AS step_number, '{name}' AS table_name, column_name, ordinal,
        MAP {{'VARCHAR': 'string', 'INTEGER': 'int', 'BIGINT': 'bigint', 'DOUBLE': 'double',
            'TIMESTAMP WITH TIME ZONE': 'timestamp'}}[column_type] AS data_type,
        (SELECT count(*) FROM ({query})) AS table_rows, filled_rows
    FROM (SELECT *, row_number() OVER () AS ordinal FROM (DESCRIBE {query}))
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({query})) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
    USING (column_name)"""
    for step, tables in enumerate(_MIGRATION_STEPS, start=1)
    for name, query in tables.items()
)
