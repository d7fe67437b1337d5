"""Independent DuckDB reference queries for the expected output of the ``streams`` jobs."""

from terrace.jobs import duckdb_sql as sql

STREAM_BRONZE_SCHEMA_CHANGE_SQL = (
    "SELECT * FROM raw_trips UNION ALL BY NAME SELECT * FROM booked_trips"
)

STREAM_MEDALLION_TO_REPORTING_SQL = sql.gold(sql.RECORDS, sql.VALID, "received_at")

STREAM_CORRECTIONS_UPSERT_SQL = f"""
    WITH corrections AS {sql.latest("trip_corrections", where="trip_id IS NOT NULL")}
    SELECT *, false AS corrected
    FROM {sql.latest("raw_trips", where="trip_id IS NOT NULL")} ANTI JOIN corrections USING (trip_id)
    UNION ALL SELECT *, true FROM corrections"""

STREAM_GOLD_UNDER_CORRECTIONS_SQL = sql.gold(
    f"({STREAM_CORRECTIONS_UPSERT_SQL})", sql.VALID
)

STREAM_HOURLY_ZONE_METRICS_SQL = f"""
    SELECT to_timestamp(floor(epoch(pickup_datetime) / 3600) * 3600) AS hour_start, pickup_zip,
        count(*) AS total_trips, {sql.total()} AS total_revenue
    FROM raw_trips WHERE {sql.VALID} AND epoch_us(received_at) - epoch_us(pickup_datetime) BETWEEN 0 AND 86400000000
    GROUP BY 1, 2"""

STREAM_EXPECTATION_METRICS_SQL = " UNION ALL ".join(
    f"""SELECT {sql.utc_date("received_at")} AS received_date, '{name}' AS expectation, count(*) AS checked_rows,
            count(*) FILTER (({condition}) IS NOT TRUE) AS failed_rows, failed_rows / checked_rows AS failure_rate
        FROM raw_trips GROUP BY 1"""
    for name, condition, _ in sql.EXPECTATIONS
)
