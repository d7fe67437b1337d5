"""Independent DuckDB reference queries for the expected output of the ``incremental`` jobs."""

from terrace.jobs import duckdb_sql as sql
from terrace.schemas import RIDE_KEY

HIGH_WATER_MARK_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, max({column}) AS latest_timestamp FROM {table}"
    for table in ("raw_trips", "trip_corrections")
    for column in ("received_at", "pickup_datetime", "dropoff_datetime")
)


def _high_water_mark_load_sql(load_number: int) -> str:
    high_water_mark = f"(SELECT max(pickup_datetime) FROM after_{load_number - 1})"
    return f"""SELECT * FROM after_{load_number - 1} UNION ALL SELECT *, {load_number} FROM raw_trips
        WHERE {sql.DELIVERY} <= {load_number} AND ({high_water_mark} IS NULL OR pickup_datetime > {high_water_mark})"""


INCREMENTAL_LOAD_BY_MARK_SQL = f"""
    WITH after_1 AS (SELECT *, 1 AS load_number FROM raw_trips WHERE {sql.DELIVERY} = 1), after_2 AS ({_high_water_mark_load_sql(2)})
    {_high_water_mark_load_sql(3)}"""


def _lookback_load_sql(load_number: int) -> str:
    high_water_mark = f"(SELECT max(epoch_us(pickup_datetime)) FROM after_{load_number - 1} WHERE pickup_datetime <= received_at)"
    return f"""SELECT * FROM after_{load_number - 1} UNION ALL
        SELECT *, {load_number} FROM {sql.RECORDS} ANTI JOIN after_{load_number - 1} USING (record_id)
        WHERE {sql.DELIVERY} <= {load_number} AND ({high_water_mark} IS NULL OR epoch_us(pickup_datetime) >= {high_water_mark} - 259200000000)"""


INCREMENTAL_LOAD_WITH_LOOKBACK_SQL = f"""
    WITH after_1 AS (SELECT *, 1 AS load_number FROM {sql.RECORDS} WHERE {sql.DELIVERY} = 1),
    after_2 AS ({_lookback_load_sql(2)})
    {_lookback_load_sql(3)}"""

APPEND_DEDUP_WITHIN_BATCH_SQL = f"""
    SELECT *, {sql.DELIVERY} AS load_number FROM {sql.latest("raw_trips", f"trip_id, {sql.DELIVERY}")}"""

APPEND_DEDUP_AGAINST_TARGET_SQL = f"""
    SELECT * EXCLUDE (load_number), load_number AS delivery_number FROM ({APPEND_DEDUP_WITHIN_BATCH_SQL})
    QUALIFY load_number = min(load_number) OVER (PARTITION BY trip_id)"""

DEDUP_KEEP_LATEST_SQL = f"SELECT * FROM {sql.latest('raw_trips')}"

SILVER_OVERWRITE_DEDUP_COMPOSITE_SQL = f"""
    SELECT *, {sql.ratio()} AS fare_per_mile FROM {sql.latest("raw_trips", ", ".join(RIDE_KEY), sql.VALID)}"""

GOLD_INCREMENTAL_STATE_SQL = sql.gold("raw_trips", sql.VALID, "received_at")

GOLD_AFFECTED_ZONE_REFRESH_SQL = f"""
    WITH corrections AS {sql.latest("trip_corrections", where="trip_id IS NOT NULL")},
    first_silver AS (SELECT * FROM {sql.latest("raw_trips", where="trip_id IS NOT NULL")} WHERE {sql.VALID}),
    entered AS (SELECT * FROM corrections WHERE {sql.VALID}),
    silver AS (SELECT * FROM first_silver ANTI JOIN corrections USING (trip_id) UNION ALL SELECT * FROM entered),
    affected AS (
        SELECT pickup_zip FROM first_silver SEMI JOIN corrections USING (trip_id) UNION SELECT pickup_zip FROM entered)
    SELECT *, pickup_zip IN (SELECT pickup_zip FROM affected) AS refreshed FROM ({sql.gold("silver")})"""

GOLD_DAILY_ZONE_MERGE_SQL = f"""
    SELECT {sql.utc_date("pickup_datetime")} AS pickup_date, pickup_zip, {sql.metrics()},
        max({sql.DELIVERY}) AS last_delivery
    FROM raw_trips WHERE {sql.VALID} AND pickup_datetime IS NOT NULL GROUP BY 1, 2"""
