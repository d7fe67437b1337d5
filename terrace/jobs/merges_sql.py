"""Independent DuckDB reference queries for the expected output of the ``merges`` jobs."""

from terrace.jobs import duckdb_sql as sql
from terrace.schemas import TRIP_SCHEMA

BRONZE_MERGE_INSERT_ONLY_SQL = """
    SELECT *, 1 AS load_number FROM raw_trips
    UNION ALL SELECT *, 2 FROM trip_corrections ANTI JOIN raw_trips USING (trip_id)"""

SILVER_MERGE_UPSERT_SQL = f"""
    WITH source AS {sql.latest("trip_corrections", where=sql.VALID)}
    SELECT *, {sql.ratio()} AS fare_per_mile, {sql.run_time(1)} AS updated_at
    FROM {sql.latest("raw_trips", where=sql.VALID)} ANTI JOIN source USING (trip_id)
    UNION ALL SELECT *, {sql.ratio()}, {sql.run_time(2)} FROM source"""

_BILLING_COLUMNS = ("fare_amount", "tip_amount", "total_amount")

MERGE_SELECTED_COLUMNS_SQL = f"""
    WITH source AS {sql.latest("trip_corrections")}
    SELECT target.* REPLACE (
        {", ".join(f"IF(source.trip_id IS NULL, target.{name}, source.{name}) AS {name}" for name in _BILLING_COLUMNS)})
    FROM raw_trips AS target LEFT JOIN source ON target.trip_id = source.trip_id
    UNION ALL BY NAME
    SELECT record_id, trip_id, pickup_zip, received_at, {", ".join(_BILLING_COLUMNS)}
    FROM source ANTI JOIN raw_trips USING (trip_id)"""

MERGE_COMPOSITE_KEY_SQL = f"""
    WITH source AS {sql.latest("trip_corrections", "vendor_id, trip_id")}
    SELECT *, 1 AS load_number
    FROM {sql.latest("raw_trips", "vendor_id, trip_id")} ANTI JOIN source USING (vendor_id, trip_id)
    UNION ALL SELECT *, 2 FROM source"""

MERGE_NULL_SAFE_ROUTES_SQL = f"""
    SELECT pickup_zip, dropoff_zip, count(*) AS total_trips, {sql.total()} AS total_revenue,
        max({sql.DELIVERY}) AS last_delivery
    FROM raw_trips WHERE {sql.CLEAN} GROUP BY 1, 2"""

MERGE_AMBIGUITY_GUARD_SQL = """
    SELECT trip_id, source_rows, target_rows
    FROM (SELECT trip_id, count(*) AS source_rows FROM trip_corrections GROUP BY trip_id HAVING count(*) > 1)
    JOIN (SELECT trip_id, count(*) AS target_rows FROM raw_trips GROUP BY trip_id) USING (trip_id)"""

MERGE_PARTITIONED_TARGET_SQL = f"""
    WITH source AS {sql.latest("trip_corrections", where="trip_id IS NOT NULL")}
    SELECT *, {sql.utc_date("pickup_datetime")} AS pickup_date, 0 AS last_delivery
    FROM {sql.latest("raw_trips", where="trip_id IS NOT NULL")} ANTI JOIN source USING (trip_id)
    UNION ALL SELECT *, {sql.utc_date("pickup_datetime")}, {sql.DELIVERY} FROM source"""

_DIFFERENCES = ", ".join(
    f"IF(source.{name} IS DISTINCT FROM target.{name}, '{name}', NULL)"
    for name in TRIP_SCHEMA.names
)

MERGE_CHANGE_AUDIT_SQL = f"""
    SELECT source.trip_id, source.record_id,
        CASE WHEN target.trip_id IS NULL THEN 'inserted' WHEN coalesce({_DIFFERENCES}) IS NULL THEN 'unchanged'
            ELSE 'updated' END AS change_type,
        IF(change_type = 'updated', concat_ws(',', {_DIFFERENCES}), NULL) AS changed_columns
    FROM {sql.latest("trip_corrections")} AS source
    LEFT JOIN {sql.latest("raw_trips")} AS target ON source.trip_id = target.trip_id"""

GENERIC_UPSERT_ORDERS_SQL = """
    SELECT coalesce(o_orderkey, l_orderkey) AS o_orderkey, o_custkey, o_orderstatus,
        IF(l_orderkey IS NULL, o_totalprice, line_total) AS o_totalprice, o_orderdate, o_orderpriority
    FROM orders FULL JOIN (SELECT l_orderkey, sum(l_extendedprice) AS line_total FROM lineitem GROUP BY l_orderkey)
    ON o_orderkey = l_orderkey"""

MERGE_WITH_DELETES_SQL = f"""
    WITH target AS {sql.latest("raw_trips", where="trip_id IS NOT NULL")},
    source AS {sql.latest("trip_corrections", where="trip_id IS NOT NULL")}
    SELECT target.*, 1 AS load_number FROM target LEFT JOIN source ON source.trip_id = target.trip_id
    WHERE (source.fare_amount = 0 OR source.received_at > target.received_at) IS NOT TRUE
    UNION ALL SELECT source.*, 2 FROM source LEFT JOIN target ON source.trip_id = target.trip_id
    WHERE (source.fare_amount = 0 OR source.received_at <= target.received_at) IS NOT TRUE"""

_SAME_AS_PREVIOUS_VERSION = " AND ".join(
    f"{name} IS NOT DISTINCT FROM lag({name}) OVER trip" for name in TRIP_SCHEMA.names
)

TRIP_VERSION_HISTORY_SQL = f"""
    WITH counted AS (
        FROM (SELECT *, false AS corrected FROM raw_trips UNION ALL SELECT *, true FROM trip_corrections)
        WHERE trip_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trip_id, received_at ORDER BY corrected DESC, record_id DESC) = 1),
    opening AS (FROM counted WINDOW trip AS (PARTITION BY trip_id ORDER BY received_at) QUALIFY NOT ({_SAME_AS_PREVIOUS_VERSION}))
    SELECT * EXCLUDE (corrected), row_number() OVER versions AS version_number, corrected,
        lead(received_at) OVER versions AS valid_to
    FROM opening WINDOW versions AS (PARTITION BY trip_id ORDER BY received_at)"""
