"""Independent DuckDB reference queries for the expected output of the ``layers`` jobs."""

from terrace.jobs import duckdb_sql as sql

BRONZE_INGEST_SQL = (
    f"SELECT *, {sql.run_time(sql.DELIVERY)} AS ingestion_timestamp FROM raw_trips"
)

SILVER_BUILD_SQL = f"""
    SELECT *, {sql.run_time(1)} AS ingestion_timestamp, {sql.ratio()} AS fare_per_mile, {sql.run_time(2)} AS updated_at
    FROM raw_trips WHERE {sql.VALID}"""

GOLD_ZONE_METRICS_SQL = f"""
    SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC) AS INT) AS revenue_rank
    FROM ({sql.gold("raw_trips", sql.CLEAN, "received_at")})"""

MEDALLION_FULL_REFRESH_SQL = sql.gold("raw_trips", sql.VALID, sql.run_time(1))

MEDALLION_INCREMENTAL_RUNS_SQL = sql.gold(
    sql.latest("raw_trips", where=sql.VALID, direction="ASC"),
    time=sql.run_time(sql.DELIVERY),
)

MEDALLION_MERGE_RUN_SQL = f"""
    WITH corrections AS {sql.latest("trip_corrections", where=sql.VALID)},
    silver AS (
        SELECT *, 1 AS run FROM {sql.latest("raw_trips", where=sql.VALID)} ANTI JOIN corrections USING (trip_id)
        UNION ALL SELECT *, 2 FROM corrections)
    {sql.gold("silver", time=sql.run_time("run"))}"""

GENERIC_LAYERS_LINEITEM_SQL = f"""
    SELECT l_suppkey, count(*) AS total_lines, {sql.total("l_extendedprice")} AS total_revenue,
        {sql.mean("l_extendedprice")} AS avg_price,
        {sql.mean(sql.ratio("l_extendedprice", "l_quantity"))} AS avg_unit_price,
        {sql.mean("l_quantity")} AS avg_quantity, max(l_shipdate) AS last_shipped
    FROM lineitem WHERE l_suppkey IS NOT NULL AND l_extendedprice > 0 AND l_quantity > 0 GROUP BY l_suppkey"""

REFRESH_DEPENDENT_DATASETS_SQL = f"""
    WITH zones AS (SELECT DISTINCT pickup_zip FROM raw_trips WHERE {sql.CLEAN})
    SELECT 'bronze' AS dataset, 1 AS built_in_run, count(*) AS rows_before, count(*) AS rows_after FROM raw_trips
    UNION ALL SELECT 'vendor_counts', 1, count(*), count(*) FROM (SELECT DISTINCT vendor_id FROM raw_trips)
    UNION ALL SELECT 'silver', 2, count(*), count(pickup_zip) FROM raw_trips WHERE {sql.CLEAN}
    UNION ALL SELECT 'gold', 2, count(*), count(pickup_zip) FROM zones
    UNION ALL SELECT 'reporting', 2, count(*), count(pickup_zip) FROM zones"""
