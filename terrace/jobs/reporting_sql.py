"""Independent DuckDB reference queries for the expected output of the ``reporting`` jobs."""

from terrace.jobs import duckdb_sql as sql

REPORTING_OVERWRITE_SQL = sql.gold(
    "raw_trips", f"{sql.VALID} AND {sql.DELIVERY} = 3", "received_at"
)

REPORTING_MERGE_BY_ZONE_SQL = f"""
    WITH target AS ({sql.gold("raw_trips", f"{sql.CLEAN} AND {sql.DELIVERY} < 3", "received_at")}),
    source AS ({sql.gold("raw_trips", f"{sql.CLEAN} AND {sql.DELIVERY} = 3", "received_at")})
    SELECT * FROM target ANTI JOIN source USING (pickup_zip) UNION ALL SELECT * FROM source"""

REPORTING_SNAPSHOT_APPEND_SQL = " UNION ALL ".join(
    f"""SELECT {run_number} AS run_number, *
        FROM ({sql.gold("raw_trips", f"{sql.VALID} AND {sql.DELIVERY} <= {run_number}", "received_at")})"""
    for run_number in (1, 2, 3)
)

GOLD_EXPORT_BY_ZONE_SQL = sql.gold("raw_trips", sql.CLEAN, "received_at")

REPORTING_CATALOG_VIEW_SQL = sql.gold("raw_trips", sql.VALID, "received_at")

TOP_ZONES_PER_DAY_SQL = f"""
    SELECT pickup_date,
        CAST(row_number() OVER (PARTITION BY pickup_date ORDER BY total_revenue DESC, pickup_zip) AS INT)
            AS revenue_rank,
        pickup_zip, total_trips, total_revenue
    FROM (
        SELECT {sql.utc_date("pickup_datetime")} AS pickup_date, pickup_zip, count(*) AS total_trips,
            {sql.total()} AS total_revenue
        FROM {sql.RECORDS} WHERE {sql.MEASURABLE} AND pickup_datetime IS NOT NULL GROUP BY 1, 2)
    QUALIFY revenue_rank <= 10"""

REPORTING_DISTRICT_ROLLUP_SQL = f"""
    SELECT ['zone', 'district', NULL, 'city'][1 + grouping(district, pickup_zip)] AS area_level, district, pickup_zip,
        count(*) AS total_trips, {sql.total()} AS total_revenue, avg(fare_amount) AS avg_fare
    FROM {sql.RECORDS} LEFT JOIN zip_zones ON zip = pickup_zip
    WHERE {sql.MEASURABLE} GROUP BY ROLLUP (district, pickup_zip) HAVING count(*) > 0"""
