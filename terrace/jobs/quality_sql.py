"""Independent DuckDB reference queries for the expected output of the ``quality`` jobs."""

from terrace.jobs import duckdb_sql as sql
from terrace.schemas import RECORD_SCHEMA

EXPECTATION_METRICS_SQL = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{name}' AS expectation, '{action}' AS action,
            count(*) FILTER ({condition}) AS passed_rows, count(*) FILTER (({condition}) IS NOT TRUE) AS failed_rows
        FROM raw_trips WHERE {stage_filter}"""
    for stage, stage_filter in (("bronze", "true"), ("cleaned", sql.CLEAN))
    for name, condition, action in sql.EXPECTATIONS
)

EXPECTATION_HISTORY_BY_RUN_SQL = " UNION ALL ".join(
    f"""SELECT {sql.run_time(run_number)} AS run_time, '{name}' AS expectation, '{action}' AS action,
            count(*) FILTER ({condition}) AS passed_rows, count(*) FILTER (({condition}) IS NOT TRUE) AS failed_rows
        FROM raw_trips WHERE {sql.DELIVERY} = {run_number}"""
    for run_number in (1, 2, 3)
    for name, condition, action in sql.EXPECTATIONS
)

EXPECTATION_QUARANTINE_SQL = f"""
    SELECT *, concat_ws(',', {", ".join(f"IF({condition}, NULL, '{name}')" for name, condition, _ in sql.EXPECTATIONS)})
        AS failed_rules
    FROM raw_trips WHERE {sql.VALID} IS NOT TRUE"""

EXPECTATION_GATE_BY_DELIVERY_SQL = f"""
    SELECT {sql.utc_date("received_at")} AS received_date, vendor_id, count(*) AS total_rows,
        count(*) FILTER ({sql.VALID} IS NOT TRUE) AS failed_rows, 5 * failed_rows <= total_rows AS accepted,
        IF(accepted, total_rows - failed_rows, 0) AS silver_rows
    FROM raw_trips GROUP BY 1, 2"""

QUARANTINE_REPLAY_SQL = f"""
    SELECT held.record_id, held.trip_id,
        CASE WHEN fix.record_id IS NULL THEN 'no_correction' WHEN {sql.VALID} THEN 'released'
            ELSE 'still_invalid' END AS outcome,
        fix.record_id AS correction_id, fare_amount, trip_distance, pickup_zip
    FROM (SELECT record_id, trip_id FROM {sql.RECORDS} WHERE {sql.VALID} IS NOT TRUE) AS held
    LEFT JOIN {sql.latest("trip_corrections")} AS fix ON held.trip_id = fix.trip_id AND fix.trip_id <> ''"""

LAYER_RECONCILIATION_SQL = f"""
    SELECT pickup_zip, count(*) AS bronze_rows, count(*) FILTER ({sql.CLEAN} IS NOT TRUE) AS dropped_invalid,
        count(*) FILTER ({sql.CLEAN} AND pickup_zip IS NULL) AS dropped_no_zip,
        count(*) FILTER ({sql.VALID} AND place > 1) AS dropped_duplicate,
        count(*) FILTER ({sql.VALID} AND place = 1) AS silver_rows, silver_rows AS gold_trips
    FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, {sql.VALID} ORDER BY received_at DESC, record_id DESC)
        AS place FROM raw_trips)
    GROUP BY pickup_zip"""

_INVALID_VALUE_CHECKS = {"double": "NOT isfinite({})", "string": "trim({}, ' ') = ''"}

SOURCE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, count(*) AS total_rows, count(*) - count({field.name}) AS null_rows,
            count(*) FILTER ({_INVALID_VALUE_CHECKS.get(field.dataType.simpleString(), "false").format(field.name)})
                AS unusable_rows,
            count(DISTINCT {field.name}) AS distinct_values
        FROM raw_trips"""
    for field in RECORD_SCHEMA
)

DUPLICATE_KEY_AUDIT_SQL = f"""
    SELECT trip_id, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
        count(DISTINCT row({sql.TRIP_COLUMNS})) AS version_count,
        min(received_at) AS first_received, max(received_at) AS last_received
    FROM raw_trips GROUP BY trip_id HAVING count(*) > 1"""

LATE_ARRIVAL_REPORT_SQL = f"""
    SELECT vendor_id,
        CASE WHEN hours IS NULL THEN 'unknown' WHEN hours < 0 THEN 'future' WHEN hours <= 1 THEN 'hour'
            WHEN hours <= 24 THEN 'day' WHEN hours <= 72 THEN 'three_days' ELSE 'later' END AS delay_band,
        count(*) AS record_count, count(*) / sum(count(*)) OVER (PARTITION BY vendor_id) AS vendor_share
    FROM (SELECT vendor_id, (epoch_us(received_at) - epoch_us(pickup_datetime)) / 3.6e9 AS hours FROM {sql.RECORDS})
    GROUP BY 1, 2"""
