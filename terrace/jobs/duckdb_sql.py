"""Shared SQL fragments for the jobs' DuckDB reference queries.

Amounts are computed in fixed point, as millionths in 128-bit integers, so the method is independent
of the library's arithmetic.
"""

from __future__ import annotations

from terrace.schemas import TRIP_SCHEMA

CLEAN = "(fare_amount > 0 AND trip_distance > 0)"
VALID = f"({CLEAN} AND pickup_zip IS NOT NULL)"
MEASURABLE = f"({VALID} AND isfinite(fare_amount) AND isfinite(trip_distance))"
RECORDS = "(SELECT DISTINCT * FROM raw_trips)"
TRIP_COLUMNS = ", ".join(TRIP_SCHEMA.names)

EXPECTATIONS = (
    ("valid_fare", "fare_amount > 0", "warn"),
    ("valid_distance", "trip_distance > 0", "warn"),
    ("has_pickup_zip", "pickup_zip IS NOT NULL", "drop"),
)

DELIVERY = """(CASE WHEN received_at < TIMESTAMPTZ '2025-02-01 00:00:00+00' THEN 1
    WHEN received_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 2 ELSE 3 END)"""


def run_time(run_number: int | str) -> str:
    return f"make_timestamptz(2025, 6, {run_number}, 0, 0, 0, 'UTC')"


def utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def latest(
    relation: str, keys: str = "trip_id", where: str = "true", direction: str = "DESC"
) -> str:
    order = f"received_at {direction}, record_id {direction}"
    return f"(SELECT * FROM {relation} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1)"


def ratio(amount: str = "fare_amount", quantity: str = "trip_distance") -> str:
    exact = _to_cents(_to_millionths(amount), _to_millionths(quantity))
    return f"(CASE WHEN isfinite({amount}) AND isfinite({quantity}) THEN {exact} ELSE {amount} / {quantity} END)"


def total(amount: str = "fare_amount") -> str:
    return _sum_divided(amount, "1")


def mean(amount: str) -> str:
    return _sum_divided(amount, "count(*)")


def metrics() -> str:
    """Return the gold-layer aggregate expressions for a group of trips."""
    return f"""count(*) AS total_trips, {total()} AS total_revenue, {mean("fare_amount")} AS avg_fare,
        {mean(ratio())} AS avg_fare_per_mile, {mean("trip_distance")} AS avg_trip_distance"""


def gold(relation: str, where: str = "true", time: str | None = None) -> str:
    last_updated = f", max({time}) AS last_updated" if time else ""
    return f"SELECT pickup_zip, {metrics()}{last_updated} FROM {relation} WHERE {where} GROUP BY pickup_zip"


def _sum_divided(amount: str, divisor: str) -> str:
    exact = _to_cents(
        f"sum({_to_millionths(amount)})", f"CAST(1000000 AS HUGEINT) * {divisor}"
    )
    return f"(CASE WHEN bool_and(isfinite({amount})) THEN {exact} ELSE sum({amount}) / {divisor} END)"


def _to_millionths(amount: str) -> str:
    return f"TRY_CAST(round({amount} * 1000000) AS HUGEINT)"


def _to_cents(numerator: str, denominator: str) -> str:
    return f"CAST((200 * {numerator} + sign({numerator}) * {denominator}) // (2 * {denominator}) AS DOUBLE) / 100"
