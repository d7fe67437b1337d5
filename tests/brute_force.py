"""Slow, pure Python reference implementations used to verify the library's results."""

import csv
import io
import json
import math
import statistics
from collections import defaultdict
from datetime import datetime, timezone
from fractions import Fraction

import numpy as np

from terrace.schemas import RIDE_KEY, TRIP_SCHEMA

_TYPES = {column.name: column.dataType.simpleString() for column in TRIP_SCHEMA}


def group_by_keys(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def records(rows):
    return list({row["record_id"]: row for row in rows}.values())


def arrival_key(row):
    return row["received_at"], row["record_id"]


def is_clean(row):
    return all(
        row[name] is not None and not row[name] <= 0
        for name in ("fare_amount", "trip_distance")
    )


def is_valid(row):
    return is_clean(row) and row["pickup_zip"] is not None


def is_measurable(row):
    return (
        is_clean(row)
        and math.isfinite(row["fare_amount"])
        and math.isfinite(row["trip_distance"])
    )


def has_valid_coordinates(row):
    lon = row["pickup_longitude"]
    lat = row["pickup_latitude"]
    return (
        None not in (lon, lat)
        and abs(lon) <= 180
        and abs(lat) <= 90
        and (lon, lat) != (0, 0)
    )


def divide_to_cents(amounts, divisor=1.0):
    """Divide the sum of the amounts by the divisor using exact fractions, rounding to cents half away from zero."""
    if not all(map(math.isfinite, [*amounts, divisor])):
        return sum(amounts) / divisor
    quotient = sum(Fraction(repr(amount)) for amount in amounts) / Fraction(
        repr(divisor)
    )
    return math.copysign(
        math.floor(abs(quotient) * 100 + Fraction(1, 2)) / 100, quotient
    )


def gold(rows):
    """Aggregate valid rows into (zip, trips, revenue, mean fare, mean fare per mile, mean distance) per zone."""
    zone_metrics = []
    for zip_code, trips in group_by_keys(filter(is_valid, rows), "pickup_zip").items():
        fares, miles = (
            [row[name] for row in trips] for name in ("fare_amount", "trip_distance")
        )
        fares_per_mile = [
            divide_to_cents([fare], distance) for fare, distance in zip(fares, miles)
        ]
        means = [
            divide_to_cents(amounts, len(trips))
            for amounts in (fares, fares_per_mile, miles)
        ]
        zone_metrics.append((zip_code, len(trips), divide_to_cents(fares), *means))
    return zone_metrics


def components(edges):
    """Map each node in the edge list to its connected component."""
    component_of = {}
    for a, b in edges:
        larger, smaller = sorted(
            (component_of.setdefault(a, {a}), component_of.setdefault(b, {b})),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            component_of.update(dict.fromkeys(smaller, larger))
    return component_of


def ride_clusters(rows):
    by_id = {row["record_id"]: row for row in rows}
    by_trip_id = group_by_keys(
        (row for row in by_id.values() if row["trip_id"]), "trip_id"
    )
    by_ride_key = {
        key: group
        for key, group in group_by_keys(by_id.values(), *RIDE_KEY).items()
        if None not in key
    }
    groups = [*by_trip_id.values(), *by_ride_key.values()]
    component_of = components(
        (group[0]["record_id"], row["record_id"]) for group in groups for row in group
    )
    clusters = []
    for record_id in by_id:
        members = component_of.get(record_id, {record_id})
        latest_id = max(members, key=lambda member: arrival_key(by_id[member]))
        clusters.append((record_id, min(members), len(members), record_id == latest_id))
    return clusters


def sigma_clip(values, max_passes=10):
    """Return (inlier count, outlier count, passes, mean) after clipping at three sample standard deviations."""
    remaining, passes = values, 0
    while passes < max_passes and len(set(remaining)) > 1:
        mean, threshold = statistics.fmean(remaining), 3 * statistics.stdev(remaining)
        inliers = [value for value in remaining if abs(value - mean) <= threshold]
        if len(inliers) == len(remaining):
            break
        remaining, passes = inliers, passes + 1
    return (
        len(remaining),
        len(values) - len(remaining),
        passes,
        statistics.fmean(remaining),
    )


def stationary_distribution(trip_counts, damping):
    """Return a damped random walk's stationary distribution, given trips by origin (row) and destination (column)."""
    uniform = np.full(len(trip_counts), 1 / len(trip_counts))
    transitions = [
        damping * row / row.sum() + (1 - damping) * uniform if row.any() else uniform
        for row in trip_counts
    ]
    return list(uniform @ np.linalg.matrix_power(np.array(transitions), 1024))


def csv_file(content):
    """Parse CSV content and return each record's trip columns as strings."""
    header, *lines = [
        cells for cells in csv.reader(io.StringIO(content, newline="")) if cells
    ] or [[]]
    return [
        {name: dict(zip(header, cells)).get(name) or None for name in _TYPES}
        for cells in lines
    ]


def json_file(content):
    """Parse a JSON array and return each object's typed trip columns, or None if the file is malformed."""
    objects = _json_or_none(content)
    if not isinstance(objects, list) or not all(
        isinstance(item, dict) for item in objects
    ):
        return None
    return [
        {
            name: _json_value(item.get(name), data_type)
            for name, data_type in _TYPES.items()
        }
        for item in objects
    ]


def parse_json_line(payload):
    """Return a line's parse status and its trip columns, which are null unless the status is ok."""
    item = _json_or_none(payload)
    if not isinstance(item, dict):
        return "malformed", dict.fromkeys(_TYPES)
    parsed = {
        name: _json_value(item.get(name), data_type)
        for name, data_type in _TYPES.items()
    }
    if any(parsed[name] is None and item.get(name) is not None for name in _TYPES):
        return "bad_type", dict.fromkeys(_TYPES)
    return "ok", parsed


def _json_or_none(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def _json_value(value, data_type):
    if data_type == "string" or (data_type == "int" and type(value) is int):
        return value
    if data_type == "double" and type(value) in (int, float):
        return float(value)
    if data_type == "timestamp" and isinstance(value, str) and value.endswith("Z"):
        return datetime.fromisoformat(value).astimezone(timezone.utc)
    return None
