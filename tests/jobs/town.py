"""Synthetic input tables for a small town: typical trips priced with known tariffs, plus edge cases."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from terrace.schemas import RECORD_SCHEMA, TRIP_SCHEMA
from tests.support import INF, NAN, hour, trip, parse_utc

RECORDS = to_arrow_schema(RECORD_SCHEMA)

# Zone centers form a 5x5 grid.
CENTERS = {
    f"{501 + index:05d}": (-74 + index % 5 * 0.03, 40.7 + index // 5 * 0.03)
    for index in range(25)
}

# Rate code -> (base fare, rate per mile, rate per minute).
TARIFFS = {1: (3.0, 2.0, 0.5), 2: (52.0, 0.0, 0.0), 3: (5.0, 3.0, 0.7)}

EDGE_CASE_ZIPS = (
    None,
    "",
    " ",
    " 00501",
    "501",
    "N/A",
    "n/a",
    "a=b%2F",
    "００５０１",
    "__HIVE_DEFAULT_PARTITION__",
)
EDGE_CASE_IDS = (None, None, "", "", " T1", "t1", "T1", "long" * 500)
EDGE_CASE_AMOUNTS = (None, 0.0, -0.0, -3.5, 0.01, 2.01, 99_999.99)


def tables():
    rng = random.Random(7)
    trips = _make_typical_trips(rng)
    edge_cases = _make_edge_case_trips(trips)
    payload_trips = [
        {name: row[name] for name in TRIP_SCHEMA.names}
        for row in (*trips[:40], *edge_cases)
        if _is_finite(row)
    ]
    return {
        "raw_trips": pa.Table.from_pylist(
            [*trips, *edge_cases, *trips[::50], *edge_cases[::3]], RECORDS
        ),
        "trip_corrections": pa.Table.from_pylist(
            _make_corrections(rng, [*trips[::12], *edge_cases[::2]]), RECORDS
        ),
        "trip_files": _files(payload_trips),
        "trip_json_lines": _make_json_lines(payload_trips),
        "zip_zones": _make_zones(),
    }


def _make_typical_trips(rng):
    trips, zips = [], list(CENTERS)[:-1]
    for day in range(90):
        for _ in range(35 if day % 7 < 2 else 20):
            origin, destination = rng.choices(
                zips, weights=range(len(zips), 0, -1), k=2
            )
            lon, lat = (rng.gauss(degrees, 0.005) for degrees in CENTERS[origin])
            miles = round(0.5 + 70 * math.dist((lon, lat), CENTERS[destination]), 2)
            minutes = round(miles * rng.uniform(2, 6))
            rate_code = rng.choices(list(TARIFFS), weights=(6, 2, 2))[0]
            base_fare, per_mile, per_minute = TARIFFS[rate_code]
            pickup = parse_utc("2025-01-01") + timedelta(
                days=day, seconds=rng.randrange(86_400)
            )
            dropoff = pickup + timedelta(minutes=minutes)
            fields = {
                "vendor_id": rng.choice((1, 1, 2, 3)),
                "pickup_datetime": pickup,
                "dropoff_datetime": dropoff,
                "pickup_longitude": lon,
                "pickup_latitude": lat,
                "pickup_zip": origin,
                "dropoff_zip": destination,
                "rate_code_id": rate_code,
                "trip_distance": miles,
                "fare_amount": round(
                    base_fare + per_mile * miles + per_minute * minutes, 2
                ),
                "received_at": dropoff
                + timedelta(hours=rng.choices((0, 30, 900), weights=(95, 4, 1))[0]),
            }
            trips.append(trip(len(trips) + 1, **fields))
    return trips


def _make_edge_case_trips(trips):
    february = parse_utc("2025-02-01")
    march = parse_utc("2025-03-01")
    epsilon = timedelta(microseconds=1)
    overrides = [
        *({"pickup_zip": value, "dropoff_zip": value} for value in EDGE_CASE_ZIPS),
        *(
            {"pickup_zip": None, "dropoff_zip": None, "received_at": ts}
            for ts in (february, march)
        ),
        *({"trip_id": value} for value in EDGE_CASE_IDS),
        *({"trip_id": None, "received_at": ts} for ts in (february, march)),
        *(
            {name: value}
            for name in ("fare_amount", "trip_distance")
            for value in EDGE_CASE_AMOUNTS
        ),
        *(
            {name: NAN, "pickup_zip": "00520"}
            for name in ("fare_amount", "trip_distance")
        ),
        *(
            {name: INF, "pickup_zip": "00521"}
            for name in ("fare_amount", "trip_distance")
        ),
        *(
            {"pickup_datetime": ts, "received_at": march}
            for ts in (None, parse_utc("2009-01-01"), parse_utc("2037-06-01"))
        ),
        *(
            {"received_at": ts}
            for ts in (february - epsilon, february, march - epsilon, march)
        ),
        *(
            {"received_at": ts}
            for ts in (hour(0) - epsilon, hour(0), hour(24), hour(24) + epsilon)
        ),
        *(
            {"pickup_longitude": lon, "pickup_latitude": lat}
            for lon, lat in ((0.0, 0.0), (-740.0, 40.7), (NAN, 40.7))
        ),
        {"vendor_id": None, "rate_code_id": 99, "dropoff_datetime": hour(-1)},
        # A stuck meter resends the same trip for months.
        *({**trips[30], "received_at": hour(20 * retry)} for retry in range(100)),
        # A trip is resent under a new ID, then that ID is resent with a different dropoff time.
        {**trips[60], "trip_id": "again"},
        {**trips[60], "trip_id": "again", "dropoff_datetime": hour(5)},
    ]
    return [
        {**trip(record_id), **override, "record_id": record_id}
        for record_id, override in enumerate(overrides, start=5_000)
    ]


def _make_corrections(rng, trips):
    overrides = (
        {},
        {"tip_amount": 2.5},
        {"fare_amount": 0.0},
        {"fare_amount": 12.5, "trip_distance": 2.0, "pickup_zip": "00502"},
        {"pickup_datetime": None, "vendor_id": None},
        {"pickup_datetime": hour(100), "vendor_id": 9},
        {"trip_id": "unheard of"},
    )
    corrections = [
        {
            **row,
            **rng.choice(overrides),
            "record_id": record_id,
            "received_at": hour(240 * rng.randrange(9)),
        }
        for record_id, row in enumerate([*trips, *trips[::4]])
    ]
    return [*corrections, *corrections[::20]]


def _files(trips):
    quoted_trip = {**trips[0], "trip_id": 'a "b",\r\nc'}
    # Some of these files are intentionally malformed.
    contents = {
        "all.csv": _to_csv([*trips, quoted_trip], TRIP_SCHEMA.names),
        "REORDERED.CSV": _to_csv(trips[:9], ["extra", *TRIP_SCHEMA.names[:3:-1]]),
        "ragged.csv": "pickup_zip,fare_amount,trip_distance\n\n00501,2.01\n00501,2.01,2,surplus\n",
        "header only.csv": "trip_id\n",
        "empty.csv": "",
        "all.json": _to_json(trips),
        "INDENTED.JSON": _to_json(trips[:9], indent=2),
        "mistyped.json": _to_json(
            [
                {
                    **trips[1],
                    "vendor_id": 1.5,
                    "tip_amount": True,
                    "pickup_datetime": "soon",
                }
            ]
        ),
        "cut off.json": _to_json(trips)[:900],
        "no array.json": _to_json(trips[0]),
        "empty.json": "",
        "upload.csv.tmp": _to_csv(trips, TRIP_SCHEMA.names),
    }
    files = enumerate([*contents.items(), ("all.json", contents["all.json"])])
    return pa.Table.from_pylist(
        [
            {"file_id": i, "file_name": name, "content": text, "received_at": hour(i)}
            for i, (name, text) in files
        ]
    )


def _make_json_lines(trips):
    # Synthetic lines that are blank, malformed or have mismatched types.
    edge_cases = (
        "",
        "  ",
        "{}",
        "[]",
        "null",
        '{"trip_id": "cut',
        '{"vendor_id": 1.5}',
        '{"fare_amount": {}}',
        '{"x": [1]}',
    )
    payloads = enumerate([*edge_cases, *map(_to_json, trips), *edge_cases])
    return pa.Table.from_pylist(
        [
            {"line_id": i, "payload": text, "received_at": hour(12 * i)}
            for i, text in payloads
        ]
    )


def _make_zones():
    districts = ("Mill", "St Ann's", "Côte", None, "Mill")
    return pa.Table.from_pylist(
        [
            {
                "zip": zip_code,
                "district": districts[index // 5],
                "center_longitude": lon,
                "center_latitude": lat,
            }
            for index, (zip_code, (lon, lat)) in enumerate(CENTERS.items())
        ]
    )


def _to_csv(trips, columns):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(
        {k: f"{v:%F %T}" if isinstance(v, datetime) else v for k, v in row.items()}
        for row in trips
    )
    return buffer.getvalue()


def _to_json(value, indent=None):
    return json.dumps(value, default=lambda ts: f"{ts:%FT%TZ}", indent=indent)


def _is_finite(row):
    return all(
        math.isfinite(value) for value in row.values() if isinstance(value, float)
    )
