"""Trip schemas, and the column mapping that lets the same jobs run on any fact table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRIP_SCHEMA = StructType(
    [
        StructField("trip_id", StringType()),
        StructField("vendor_id", IntegerType()),
        StructField("pickup_datetime", TimestampType()),
        StructField("dropoff_datetime", TimestampType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("rate_code_id", IntegerType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("payment_type", IntegerType()),
        StructField("fare_amount", DoubleType()),
        StructField("surcharge", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("pickup_zip", StringType()),
        StructField("dropoff_zip", StringType()),
    ]
)

# A record is one version of a trip as received from the source. Rows with the same record_id are duplicates.
RECORD_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        *TRIP_SCHEMA,
        StructField("received_at", TimestampType()),
    ]
)

TRIP_KEY = ("trip_id",)

# The columns that order the versions of a trip from oldest to newest.
ARRIVAL_ORDER = ("received_at", "record_id")

# The natural key of a ride, for when trip_id is unreliable.
RIDE_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_zip",
    "dropoff_zip",
)

# The audit timestamp columns added by bronze and silver.
INGESTED_AT = "ingestion_timestamp"
UPDATED_AT = "updated_at"


@dataclass(frozen=True)
class Fact:
    """Column mapping for a fact table: the input columns and the output metric names.

    Silver adds ``ratio`` = ``amount`` / ``quantity``. Gold has one row per ``group``, with the metric
    columns named by ``count`` through ``latest``; ``latest`` is the maximum ``time`` and is omitted
    when ``time`` is None. A silver table used as a merge target is partitioned by the day of
    ``happened_at``, if the source has that column. The defaults describe taxi trips.
    """

    group: tuple[str, ...] = ("pickup_zip",)
    amount: str = "fare_amount"
    quantity: str = "trip_distance"
    ratio: str = "fare_per_mile"
    time: str | None = UPDATED_AT
    count: str = "total_trips"
    total: str = "total_revenue"
    avg_amount: str = "avg_fare"
    avg_ratio: str = "avg_fare_per_mile"
    avg_quantity: str = "avg_trip_distance"
    latest: str = "last_updated"
    happened_at: str = "pickup_datetime"

    @property
    def measured(self) -> list[str]:
        """The silver columns that gold is computed from."""
        return [
            *self.group,
            self.amount,
            self.quantity,
            self.ratio,
            *([self.time] if self.time else []),
        ]

    @property
    def metrics(self) -> list[str]:
        """The column names of the gold table."""
        avg_cols = (self.avg_amount, self.avg_ratio, self.avg_quantity)
        return [
            *self.group,
            self.count,
            self.total,
            *avg_cols,
            *([self.latest] if self.time else []),
        ]


TRIPS = Fact()
TRIPS_BY_ARRIVAL = replace(TRIPS, time="received_at")
TRIPS_WITHOUT_TIME = replace(TRIPS, time=None)
