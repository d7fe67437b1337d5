"""Streaming jobs that apply corrections to rows already stored or aggregated.

A row only replaces one with lower precedence, so the result is independent of batch order and
boundaries. Corrections take precedence over originals; otherwise the later arrival wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from terrace.functions.sqltext import quote_all
from terrace.operators.cleaning import with_ratio
from terrace.operators.dedup import keep_latest
from terrace.operators.expectations import TRIP_EXPECTATIONS, meets_all
from terrace.plans.layers import GOLD, layer_definitions
from terrace.plans.running_totals import GOLD_TOTALS, follow_changes, publish_gold
from terrace.schemas import ARRIVAL_ORDER, TRIP_KEY, TRIPS_WITHOUT_TIME, Fact
from terrace.streaming.runner import STREAM_PROPERTIES, for_each_batch
from terrace.tables.definition import Definition
from terrace.tables.merge import upsert
from terrace.tables.store import Store
from terrace.tables.table import Table
from terrace.tables.versions import Progress

CURRENT_TRIPS = "current_trips"

_PRECEDENCE_COLUMNS = ("corrected", *ARRIVAL_ORDER)


def as_versions(df: DataFrame, *, corrected: bool) -> DataFrame:
    """Return rows with a non-null ``trip_id``, flagged as corrections or originals."""
    return df.where("trip_id IS NOT NULL").withColumn("corrected", lit(corrected))


def apply_corrections(corrections_df: DataFrame, trips_table: Table) -> None:
    """Upsert a stream of corrections into a table with one ``as_versions`` row per trip."""
    versions_df = as_versions(corrections_df, corrected=True)
    for_each_batch(
        versions_df,
        trips_table,
        "corrections",
        lambda batch_df, progress: _upsert_by_precedence(
            trips_table, batch_df, progress
        ),
    )


def stream_corrected_gold(
    trips_df: DataFrame,
    corrections_df: DataFrame,
    store: Store,
    fact: Fact = TRIPS_WITHOUT_TIME,
) -> None:
    """Maintain gold metrics from each trip's current version, counting it only if it is valid.

    ``current_trips`` stores only the required columns. It retains invalid rows because they must
    continue to take precedence over older valid ones.
    """
    current_trips, totals, gold = (
        store.table(name) for name in (CURRENT_TRIPS, GOLD_TOTALS, GOLD)
    )
    combined_df = as_versions(trips_df, corrected=False).unionByName(
        as_versions(corrections_df, corrected=True)
    )
    required_columns = quote_all(
        dict.fromkeys(
            [*TRIP_KEY, *_PRECEDENCE_COLUMNS, *fact.measured, fact.happened_at]
        )
    )
    versions_df = with_ratio(combined_df, fact).select(
        *required_columns, meets_all(TRIP_EXPECTATIONS).alias("is_valid")
    )
    current_trips.create(
        Definition(
            versions_df.schema, (fact.happened_at,), properties=STREAM_PROPERTIES
        )
    )
    gold.create(layer_definitions(trips_df.schema, fact)[GOLD])

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        _upsert_by_precedence(current_trips, batch_df, progress)
        follow_changes(current_trips, totals, fact, counted="is_valid")
        publish_gold(totals, gold, fact)

    for_each_batch(versions_df, current_trips, "trip_versions", process_batch)


def _upsert_by_precedence(
    table: Table, versions_df: DataFrame, progress: Progress
) -> None:
    source_precedence, target_precedence = (
        ", ".join(f"{alias}.{column}" for column in _PRECEDENCE_COLUMNS)
        for alias in ("source", "target")
    )
    deduplicated_df = keep_latest(versions_df, TRIP_KEY, _PRECEDENCE_COLUMNS)
    upsert(
        table,
        deduplicated_df,
        TRIP_KEY,
        only_when=f"({source_precedence}) > ({target_precedence})",
        progress=progress,
    )
