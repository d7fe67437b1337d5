"""The medallion pipeline as a chain of streaming queries, each reading the previous layer's table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from terrace.functions.sqltext import quote_all
from terrace.operators.cleaning import filter_valid_rows
from terrace.operators.expectations import TRIP_EXPECTATIONS, Expectation
from terrace.plans.following import rebuild_if_stale
from terrace.plans.layers import BRONZE, GOLD, REPORTING, SILVER, layer_definitions
from terrace.plans.running_totals import GOLD_TOTALS, add_to_totals, publish_gold
from terrace.schemas import TRIPS_BY_ARRIVAL, Fact
from terrace.streaming.dedup import deduplicate_unbounded
from terrace.streaming.ingest import ingest_stream
from terrace.streaming.quality import EXPECTATION_COUNTS, expectation_counts_sink
from terrace.streaming.runner import for_each_batch, run_available_now
from terrace.tables.store import Store
from terrace.tables.stream_table import StreamTable
from terrace.tables.versions import Progress


def stream_layers(
    df: DataFrame,
    store: Store,
    keys: Sequence[str] = ("record_id",),
    fact: Fact = TRIPS_BY_ARRIVAL,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
) -> None:
    """Process a stream's available data through the bronze, silver, gold and reporting layers."""
    bronze = store.stream_table(BRONZE)
    silver = store.stream_table(SILVER)
    totals, gold, reporting = (
        store.table(name) for name in (GOLD_TOTALS, GOLD, REPORTING)
    )
    definitions = layer_definitions(df.schema, fact)
    gold.create(definitions[GOLD])
    reporting.create(definitions[REPORTING])

    def update_aggregates(batch_df: DataFrame, progress: Progress) -> None:
        add_to_totals(totals, batch_df, fact, progress)
        publish_gold(totals, gold, fact)
        rebuild_if_stale(gold, reporting)

    ingest_stream(df, bronze)
    run_available_now(
        store.spark,
        silver_sink(bronze.read_stream(), silver, keys, fact, expectations),
        expectation_counts_sink(
            bronze.read_stream(), store.table(EXPECTATION_COUNTS), expectations
        ),
    )
    for_each_batch(
        silver.read_stream().select(*quote_all(fact.measured)),
        totals,
        SILVER,
        update_aggregates,
    )


def silver_sink(
    bronze_df: DataFrame,
    silver: StreamTable,
    keys: Sequence[str],
    fact: Fact = TRIPS_BY_ARRIVAL,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
) -> DataStreamWriter:
    """Return a writer for one valid row per key. Filtering runs first so invalid rows cannot suppress valid ones."""
    return silver.sink(
        deduplicate_unbounded(filter_valid_rows(bronze_df, fact, expectations), keys)
    )
