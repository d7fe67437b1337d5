"""The main job: a full refresh of bronze, silver, gold and reporting from the source."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from terrace.functions.utc import now
from terrace.operators.cleaning import clean
from terrace.operators.columns import stamp
from terrace.operators.expectations import TRIP_EXPECTATIONS, Expectation
from terrace.operators.metrics import group_metrics
from terrace.plans.datasets import Dataset, refresh_datasets
from terrace.plans.layers import BRONZE, GOLD, REPORTING, SILVER, layer_definitions
from terrace.plans.run_log import build_run_metadata
from terrace.schemas import INGESTED_AT, TRIPS, UPDATED_AT, Fact
from terrace.sources.named import Source, read_source
from terrace.tables.store import Store


def refresh_layers(
    source: Source,
    store: Store,
    run_time: datetime | None = None,
    fact: Fact = TRIPS,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
) -> None:
    """Overwrite every layer, building each from the materialized layer upstream of it.

    Expectation metrics are computed on bronze, because cleaning drops the rows that trigger the
    warnings. The only shuffle is for gold's partial aggregates.
    """
    source_df, run_time = read_source(store.spark, source), run_time or now()
    definitions = layer_definitions(source_df.schema, fact)
    layers = [
        Dataset(
            BRONZE,
            (),
            lambda: stamp(source_df, INGESTED_AT, run_time),
            definitions[BRONZE],
        ),
        Dataset(
            SILVER,
            (BRONZE,),
            lambda bronze_df: stamp(clean(bronze_df, fact), UPDATED_AT, run_time),
            definitions[SILVER],
            expectations,
            count_on=BRONZE,
        ),
        Dataset(
            GOLD,
            (SILVER,),
            lambda silver_df: group_metrics(silver_df, fact),
            definitions[GOLD],
        ),
        Dataset(REPORTING, (GOLD,), lambda gold_df: gold_df, definitions[REPORTING]),
    ]
    refresh_datasets(store, layers, notes=build_run_metadata(run_time))
