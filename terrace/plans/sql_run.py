"""The SQL version of the medallion pipeline: DDL creates the tables and SQL queries populate them."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from terrace.operators.cleaning import clean_sql
from terrace.operators.metrics import group_metrics_sql
from terrace.plans.layers import BRONZE, GOLD, SILVER, layer_ddl
from terrace.schemas import TRIPS, Fact
from terrace.sources.named import Source, read_source, read_stamped
from terrace.tables.ddl import execute_ddl
from terrace.tables.store import Store


def refresh_layers_in_sql(
    source: Source,
    store: Store,
    run_time: datetime | None = None,
    fact: Fact = TRIPS,
    prefix: str = "",
) -> None:
    """Fully refresh bronze, silver and gold, named with ``prefix``. Skips expectations and update timestamps."""
    source_df = read_source(store.spark, source)
    fact = replace(fact, time=None)
    bronze_name, silver_name, gold_name = (
        prefix + name for name in (BRONZE, SILVER, GOLD)
    )
    execute_ddl(store, *layer_ddl(source_df.schema, fact, prefix))
    store.table(bronze_name).overwrite(read_stamped(store.spark, source_df, run_time))
    store.table(silver_name).overwrite(store.sql(clean_sql(bronze_name, fact)))
    store.table(gold_name).overwrite(
        store.sql(group_metrics_sql(silver_name, fact, ordered=False))
    )
