"""The scheduled job: incrementally load new rows through all four layers.

Each table commits its upstream progress atomically with its data. An interrupted run can therefore
be resumed by rerunning the job, without a checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from terrace.functions.utc import now
from terrace.operators.cleaning import to_silver
from terrace.operators.dedup import keep_first
from terrace.operators.expectations import TRIP_EXPECTATIONS, Expectation
from terrace.plans.following import get_backlog, rebuild_if_stale
from terrace.plans.layers import BRONZE, GOLD, REPORTING, SILVER, create_layers
from terrace.plans.loads import ingest_new_rows
from terrace.plans.run_log import build_expectation_metadata, build_run_metadata
from terrace.plans.running_totals import GOLD_TOTALS, follow_appends, publish_gold
from terrace.schemas import ARRIVAL_ORDER, TRIP_KEY, TRIPS, Fact
from terrace.sources.named import Source, read_source
from terrace.tables.store import Store


def update_layers(
    source: Source,
    store: Store,
    run_time: datetime | None = None,
    fact: Fact = TRIPS,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
    *,
    keys: Sequence[str] = TRIP_KEY,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> None:
    """Run an initial or incremental load. Nothing is written if there are no new rows.

    Silver is deduplicated to the first valid row per key, or keeps every valid row if ``keys`` is empty.
    ``order`` determines which row is first and must start with the source's arrival timestamp.
    """
    source_df = read_source(store.spark, source)
    run_time = run_time or now()
    create_layers(store, source_df.schema, fact)
    ingest_new_rows(source_df, store.table(BRONZE), run_time, order[0])
    update_silver(store, run_time, fact, expectations, keys=keys, order=order)
    update_gold(store, fact)
    rebuild_if_stale(store.table(GOLD), store.table(REPORTING))


def update_silver(
    store: Store,
    run_time: datetime,
    fact: Fact = TRIPS,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
    *,
    keys: Sequence[str] = (),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> None:
    """Clean unprocessed bronze rows, write them to silver and record their expectation metrics."""
    silver = store.table(SILVER)
    backlog = get_backlog(store.table(BRONZE), silver)
    if not backlog:
        return
    commit_metadata = build_run_metadata(run_time) | build_expectation_metadata(
        {BRONZE: backlog.rows}, expectations
    )
    cleaned_df = to_silver(backlog.rows, run_time, fact, expectations)
    if keys:
        cleaned_df = keep_first(
            cleaned_df,
            keys,
            order,
            unless_in=(
                None if backlog.is_whole else silver.read_matching(cleaned_df, keys)
            ),
        )
    write = silver.overwrite if backlog.is_whole else silver.append
    write(cleaned_df, progress=backlog.progress, notes=commit_metadata)


def update_gold(store: Store, fact: Fact = TRIPS) -> None:
    """Aggregate unprocessed silver rows into gold."""
    follow_appends(store.table(SILVER), store.table(GOLD_TOTALS), fact)
    publish_gold(store.table(GOLD_TOTALS), store.table(GOLD), fact)
