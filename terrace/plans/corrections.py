"""Jobs that apply corrections and backfills to trips already loaded into the medallion layers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from terrace.functions.sqltext import named, quote_all
from terrace.functions.utc import is_in_date_range, now, utc_date
from terrace.operators.changes import describe_changes
from terrace.operators.cleaning import to_silver, with_ratio
from terrace.operators.columns import require_keys
from terrace.operators.dedup import keep_latest
from terrace.operators.expectations import (
    TRIP_EXPECTATIONS,
    Expectation,
    fails_any,
    meets_all,
)
from terrace.operators.joins import join_on
from terrace.operators.metrics import group_metrics
from terrace.operators.positions import mark_matches, split_marked
from terrace.plans.following import get_backlog
from terrace.plans.layers import (
    BRONZE,
    GOLD,
    REPORTING,
    SILVER,
    create_layers,
    layer_definitions,
)
from terrace.plans.run_log import build_expectation_metadata, build_run_metadata
from terrace.schemas import ARRIVAL_ORDER, TRIP_KEY, TRIPS, Fact
from terrace.sources.named import Source, read_source, read_stamped
from terrace.tables.catalog import CatalogSchema, CatalogTable
from terrace.tables.definition import Definition
from terrace.tables.folders import lineage_cutter, staged
from terrace.tables.merge import replace_where, upsert
from terrace.tables.store import Store
from terrace.tables.table import Table
from terrace.tables.versions import Progress
from terrace.tables.writers import export_table, write_gold, write_reporting

EXPORT = "export"
STALE_ZONES = "stale_zones"


def merge_batch_into_layers(
    source: Source,
    store: Store | CatalogSchema,
    run_time: datetime | None = None,
    fact: Fact = TRIPS,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
    *,
    keys: Sequence[str] = TRIP_KEY,
    order: Sequence[str] = ARRIVAL_ORDER,
    export_by: Sequence[str] = (),
    progress: Progress | None = None,
) -> None:
    """Append a batch to bronze, upsert its latest valid rows into silver, and republish gold.

    Silver is partitioned by day, and only partitions with a corrected row are rewritten. When writing
    to a ``Store``, identify the batch in ``progress`` to make retries idempotent.
    """
    source_df = read_source(store.spark, source)
    run_time = run_time or now()
    require_keys(source_df.columns, keys, "the batch")
    batch_df = read_stamped(store.spark, source_df, run_time)
    latest_df = keep_latest(
        to_silver(batch_df, run_time, fact, expectations), keys, order
    )
    commit_metadata = build_run_metadata(run_time) | build_expectation_metadata(
        {BRONZE: batch_df}, expectations
    )

    if fact.happened_at in source_df.columns:
        _ensure_partitioned(
            store.table(SILVER),
            layer_definitions(source_df.schema, fact)[SILVER],
            fact.happened_at,
        )
    create_layers(store, source_df.schema, fact)
    store.table(BRONZE).append(batch_df, progress=progress)
    upsert(
        store.table(SILVER), latest_df, keys, progress=progress, notes=commit_metadata
    )
    write_gold(group_metrics(store.read(SILVER), fact), store.table(GOLD))
    gold_df = store.read(GOLD)
    write_reporting(gold_df, store.table(REPORTING))
    export_table(gold_df, store.table(EXPORT), export_by)


def _ensure_partitioned(
    table: Table | CatalogTable, default_definition: Definition, partition_col: str
) -> None:
    """Create a partitioned table, or rewrite an existing unpartitioned table with partitioning."""
    definition = table.definition()
    if definition is None:
        table.create(replace(default_definition, partition_by=(partition_col,)))
    elif not definition.partition_by:
        table.overwrite(
            table.read(), definition=replace(definition, partition_by=(partition_col,))
        )


def upsert_with_audit(
    target: Table,
    source: DataFrame,
    keys: Sequence[str],
    audit_table: Table,
    progress: Progress | None = None,
) -> None:
    """Upsert ``source``, which must have one record per key, and append each record's changes to ``audit_table``.

    The audit is written first because the diff cannot be recomputed once the target has changed. Only
    target rows that match the source are shuffled to compute it.
    """
    with lineage_cutter(target.spark, "audit") as checkpoint:
        batch_df = checkpoint(source)
        existing_df = target.read_matching(batch_df, keys)
        candidates_df, _ = split_marked(
            existing_df, mark_matches(existing_df, batch_df, keys, checkpoint)
        )
        changes_df = describe_changes(
            candidates_df, batch_df, keys, ignore=ARRIVAL_ORDER
        )
        audit_table.append(
            changes_df.select(
                *quote_all(keys), "record_id", "change_type", "changed_columns"
            ),
            progress=progress,
        )
        upsert(target, batch_df, keys, is_stored=True, progress=progress)


def correct_silver(
    store: Store,
    corrections_df: DataFrame,
    fact: Fact,
    keys: Sequence[str] = TRIP_KEY,
    expectations: Sequence[Expectation] = TRIP_EXPECTATIONS,
) -> None:
    """Upsert corrections, one per key, into silver. A correction that fails an expectation deletes its trip.

    The old and new zones of affected rows are recorded first, so that ``refresh_stale_zones`` still
    picks them up if the job fails after silver has changed.
    """
    silver_table = store.table(SILVER)
    zone_cols = quote_all(fact.group)
    with staged(with_ratio(corrections_df, fact)) as batch_df:
        existing_df = join_on(
            silver_table.read_matching(batch_df, keys),
            batch_df.select(*quote_all(keys)),
            keys,
            "left_semi",
        )
        valid_df = batch_df.where(meets_all(expectations))
        store.table(STALE_ZONES).append(
            existing_df.select(*zone_cols).union(valid_df.select(*zone_cols)).distinct()
        )
        upsert(
            silver_table,
            batch_df,
            keys,
            delete_when=fails_any(expectations),
            is_stored=True,
        )


def refresh_stale_zones(store: Store, fact: Fact, flag: str | None = None) -> None:
    """Recompute gold for the zones marked stale since the last refresh, and delete those that are now empty.

    If silver is partitioned by zone, only those partitions are read. ``flag`` names a boolean gold column
    to set to true in the recomputed rows.
    """
    stale_zones_table = store.table(STALE_ZONES)
    gold_table = store.table(GOLD)
    backlog = get_backlog(stale_zones_table, gold_table)
    if not backlog:
        return
    zones_df = backlog.rows.distinct()
    metrics_df = group_metrics(
        store.table(SILVER).read_matching(zones_df, fact.group), fact
    )
    updates_df = join_on(zones_df, metrics_df, fact.group, "left", null_safe=True)
    if flag:
        updates_df = updates_df.withColumn(flag, lit(True))
    upsert(
        gold_table,
        updates_df,
        fact.group,
        delete_when=named(fact.count).isNull(),
        null_safe=True,
        progress=backlog.progress,
    )


def with_pickup_date(trips_df: DataFrame) -> DataFrame:
    """Add the UTC ``pickup_date``, the partition column of trip tables."""
    return trips_df.withColumn("pickup_date", utc_date("pickup_datetime"))


def backfill_days(
    silver_table: Table, trips_df: DataFrame, start_date: date, end_date: date
) -> None:
    """Overwrite an inclusive range of ``pickup_date`` partitions with the trips from those dates."""
    if end_date < start_date:
        raise ValueError(f"the range from {start_date} to {end_date} is empty")
    in_range_df = trips_df.where(
        is_in_date_range("pickup_datetime", start_date, end_date)
    )
    replace_where(
        silver_table,
        with_pickup_date(in_range_df),
        col("pickup_date").between(start_date, end_date),
    )
