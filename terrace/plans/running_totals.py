"""Maintain gold metrics incrementally, without re-aggregating processed rows.

Each function commits unrounded totals together with the progress they cover, so replaying a batch
is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from terrace.functions.sqltext import is_in_list
from terrace.operators.metrics import (
    combine_totals,
    finalize_totals,
    group_totals,
    merge_affected_totals,
)
from terrace.plans.following import get_backlog, rebuild_if_stale
from terrace.schemas import Fact
from terrace.tables.definition import Definition
from terrace.tables.layout import FOLDER
from terrace.tables.merge import upsert
from terrace.tables.table import Table
from terrace.tables.versions import Progress

GOLD_TOTALS = "gold_totals"

_SILVER_FOLDER = "silver_folder"


def add_to_totals(
    totals: Table, silver_batch_df: DataFrame, fact: Fact, progress: Progress
) -> None:
    """Add a batch to the totals table, rewriting it in full. Suitable for a fixed set of groups."""
    if totals.has_reached(progress):
        return
    totals_df = group_totals(silver_batch_df, fact)
    if totals.exists():
        totals_df = combine_totals(totals.read().unionByName(totals_df), fact)
    totals.overwrite(totals_df, progress={**totals.latest().progress, **progress})


def add_to_metrics(
    metrics: Table,
    silver_batch_df: DataFrame,
    fact: Fact,
    progress: Progress,
    partition_by: Sequence[str] = (),
) -> None:
    """Add a batch to a table of metrics and their totals, upserting only the affected groups.

    Suitable when group cardinality grows over time, such as by day and zone. A new table is partitioned
    by the grouping columns in ``partition_by``. Null grouping keys form their own group.
    """
    if metrics.has_reached(progress):
        return
    totals_df = group_totals(silver_batch_df, fact)
    if metrics.exists():
        totals_df = merge_affected_totals(
            metrics.read_matching(silver_batch_df, fact.group), totals_df, fact
        )
    updates_df = finalize_totals(totals_df, fact, keep_totals=True)
    metrics.create(Definition(updates_df.schema, partition_by))
    upsert(metrics, updates_df, fact.group, null_safe=True, progress=progress)


def follow_appends(silver: Table, totals: Table, fact: Fact) -> None:
    """Incrementally update the totals from an append-only table."""
    backlog = get_backlog(silver, totals)
    if backlog and backlog.is_whole:
        totals.overwrite(group_totals(backlog.rows, fact), progress=backlog.progress)
    elif backlog:
        add_to_totals(totals, backlog.rows, fact, backlog.progress)


def follow_changes(
    silver: Table, totals: Table, fact: Fact, counted: str = "true"
) -> None:
    """Incrementally update the totals from a mutable table, using rows that match the ``counted`` predicate.

    Totals are stored per data folder. Folders are immutable, so only new ones are read, and the totals
    of replaced ones are dropped. This avoids subtraction, which cannot remove a NaN from a sum.
    """
    version = silver.current()
    progress = {silver.name: version.number}
    if totals.has_reached(progress):
        return
    unprocessed_df = silver.read_with_folders(
        version.written_after(totals.latest().progress.get(silver.name, 0))
    )
    unprocessed_df = unprocessed_df.where(counted).withColumnRenamed(
        FOLDER, _SILVER_FOLDER
    )
    folder_totals_df = group_totals(
        unprocessed_df, replace(fact, group=(_SILVER_FOLDER, *fact.group))
    )
    if totals.exists():
        folder_totals_df = folder_totals_df.unionByName(
            totals.read().where(is_in_list(_SILVER_FOLDER, version.folders))
        )
    totals.overwrite(folder_totals_df, progress=progress)


def publish_gold(totals: Table, gold: Table, fact: Fact) -> None:
    """Rebuild gold from the totals if it is stale."""

    def compute_metrics(totals_df: DataFrame) -> DataFrame:
        return finalize_totals(
            (
                combine_totals(totals_df, fact)
                if _SILVER_FOLDER in totals_df.columns
                else totals_df
            ),
            fact,
        )

    rebuild_if_stale(totals, gold, compute_metrics)
