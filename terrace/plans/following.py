"""Sync a downstream table with its upstream, tracking the last processed version in the downstream table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from terrace.tables.table import Table
from terrace.tables.versions import Progress


@dataclass(frozen=True)
class Backlog:
    """Unprocessed upstream rows and the progress to commit with them.

    If ``is_whole`` is true, ``rows`` is a full snapshot and the downstream table must be overwritten:
    either it has never been synced, or upstream rows have been updated or deleted since the last sync.
    """

    rows: DataFrame
    is_whole: bool
    progress: Progress


def get_backlog(upstream: Table, downstream: Table) -> Backlog | None:
    """Return the downstream table's backlog, or None if it is up to date. The check reads only metadata."""
    version = upstream.current()
    progress = {upstream.name: version.number}
    if downstream.has_reached(progress):
        return None
    last_processed_version = downstream.latest().progress.get(upstream.name)
    appended_df = (
        None
        if last_processed_version is None
        else upstream.read_appended(last_processed_version, version)
    )
    if appended_df is None:
        return Backlog(upstream.read(version), True, progress)
    return Backlog(appended_df, False, progress)


def rebuild_if_stale(
    upstream: Table,
    downstream: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Fully refresh the downstream table unless it was built from the current upstream version."""
    version = upstream.current()
    progress = {upstream.name: version.number}
    if not downstream.has_reached(progress):
        downstream.overwrite(transform(upstream.read(version)), progress=progress)
