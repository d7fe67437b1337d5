"""Generic write modes and writers for each medallion layer. A string target is a catalog table name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from terrace.operators.columns import require_keys
from terrace.operators.dedup import keep_latest
from terrace.schemas import TRIPS
from terrace.tables.catalog import Target, resolve_table
from terrace.tables.definition import Definition
from terrace.tables.merge import insert_missing, upsert

MODES = ("append", "overwrite", "merge", "ignore", "error", "errorifexists")


class TableExistsError(ValueError):
    """The target of a write in ``error`` mode already exists."""


def write_table(
    rows: DataFrame,
    table: Target,
    mode: str = "append",
    keys: Sequence[str] | None = None,
    *,
    file_bytes: int | None = None,
) -> None:
    """Write rows to a table. Every mode creates the table if it does not exist.

    On an existing table, ``append`` and ``overwrite`` add any new columns, ``merge`` upserts on
    ``keys``, ``ignore`` does nothing and ``error`` raises TableExistsError. ``file_bytes`` sets the
    target file size in every mode except ``merge``.
    """
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {MODES}")
    table = resolve_table(rows.sparkSession, table)
    if mode == "merge":
        upsert(table, rows, keys)
    elif mode == "overwrite":
        table.overwrite(rows, file_bytes=file_bytes)
    elif mode == "append" or not table.exists():
        table.append(rows, file_bytes=file_bytes)
    elif mode != "ignore":
        raise TableExistsError(f"the table {table.name} exists")


def write_bronze(
    rows: DataFrame,
    table: Target,
    mode: str = "append",
    keys: Sequence[str] | None = None,
) -> None:
    """Write raw rows to a bronze table without deduplication. A merge only inserts new keys."""
    if mode == "merge":
        insert_missing(table, rows, keys)
    else:
        write_table(rows, table, mode)


def write_silver(
    rows: DataFrame,
    table: Target,
    mode: str = "append",
    keys: Sequence[str] | None = None,
    latest_by: Sequence[str] = (),
) -> None:
    """Write to a silver table. A merge upserts on ``keys``; other modes first deduplicate on them, if given."""
    if keys and mode != "merge":
        rows = keep_latest(rows, keys, latest_by)
    write_table(rows, table, mode, keys)


def write_gold(
    rows: DataFrame,
    table: Target,
    mode: str = "overwrite",
    keys: Sequence[str] | None = None,
) -> None:
    """Write to a gold table, overwriting by default. A merge replaces a group's metrics rather than adding to them."""
    write_table(rows, table, mode, keys)


def write_reporting(gold: DataFrame, table: Target, mode: str = "overwrite") -> None:
    """Publish zone metrics. The merge key is always the pickup zone."""
    write_table(gold, table, mode, TRIPS.group)


def export_table(
    rows: DataFrame, table: Target, partition_by: Sequence[str] = ()
) -> str | None:
    """Overwrite an export and return the path of its plain Parquet folder.

    Every export gets a new folder, so external readers should use the stable catalog name. String
    partition columns keep their original values in the files. In a store, an empty partitioned export
    has no folder.
    """
    table = resolve_table(rows.sparkSession, table)
    table.overwrite(
        rows,
        definition=Definition(
            rows.schema, tuple(partition_by), "Export for outside readers"
        ),
    )
    return table.location()


def append_deduplicated(
    rows: DataFrame,
    table: Target,
    keys: Sequence[str],
    latest_by: Sequence[str] = (),
    *,
    against_target: bool = False,
) -> None:
    """Deduplicate on ``keys`` and append, rejecting columns that are not in the table's schema.

    With ``against_target``, keys already in the table (including null keys) are also skipped, which
    makes reloading a batch idempotent.
    """
    require_keys(rows.columns, keys, "the batch")
    table = resolve_table(rows.sparkSession, table)
    existing_df = None
    if definition := table.definition():
        definition.require_room_for(rows.schema)
        existing_df = table.read_matching(rows, keys) if against_target else None
    table.append(keep_latest(rows, keys, latest_by, unless_in=existing_df))
