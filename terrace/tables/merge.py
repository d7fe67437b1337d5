"""Merge a batch into a table, rewriting only the partition folders that contain matching keys.

A merge first scans only the target's key columns to find those folders. Target tables should therefore be
partitioned by a value that a batch's rows share, such as a date. If the measured batch size is small enough, it
is applied with a broadcast join. For a large batch, only matching rows are joined, with hot keys
salted, and the remaining rows are copied without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, struct
from pyspark.sql.types import StructType

from terrace.functions.sqltext import quote, quote_all
from terrace.operators.changes import find_ambiguous_keys
from terrace.operators.columns import (
    columns_except,
    conform_to_schema,
    require_columns,
    require_keys,
)
from terrace.operators.dedup import keep_latest
from terrace.operators.joins import (
    BatchSize,
    KeyProfile,
    join_on,
    lookup,
    measure_batch,
)
from terrace.operators.positions import mark_matches, split_marked
from terrace.tables.catalog import CatalogTable, Target, resolve_table
from terrace.tables.definition import Definition
from terrace.tables.folders import lineage_cutter, staged
from terrace.tables.table import Table
from terrace.tables.versions import CommitMetadata, Progress


class AmbiguousMergeError(ValueError):
    """Multiple source rows match the same target row. ``keys`` is a DataFrame of the offending keys."""

    def __init__(self, message: str, keys: DataFrame):
        super().__init__(message)
        self.keys = keys


@dataclass(frozen=True)
class _MergeClauses:
    """Upsert arguments with defaults resolved."""

    keys: Sequence[str]
    update: Sequence[str]
    insert: Sequence[str]
    only_when: str
    is_delete: Column
    null_safe: bool


def insert_missing(
    target: Target,
    source: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    progress: Progress | None = None,
) -> None:
    """Append all source rows whose key is not in the target, creating the target if needed.

    Unless ``null_safe`` is set, null keys never match, so rows with a null key are always inserted.
    """
    require_keys(source.columns, keys, "the source")
    target = resolve_table(source.sparkSession, target)
    if target.has_reached(progress):
        return
    if definition := target.definition():
        require_columns(definition.schema.names, keys, "the target")
        source = _cast_to_target_types(source, definition)
        existing_keys_df = (
            target.read_matching(source, keys).select(*quote_all(keys)).distinct()
        )
        source = lookup(
            source, existing_keys_df, keys, "left_anti", null_safe=null_safe
        )
    target.append(source, progress=progress)


def upsert(
    target: Target,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: Sequence[str] | None = None,
    insert: Sequence[str] | None = None,
    only_when: str = "true",
    delete_when: Column | bool = False,
    null_safe: bool = False,
    is_stored: bool = False,
    progress: Progress | None = None,
    notes: CommitMetadata | None = None,
) -> None:
    """Update target rows that match a source row on ``keys``, and insert unmatched source rows.

    Args:
        update: Columns to update in matched rows. Defaults to the source's non-key columns.
        insert: Columns to populate in inserted rows; the rest are null. Defaults to all source columns. An
            empty list disables inserts.
        only_when: A SQL condition over ``source.x`` and ``target.x`` that limits which matched rows are updated.
        delete_when: Identifies source rows that always delete their matching target rows and are never inserted.
        null_safe: Whether null keys match each other. Otherwise they never match.
        is_stored: Whether the source is read directly from immutable files. Any other
            source is staged first, so that every step of the merge sees the same rows.

    Raises:
        ValueError: A key or column is unknown or has an incompatible type.
        AmbiguousMergeError: Multiple source rows match the same target key.

    Nothing is written in either case. The target is created if it does not exist.
    """
    require_keys(source.columns, keys, "the source")
    update = columns_except(source.columns, keys) if update is None else update
    insert = source.columns if insert is None else insert
    target = resolve_table(source.sparkSession, target)
    definition = target.definition() or Definition(source.schema)
    require_columns(source.columns, [*update, *insert], "the source")
    require_columns(definition.schema.names, [*keys, *update, *insert], "the target")
    if target.has_reached(progress):
        return

    clauses = _MergeClauses(
        keys, update, insert, only_when, lit(delete_when).eqNullSafe(True), null_safe
    )
    source = _cast_to_target_types(source, definition)
    if not target.has_files():
        target.append(
            conform_to_schema(_build_inserts(source, clauses), definition.schema),
            progress=progress,
            notes=notes,
        )
        return

    with nullcontext(source) if is_stored else staged(source) as batch_df:
        batch_size = measure_batch(batch_df, keys)
        if (
            batch_size.has_repeated_keys
            and not find_ambiguous_keys(
                target.read(), batch_df, keys, null_safe=null_safe
            ).isEmpty()
        ):
            raise AmbiguousMergeError(
                f"several source rows match one row of {target.name} on {list(keys)}; deduplicate the source",
                find_ambiguous_keys(target.read(), source, keys, null_safe=null_safe),
            )
        if not batch_size.fits_broadcast:
            _merge_large(target, batch_df, batch_size, clauses, progress, notes)
        elif batch_size.rows or progress or notes:
            affected = target.portion(
                lambda target_df: _filter_matched_rows(
                    target_df, batch_df, batch_size, clauses
                )
            )
            matched_keys_df = _filter_matched_rows(
                affected.rows.select(*quote_all(keys)), batch_df, batch_size, clauses
            ).distinct()
            updated_df, inserts_df = _merge_rows(
                affected.rows, batch_df, matched_keys_df, batch_size, clauses
            )
            # The inserts are small enough for one file, unless the write clusters them by partition. Avoid
            # coalesce, which would also run the entire upstream join in a single task.
            merged_df = updated_df.unionByName(
                inserts_df if definition.partition_by else inserts_df.repartition(1),
                allowMissingColumns=True,
            )
            target.rewrite(affected, merged_df, progress=progress, notes=notes)


def replace_where(target: Target, source: DataFrame, condition: Column) -> None:
    """Replace the target rows that satisfy ``condition`` with the source rows that satisfy it.

    Only folders with matching rows are rewritten, so a condition on partition columns overwrites whole partitions.
    """
    target = resolve_table(source.sparkSession, target)
    affected = target.portion(lambda target_df: target_df.where(condition))
    target.definition().require_room_for(source.schema)
    retained_df = affected.rows.where(~condition.eqNullSafe(True))
    target.rewrite(
        affected,
        retained_df.union(
            conform_to_schema(source, retained_df.schema).where(condition)
        ),
    )


def _merge_large(
    target: Table | CatalogTable,
    batch_df: DataFrame,
    batch_size: BatchSize,
    clauses: _MergeClauses,
    progress: Progress | None,
    notes: CommitMetadata | None,
) -> None:
    """Merge a batch that is too large to broadcast, excluding unmatched rows on both sides from the join."""
    keys, quoted_keys, match_markers = clauses.keys, quote_all(clauses.keys), None
    batch_keys_df = (
        batch_df.select(*quoted_keys).distinct()
        if batch_size.has_repeated_keys
        else batch_df
    )

    def filter_matches(target_df: DataFrame) -> DataFrame:
        return (
            _filter_matched_rows(target_df, batch_df, batch_size, clauses)
            if match_markers is None
            else split_marked(target_df, match_markers)[0]
        )

    with lineage_cutter(batch_df.sparkSession, "merge") as checkpoint:

        def mark_and_filter_matches(target_df: DataFrame) -> DataFrame:
            nonlocal match_markers
            match_markers = mark_matches(
                target_df, batch_keys_df, keys, checkpoint, null_safe=clauses.null_safe
            )
            return filter_matches(target_df)

        affected = target.portion(mark_and_filter_matches)
        matched_keys_df = checkpoint(
            filter_matches(affected.rows).select(*quoted_keys).distinct()
        ).hint("merge")
        matched_target_df, unchanged_df = split_marked(affected.rows, match_markers)
        matched_batch_df, unmatched_batch_df = split_marked(
            batch_df,
            mark_matches(
                batch_df, matched_keys_df, keys, checkpoint, null_safe=clauses.null_safe
            ),
        )
        updated_df, inserts_df = _merge_rows(
            matched_target_df, matched_batch_df, matched_keys_df, batch_size, clauses
        )
        merged_df = updated_df.unionByName(
            inserts_df.union(_build_inserts(unmatched_batch_df, clauses)),
            allowMissingColumns=True,
        )
        target.rewrite(
            affected, merged_df, unchanged=unchanged_df, progress=progress, notes=notes
        )


def _filter_matched_rows(
    target_df: DataFrame,
    batch_df: DataFrame,
    batch_size: BatchSize,
    clauses: _MergeClauses,
) -> DataFrame:
    """Return the target rows whose key appears in the batch."""
    batch_keys_df = batch_df.select(*quote_all(clauses.keys))
    return _join(
        target_df,
        batch_keys_df.distinct() if batch_size.has_repeated_keys else batch_keys_df,
        "left_semi",
        batch_size,
        clauses,
    )


def _merge_rows(
    target_df: DataFrame,
    batch_df: DataFrame,
    matched_keys_df: DataFrame,
    batch_size: BatchSize,
    clauses: _MergeClauses,
) -> tuple[DataFrame, DataFrame]:
    """Return the merged target rows and the rows to insert. ``matched_keys_df`` holds the keys present on both sides."""
    keys = clauses.keys
    profile = (
        None if batch_size.has_repeated_keys else KeyProfile(batch_size.rows, hot=())
    )
    inserts_df = _build_inserts(
        lookup(
            batch_df,
            matched_keys_df,
            keys,
            "left_anti",
            null_safe=clauses.null_safe,
            profile=profile,
        ),
        clauses,
    )

    # Duplicate keys are known to be unmatched at this point, but a hot key would still skew the join.
    deduplicated_df = (
        keep_latest(batch_df, keys, order=())
        if batch_size.has_repeated_keys
        else batch_df
    )
    lookup_df = deduplicated_df.select(
        *quote_all(keys),
        struct("*", clauses.is_delete.alias("_delete")).alias("_source"),
    )
    return (
        _apply_updates(
            _join(target_df, lookup_df, "left", batch_size, clauses), clauses
        ),
        inserts_df,
    )


def _join(
    target_df: DataFrame,
    lookup_df: DataFrame,
    how: str,
    batch_size: BatchSize,
    clauses: _MergeClauses,
) -> DataFrame:
    """Join target rows to a lookup DataFrame with one row per batch key."""
    if batch_size.fits_broadcast:
        return join_on(
            target_df,
            broadcast(lookup_df),
            clauses.keys,
            how,
            null_safe=clauses.null_safe,
        )
    # Without the hint, Spark might still broadcast a batch that compresses well.
    return lookup(
        target_df,
        lookup_df.hint("merge"),
        clauses.keys,
        how,
        null_safe=clauses.null_safe,
    )


def _apply_updates(joined_df: DataFrame, clauses: _MergeClauses) -> DataFrame:
    """Update or delete each target row using the matching batch row in its ``_source`` column, if any."""
    target_columns = columns_except(joined_df.columns, ["_source"])
    unchanged_columns = columns_except(target_columns, clauses.update)

    def build_column_expr(name: str) -> str:
        target_col = f"target.{quote(name)}"
        source_col = f"source.{quote(name)}"
        return (
            target_col
            if name in unchanged_columns
            else f"IF(applies, {source_col}, {target_col}) AS {quote(name)}"
        )

    return (
        joined_df.selectExpr(
            f"struct({', '.join(quote_all(target_columns))}) AS target",
            "_source AS source",
        )
        .withColumn(
            "applies", expr(f"source IS NOT NULL AND ({clauses.only_when}) IS TRUE")
        )
        .where("source._delete IS NOT TRUE")
        .selectExpr(*map(build_column_expr, target_columns))
    )


def _build_inserts(unmatched_df: DataFrame, clauses: _MergeClauses) -> DataFrame:
    inserts_df = unmatched_df.where(~clauses.is_delete if clauses.insert else "false")
    return inserts_df.drop(*columns_except(inserts_df.columns, clauses.insert))


def _cast_to_target_types(source: DataFrame, definition: Definition) -> DataFrame:
    """Cast source columns to the target's types, raising SchemaConflictError if they are incompatible."""
    target_fields = {
        column.name.lower(): column
        for column in definition.widened(source.schema).schema
    }
    return conform_to_schema(
        source, StructType([target_fields[name.lower()] for name in source.columns])
    )
