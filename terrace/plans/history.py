"""Maintain an SCD Type 2 table: every version of each key, with its validity period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from terrace.functions.sqltext import quote, quote_all
from terrace.operators.columns import columns_except
from terrace.operators.history import VALID_TO, VERSION, build_scd2_versions
from terrace.operators.joins import join_on
from terrace.operators.positions import mark_matches, split_marked
from terrace.schemas import ARRIVAL_ORDER, TRIP_KEY
from terrace.session import LineageCut
from terrace.tables.definition import Definition
from terrace.tables.folders import lineage_cutter
from terrace.tables.merge import upsert
from terrace.tables.table import Table
from terrace.tables.versions import Progress


def update_history(
    history: Table,
    batch_df: DataFrame,
    progress: Progress,
    keys: Sequence[str] = TRIP_KEY,
    order: Sequence[str] = ARRIVAL_ORDER,
    *,
    is_stored: bool = False,
) -> None:
    """Close the versions that a batch supersedes and insert the new ones in a single merge.

    The first ``order`` column is the valid-from timestamp. Ties within a key go to the row with the highest
    values in the remaining ``order`` columns. A row opens a new version if it differs from the previous one
    in any column outside ``order``. Rows with a null key or timestamp are ignored. A batch is skipped if its
    ``progress`` is already committed, and rejected if it is not newer than a version it would close.
    As in ``upsert``, the batch is staged first unless ``is_stored`` marks it as backed by immutable files.
    """
    if history.has_reached(progress):
        return
    time_col = order[0]
    schema = StructType(
        [*batch_df.schema, *StructType.fromDDL(f"{VERSION} INT, {VALID_TO} TIMESTAMP")]
    )
    history.create(
        Definition(
            schema,
            partition_by=(time_col,),
            comment="Every version, with its period of validity",
        )
    )
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in quote_all([*keys, time_col])
    )

    with lineage_cutter(history.spark, "history") as checkpoint:
        updates_df = (
            batch_df.where(not_null_filter)
            if is_stored
            else checkpoint(batch_df.where(not_null_filter))
        )
        timeline_df = _current_versions(
            history, updates_df, keys, time_col, checkpoint
        ).unionByName(updates_df, allowMissingColumns=True)
        versions_df = build_scd2_versions(
            timeline_df,
            keys,
            time_col,
            columns_except(batch_df.columns, order),
            ties=order[1:],
        )
        upsert(history, versions_df, [*keys, VERSION], progress=progress)


def _current_versions(
    history: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    checkpoint: LineageCut,
) -> DataFrame:
    """Return the open versions of the updated keys. For other versions, only the keys are shuffled."""
    open_df = history.read().where(isnull(VALID_TO))
    if not history.has_files():
        return open_df
    earliest_df = updates_df.groupBy(*quote_all(keys)).agg(
        F.min(quote(time_col)).alias("_earliest")
    )
    matched_df, _ = split_marked(
        open_df, mark_matches(open_df, earliest_df, keys, checkpoint)
    )
    current_df = checkpoint(join_on(matched_df, earliest_df, keys))
    if not current_df.where(f"_earliest <= {quote(time_col)}").isEmpty():
        raise ValueError(
            f"the delivery has rows from before the current versions in {history.name}"
        )
    return current_df.drop("_earliest")
