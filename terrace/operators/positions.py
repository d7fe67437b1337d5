"""Filter Parquet rows by key using row-position bitmaps, without shuffling full rows.

A semi-join on the key columns finds the file positions of matching rows. The bitmaps use one bit per row,
so they can be broadcast even when the keys are far too large, and full rows are filtered where they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from terrace.functions.sqltext import quote_all
from terrace.operators.joins import MAX_BROADCAST_BYTES, lookup
from terrace.session import LineageCut

# A block is a contiguous range of rows in one file. Its bitmap consists of this many 64-bit words.
_WORDS_PER_BLOCK = 16
_BLOCK_ROWS = 64 * _WORDS_PER_BLOCK

# Each broadcast block has about 72 bytes of overhead in addition to its bitmap.
MAX_BLOCKS = MAX_BROADCAST_BYTES // (8 * _WORDS_PER_BLOCK + 72)


def mark_matches(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    checkpoint: LineageCut,
    *,
    null_safe: bool = False,
) -> DataFrame | None:
    """Build and checkpoint position bitmaps for the rows whose key is in ``side``, which has few rows per key.

    Return None if ``rows`` is not read directly from Parquet files, or the bitmaps are too large to broadcast.
    """
    try:
        indexed_df = _with_positions(rows)
    except AnalysisException:
        return None
    key_cols = quote_all(keys)
    keys_df = side.select(*key_cols).hint("merge")
    matched_df = lookup(
        indexed_df.select(*key_cols, "_row_block", "_row_offset"),
        keys_df,
        keys,
        "left_semi",
        null_safe=null_safe,
    )
    word_exprs = (
        f"bit_or(IF(_row_offset div 64 = {index}, shiftleft(1L, _row_offset % 64), 0L))"
        for index in range(_WORDS_PER_BLOCK)
    )
    bitmaps_df = checkpoint(
        matched_df.groupBy("_row_block").agg(
            expr(f"array({', '.join(word_exprs)})").alias("_row_marks")
        )
    )
    return bitmaps_df if bitmaps_df.count() <= MAX_BLOCKS else None


def split_marked(
    rows: DataFrame, bitmaps_df: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches and definite non-matches using their files' bitmaps, without a shuffle.

    Without bitmaps every row is a candidate, so the candidates must still be joined on their keys.
    """
    if bitmaps_df is None:
        return rows, rows.limit(0)
    joined_df = _with_positions(rows).join(broadcast(bitmaps_df), "_row_block", "left")
    is_candidate = expr(
        "getbit(_row_marks[int(_row_offset div 64)], _row_offset % 64) <=> 1"
    )
    columns = quote_all(rows.columns)
    return joined_df.where(is_candidate).select(*columns), joined_df.where(
        ~is_candidate
    ).select(*columns)


def _with_positions(rows: DataFrame) -> DataFrame:
    """Add each row's block hash and offset. Colliding blocks share a bitmap, which can only add false positives."""
    metadata = rows.metadataColumn("_metadata")
    offset = metadata["row_index"] % _BLOCK_ROWS
    block_hash = xxhash64(metadata["file_path"], metadata["row_index"] - offset)
    return rows.withColumns(
        {"_row_block": block_hash, "_row_offset": offset.cast("int")}
    )
