"""Helpers for document tables, which have ``doc_id`` and ``text`` columns and may have others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from terrace.functions.sqltext import named
from terrace.llm.common.cluster import broadcast_if_small


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(named(column).cast("string")), lit(""))


def text_hash() -> Column:
    """Hash the text. Combined with ``doc_id``, this distinguishes documents even with null or duplicate IDs."""
    return xxhash64(col("text").cast("string")).alias("text_hash")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each ``doc_id``. Rows with a null ID are all kept.

    The uniqueness check reads only the ID column, so no text is shuffled if there are no duplicates.
    """
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if (
        docs_with_id.groupBy("doc_id")
        .agg(count("*").alias("rows"))
        .where("rows > 1")
        .isEmpty()
    ):
        return docs
    max_text_row = max_by(
        struct("*"), struct(sanitize_text(), xxhash64(to_json(struct("*"))))
    )
    deduplicated_df = (
        docs_with_id.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")
    )
    return deduplicated_df.unionByName(docs.where("doc_id IS NULL"))


def join_on_id_and_hash(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized lookup table on ``doc_id`` (null-safe) and ``text_hash``."""
    hash_matches = xxhash64(docs["text"].cast("string")) == lookup_df["text_hash"]
    return docs.join(
        broadcast_if_small(lookup_df),
        docs["doc_id"].eqNullSafe(lookup_df["doc_id"]) & hash_matches,
        how,
    )
