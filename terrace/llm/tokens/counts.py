"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays
from pyspark.sql.types import StructType

from terrace.llm.common.cluster import broadcast_if_small, stored_steps
from terrace.llm.common.documents import deduplicate_by_id, sanitize_text
from terrace.plans.following import get_backlog
from terrace.tables.definition import Definition
from terrace.tables.store import Store

# Returns the token count of a non-null text, e.g. ``SharedTokenizer.count`` or ``word_count``.
TokenCounter = Callable[[Column], Column]

_GROUP_KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


class TokenRollup:
    """Maintains two tables in a store: a ledger of signed per-document counts, and the totals derived from it.

    Each batch appends to the ledger the negated counts of deleted or updated documents, plus the counts
    of the new texts. Only those entries are then applied to the totals, so the corpus is never
    recounted and deleting a document requires only its id.

    ``counters`` maps each tokenizer version to its counting function.
    """

    def __init__(
        self, store: Store, counters: Mapping[str, TokenCounter], name: str = "token"
    ):
        self._spark = store.spark
        self._counters = counters
        self._ledger = store.table(f"{name}_ledger")
        self._totals = store.table(f"{name}_totals")
        self._ledger.create(
            Definition(StructType.fromDDL(f"doc_id long, {_TOTALS_SCHEMA}"))
        )
        self._totals.create(Definition(StructType.fromDDL(_TOTALS_SCHEMA)))

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty (``source``, ``lang``, ``tokenizer``) group."""
        return self._totals.read()

    def commit(
        self,
        batch_id: int,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Delete the ``doc_id``s in ``deletes``, then upsert the documents in ``upserts``.

        Batch ids must be increasing. Commits are idempotent: replaying a committed batch is a no-op, and
        retrying a partially failed batch completes it.

        A null text has no tokens, and a null source or language forms its own group. Rows are deduplicated
        by id, keeping the greatest text. Rows with a null id are counted individually and can never be
        updated. Deleting an unknown id is a no-op.
        """
        progress = {"batch": batch_id}
        if not self._ledger.has_reached(progress):
            with stored_steps(self._spark, "token-counts") as checkpoint:
                additions = (
                    self._ledger.read().limit(0)
                    if upserts is None
                    else checkpoint(self._count(upserts))
                )
                id_dfs = [
                    df.select(col("doc_id").cast("long"))
                    for df in (additions, deletes)
                    if df is not None
                ]
                affected_ids = checkpoint(
                    reduce(DataFrame.union, id_dfs).dropna().distinct()
                )
                entries = self._ledger.read().join(
                    broadcast_if_small(affected_ids), "doc_id", "left_semi"
                )
                self._ledger.append(
                    _sum_counts(entries, "doc_id", *_GROUP_KEYS, sign=-1).unionByName(
                        additions
                    ),
                    progress=progress,
                )
        self._update_totals()

    def _count(self, docs: DataFrame) -> DataFrame:
        keys = (
            col("doc_id").cast("long"),
            col("source").cast("string"),
            col("lang").cast("string"),
        )
        texts = deduplicate_by_id(docs.select(*keys, sanitize_text().alias("text")))
        counts = array(
            *(counter(col("text")).cast("long") for counter in self._counters.values())
        )
        doc_counts = texts.select("doc_id", "source", "lang", counts.alias("counts"))
        by_version = explode(
            map_from_arrays(lit(list(self._counters)), "counts")
        ).alias("tokenizer", "n_tokens")
        return doc_counts.select(
            "doc_id", "source", "lang", lit(1).cast("long").alias("n_docs"), by_version
        )

    def _update_totals(self) -> None:
        backlog = get_backlog(self._ledger, self._totals)
        if backlog is not None:
            changes = backlog.rows.drop("doc_id")
            entries = (
                changes
                if backlog.is_whole
                else changes.unionByName(self._totals.read())
            )
            self._totals.overwrite(
                _sum_counts(entries, *_GROUP_KEYS), progress=backlog.progress
            )


def _sum_counts(entries: DataFrame, *keys: str, sign: int = 1) -> DataFrame:
    sums = [(sign * F.sum(name)).alias(name) for name in ("n_docs", "n_tokens")]
    return entries.groupBy(*keys).agg(*sums).where("n_docs <> 0")
