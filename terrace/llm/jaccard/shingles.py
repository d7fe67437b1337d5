"""Convert texts to sets of hashed shingles and compute each shingle's document frequency."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from terrace.llm.common.arrays import RaggedArray, find_sorted, splitmix64
from terrace.llm.common.stalls import with_buffered_output
from terrace.llm.common.words import iter_chunk_slices, hash_words, split_words

# Target number of shingle occurrences per bucket. One task sorts and counts each bucket in memory.
_BUCKET_SHINGLES = 1_000_000

# Each task processes several buckets in sequence to avoid small files: one bucket writes only 1-2 MB.
_BUCKETS_PER_TASK = 5
_MAX_TASKS = 200_000

# Minimum document frequency of a hot shingle. The cutoff is raised as needed to cap the number of hot shingles.
_LEAST_HOT_DOCUMENTS = 1_000
_MAX_HOT_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.texts.lookup(hash_words(words.vocabulary))
    positions = word_hashes.places()
    remaining_words = word_hashes.spread(word_hashes.lengths) - positions
    padded = np.append(word_hashes.values, np.zeros(width, np.int64))
    shingles = word_hashes.values
    for offset in range(1, width):
        shingles = splitmix64(shingles) + padded[offset : offset + len(positions)] * (
            remaining_words > offset
        )
    return (
        RaggedArray(shingles, word_hashes.offsets)
        .where((remaining_words >= width) | (positions == 0))
        .distinct()
    )


def compute_shingle_stats(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per chunk with its document ids, their set sizes and counts of the shingles repeated in it."""

    def compute_chunk_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in _iter_shingle_sets(batches, width):
            shingles, counts = np.unique(sets.values, return_counts=True)
            is_shared = counts > 1
            stats = {
                "doc_id": doc_ids,
                "size": sets.lengths,
                "shingle": shingles[is_shared],
                "docs": counts[is_shared],
            }
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(v)], v)
                    for name, v in stats.items()
                }
            )

    return docs.mapInArrow(
        compute_chunk_stats,
        "doc_id array<long>, size array<long>, shingle array<long>, docs array<long>",
    )


def get_shingle_set_sizes(shingle_stats: DataFrame) -> DataFrame:
    """Return the shingle set ``size`` for each ``doc_id``."""
    return shingle_stats.select(inline(arrays_zip("doc_id", "size")))


def find_shared_shingles(
    docs: DataFrame, shingle_stats: DataFrame, width: int
) -> DataFrame:
    """Return one row per ``doc_id`` and ``shingle`` shared with other documents, with its document frequency ``docs``.

    Shingles are shuffled to their bucket in arrays, at about ten bytes each. Most occur in only one document
    and are dropped there. Shingles that are hot according to ``shingle_stats`` are salted across all buckets
    and keep their count from those stats, a lower bound that works equally well for ordering them.
    """
    total = get_shingle_set_sizes(shingle_stats).agg(F.sum("size")).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(total // _BUCKET_SHINGLES, parallelism)
    num_partitions = min(max(num_buckets // _BUCKETS_PER_TASK, parallelism), _MAX_TASKS)
    hot_shingles = docs.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(shingle_stats, total)
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in _iter_shingle_sets(batches, width):
            repeated_ids = sets.spread(doc_ids.to_numpy())
            is_hot, _ = find_sorted(hot_shingles.value[0], sets.values)
            bucket_ids = (
                (sets.values ^ (splitmix64(repeated_ids) * is_hot)) % num_buckets
            ).astype(np.min_scalar_type(num_buckets))
            order = np.argsort(bucket_ids, kind="stable")
            unique_buckets, lengths = np.unique(bucket_ids[order], return_counts=True)
            packed = [
                RaggedArray.of_lengths(values[order], lengths).to_arrow()
                for values in (repeated_ids, sets.values)
            ]
            yield pa.record_batch(
                [unique_buckets.astype(np.int32), *packed],
                ["bucket", "doc_ids", "shingles"],
            )

    def count_shingles(bucket: pa.Table) -> pa.RecordBatch:
        doc_ids, shingles = (
            RaggedArray.from_arrow(bucket[name]).values
            for name in ("doc_ids", "shingles")
        )
        order = np.argsort(shingles)
        unique_shingles, local_counts = np.unique(shingles[order], return_counts=True)
        is_hot, hot_idx = find_sorted(hot_shingles.value[0], unique_shingles)
        doc_freqs = local_counts.copy()
        doc_freqs[is_hot] = hot_shingles.value[1][hot_idx[is_hot]]
        doc_freqs = np.repeat(doc_freqs, local_counts)
        # Keep the output sorted by shingle so that equal values are adjacent and compress well.
        shared_idx = order[doc_freqs > 1]
        return pa.record_batch(
            {
                "doc_id": doc_ids[shared_idx],
                "docs": doc_freqs[doc_freqs > 1],
                "shingle": shingles[shared_idx],
            }
        )

    docs_with_id = docs.where("doc_id IS NOT NULL")
    bucketed = docs_with_id.mapInArrow(
        with_buffered_output(assign_buckets),
        "bucket int, doc_ids array<long>, shingles array<long>",
    )
    repartitioned = bucketed.repartitionById(
        num_partitions, "bucket"
    ).sortWithinPartitions("bucket")
    count_by_bucket = with_buffered_output(
        lambda batches: map(count_shingles, _iter_buckets(batches))
    )
    return repartitioned.mapInArrow(
        count_by_bucket, "doc_id long, docs long, shingle long"
    )


def _iter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per bucket. The batches must be sorted by bucket."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts, lengths = np.unique(
                batch["bucket"].to_numpy(), return_index=True, return_counts=True
            )
            yield from map(batch.slice, starts, lengths)

    return (
        pa.Table.from_batches(group)
        for _, group in groupby(iter_slices(), lambda part: part["bucket"][0].as_py())
    )


def _find_hot_shingles(
    shingle_stats: DataFrame, total: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hot shingles and their counts. Counts sum to at most ``total``, so the result is small."""
    partial_counts = shingle_stats.select(inline(arrays_zip("shingle", "docs")))
    counts = partial_counts.groupBy("shingle").agg(F.sum("docs").alias("docs"))
    hot_shingles = counts.where(
        col("docs") >= max(total / _MAX_HOT_SHINGLES, _LEAST_HOT_DOCUMENTS)
    )
    sorted_table = hot_shingles.toArrow().sort_by("shingle")
    return sorted_table["shingle"].to_numpy(), sorted_table["docs"].to_numpy()


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield batch["doc_id"][chunk], shingle_sets(batch["text"][chunk], width)
