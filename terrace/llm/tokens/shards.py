"""Store a corpus as one sequence of token ids, in shards that can be queried without decoding.

Each shard is one compressed file holding a wavelet matrix of the token ids, plus the id and length of
each document. Shards are single-row Parquet files, so they work on any storage that Spark can write
to, and failed or retried tasks leave no partial or duplicate output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exists,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from terrace.llm.common.arrays import prefix_sums
from terrace.llm.common.cluster import broadcast_if_small, prepare_workers
from terrace.llm.common.documents import sanitize_text
from terrace.llm.common.words import iter_chunk_slices
from terrace.llm.tokens.tokenizer import SharedTokenizer
from terrace.llm.tokens.wavelet import WaveletMatrix

# ``part`` is the partition id of the writing task, and ``offset`` is the shard's token offset in that partition.
_SHARD_SCHEMA = "part long, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, matrix binary"
_PARTS_SCHEMA = "part long, part_start long"


@dataclass(frozen=True)
class _Shard:
    """An in-memory shard. ``start`` is its corpus offset, and ``bounds`` holds the document offsets within it."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


class TokenShards:
    """Token shards stored under ``path``. Every query runs on the executors, one shard at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        prepare_workers(spark)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer: SharedTokenizer,
        eos_id: int,
        shard_tokens: int = 2**22,
    ) -> TokenShards:
        """Tokenize documents in ascending ``doc_id`` order into a new directory, appending ``eos_id`` to each.

        A shard is flushed once it has at least ``shard_tokens`` tokens, and never splits a document. Null
        text is treated as empty and yields only ``eos_id``. Every row is written: rows with duplicate ids
        are ordered deterministically by text hash, and null ids sort last.
        """

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offset = 0
            for doc_ids, lengths, ids in _fill_shards(
                batches, tokenizer, eos_id, shard_tokens
            ):
                list_columns = (
                    pa.array([values], pa.list_(pa.int64()))
                    for values in (doc_ids, lengths)
                )
                columns = [
                    [TaskContext.get().partitionId()],
                    [offset],
                    [len(ids)],
                    *list_columns,
                ]
                names = ["part", "offset", "n_tokens", "doc_ids", "lengths", "matrix"]
                yield pa.record_batch(
                    [*columns, [WaveletMatrix.build(ids).to_bytes()]], names
                )
                offset += len(ids)

        # Break ties by input partition id, so that identical rows can be spread across range partitions.
        texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        keyed = texts.select(
            "*",
            xxhash64("text").alias("text_hash"),
            spark_partition_id().alias("origin"),
        )
        sort_keys = asc_nulls_last("doc_id"), "text_hash", "origin"
        sorted_docs = (
            keyed.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text")
        )

        shards = cls(docs.sparkSession, path)
        options = {
            "maxRecordsPerFile": "1",
            "compression": "zstd",
            "parquet.enable.dictionary": "false",
        }
        sorted_docs.mapInArrow(encode_partition, _SHARD_SCHEMA).write.options(
            **options
        ).parquet(f"{shards.path}/shards")
        shards._write_part_starts()
        return shards

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def decode_documents(shard: _Shard) -> dict:
            buffers = [
                None,
                pa.py_buffer(4 * shard.bounds),
                pa.py_buffer(shard.matrix.decode()),
            ]
            ids = pa.Array.from_buffers(
                pa.large_binary(), len(shard.doc_ids), buffers
            ).cast(pa.binary())
            starts = shard.start + shard.bounds[:-1]
            lengths = np.diff(shard.bounds)
            return {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": lengths,
                "ids": ids,
            }

        return self._ask(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each distinct ``position``, skipping positions outside the corpus."""
        requested = np.unique(np.array(positions, np.int64))

        def look_up_tokens(shard: _Shard) -> dict:
            in_shard = requested[
                (requested >= shard.start)
                & (requested < shard.start + shard.matrix.length)
            ]
            return {
                "position": in_shard,
                "token_id": shard.matrix.access(in_shard - shard.start).astype(
                    np.int64
                ),
            }

        def is_in_shard(position: Column) -> Column:
            return (position - col("start")).between(0, col("n_tokens") - 1)

        return self._ask(
            look_up_tokens,
            "position long, token_id long",
            exists(lit(requested), is_in_shard),
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the count of each requested ``token_id`` as ``n_occurrences``."""
        ids = np.unique(np.array(token_ids, np.int64))

        def count(shard: _Shard) -> dict:
            end = np.array([shard.matrix.length])
            return {
                "token_id": ids,
                "n": np.array(
                    [shard.matrix.rank(token, end)[0] for token in ids], np.int64
                ),
            }

        return (
            self._ask(count, "token_id long, n long")
            .groupBy("token_id")
            .agg(F.sum("n").alias("n_occurrences"))
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the corpus ``position``, ``doc_id`` and in-document ``offset`` of every occurrence of a token."""

        def find_occurrences(shard: _Shard) -> dict:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            offsets = positions - shard.bounds[doc_indices]
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return self._ask(find_occurrences, "position long, doc_id long, offset long")

    def _files(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _write_part_starts(self) -> None:
        """Write each partition's start offset. This table is written last, so it also marks the output as complete."""
        parts = self._files().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        parts.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.path}/parts"
        )

    def _ask(
        self,
        query_fn: Callable[[_Shard], dict],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, doc_ids, lengths, matrix_bytes in zip(*batch.columns):
                    bounds = prefix_sums(lengths.values.to_numpy())
                    matrix = WaveletMatrix.from_bytes(
                        memoryview(matrix_bytes.as_buffer())
                    )
                    yield pa.record_batch(
                        query_fn(_Shard(start.as_py(), doc_ids.values, bounds, matrix))
                    )

        parts = self.spark.read.schema(_PARTS_SCHEMA).parquet(f"{self.path}/parts")
        shards = (
            self._files()
            .join(broadcast_if_small(parts), "part")
            .withColumn("start", expr("part_start + offset"))
        )
        return (
            shards.where(predicate)
            .select("start", "doc_ids", "lengths", "matrix")
            .mapInArrow(query_shards, schema)
        )


def _fill_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    eos_id: int,
    shard_tokens: int,
) -> Iterator[tuple[list[int | None], list[int], np.ndarray]]:
    """Tokenize the batches and yield each shard's document ids, document lengths and token ids."""
    doc_ids = []
    lengths = []
    token_buffer = bytearray()
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], shard_tokens // 4 + 1):
            encoded = tokenizer.encode(batch["text"][chunk])
            doc_ids.extend(batch["doc_id"][chunk].to_pylist())
            lengths.extend((encoded.lengths + 1).tolist())
            token_buffer.extend(np.insert(encoded.values, encoded.offsets[1:], eos_id))
            if len(token_buffer) >= 4 * shard_tokens:
                yield doc_ids, lengths, np.frombuffer(token_buffer, np.uint32)
                doc_ids = []
                lengths = []
                token_buffer = bytearray()
    if token_buffer:
        yield doc_ids, lengths, np.frombuffer(token_buffer, np.uint32)
