"""Predefined corpus jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from terrace.jobs.common import load
from terrace.llm.decontamination import flag_contamination
from terrace.llm.jaccard.join import jaccard_join
from terrace.llm.mixing.sources import cycling_weights, plan_mix
from terrace.llm.pii.detector import PiiDetector
from terrace.llm.pii.examples import weak_examples
from terrace.llm.pii.patterns import KINDS
from terrace.llm.tokens.shards import TokenShards
from terrace.llm.tokens.tokenizer import SharedTokenizer
from terrace.llm.toxicity.classifier import DEFAULT_THRESHOLD, ToxicityClassifier
from terrace.session import new_shared_path

# Weights assigned to sources round-robin, and the end-of-document token id.
SOURCE_WEIGHTS = (1, 2, 3)
END_OF_DOCUMENT = 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with different parameters."""
    return flag_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count in the near-duplicate graph."""
    return jaccard_join(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation.

    ``predicted`` uses the default threshold, while ``toxic`` uses the threshold for the document's language.
    """
    docs = load(spark, data_dir, "documents")
    classifier = ToxicityClassifier.fit(
        docs, load(spark, data_dir, "labels").where(~_is_held_out())
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    held_out = _is_held_out().alias("held_out")
    return classifier.score(docs).select(
        "doc_id", held_out, "score", predicted, "threshold", "toxic"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the strict pattern matches."""
    docs = load(spark, data_dir, "documents")
    detections = PiiDetector.fit(weak_examples(docs)).find(docs)
    kinds = col("strict_spans.kind")
    counts = [
        (size(kinds) - size(array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in KINDS
    ]
    digest = sha2(_format_spans("strict_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, _format_spans("spans").alias("spans")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    docs = load(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, cycling_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source", "copies"
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and list the shard contents."""
    return write_and_list_shards(load(spark, data_dir, "documents"))


def write_and_list_shards(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write shards, by default under ``spark.checkpoint.dir``, and read each document's place and checksum back."""
    spark = docs.sparkSession
    output_dir = path or new_shared_path(spark, "token-shards")
    stored_docs = TokenShards.write(
        docs, output_dir, SharedTokenizer(spark), END_OF_DOCUMENT
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _format_spans(spans_col: str) -> Column:
    return array_join(
        transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
