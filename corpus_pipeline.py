"""Turn raw documents into token shards for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage but the last returns the retained rows with all input columns,
so extra columns pass through regardless of name. Empty input produces empty output at every stage.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from terrace.jobs.common import load
from terrace.llm import (
    ToxicityClassifier,
    cycling_weights,
    decontaminate,
    drop_near_duplicates,
    mix_sources,
)
from terrace.llm.common.cluster import materialize
from terrace.llm.jobs import SOURCE_WEIGHTS, write_and_list_shards
from terrace.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scoring at or above their language's toxicity threshold. Null text is scored as empty text."""
    return ToxicityClassifier.fit(docs, load(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with no id or no words are not clustered."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows with null or empty text are kept."""
    return decontaminate(docs, load(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match source weights cycling through 1, 2, 3. Drop rows with no words."""
    return mix_sources(docs, cycling_weights(docs, SOURCE_WEIGHTS))


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, and return each row's position and checksum read back from the shards."""
    return write_and_list_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each reads the previous stage's Parquet output from shared storage."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()
