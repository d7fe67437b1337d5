import gc
import weakref

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer, models

from terrace.llm import cycling_weights, mix_sources
from terrace.llm.common.cluster import repartition_if_small, materialize, stored_steps
from terrace.llm.tokens import tokenizer as tokenizing
from terrace.session import temporary_settings
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows_equal

NUM_PARTITIONS = 20


@pytest.fixture
def fixed_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": NUM_PARTITIONS,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with temporary_settings(spark, settings):
        yield


def test_small_result_is_computed_in_parallel_and_written_to_one_file(
    spark, fixed_partitions
):
    counts_df = spark.range(3_000).groupBy((col("id") % 1_000).alias("key")).count()
    counts_df = counts_df.withColumn("task", spark_partition_id())
    with stored_steps(spark, "test") as checkpoint:
        for materialized_df in (checkpoint(counts_df), materialize(counts_df, "test")):
            assert len(materialized_df.inputFiles()) == 1
            assert materialized_df.select("task").distinct().count() == NUM_PARTITIONS
            assert_rows_equal(
                materialized_df.drop("task"), [(key, 3) for key in range(1_000)]
            )


def test_large_or_unknown_size_inputs_are_not_repartitioned(spark, fixed_partitions):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id long"
    )
    for df in (spark.range(10**9), unknown_size_df.join(spark.range(5), "id")):
        assert repartition_if_small(df) is df


def test_small_mix_respects_weights_and_is_written_to_one_file(
    spark, fixed_partitions, tmp_path
):
    rows = [
        (doc_id, generate_text(doc_id, 10), "en", "abc"[doc_id % 3])
        for doc_id in range(60)
    ]
    docs = materialize(documents(spark, rows), "test")
    mix_sources(docs, cycling_weights(docs, (1, 2, 3))).write.parquet(
        str(tmp_path / "mix")
    )
    mixed_df = spark.read.parquet(str(tmp_path / "mix"))
    assert len(mixed_df.inputFiles()) == 1
    assert_rows_equal(
        mixed_df.groupBy("source").count(), [("a", 10), ("b", 20), ("c", 30)]
    )


def test_idle_worker_frees_encoder_without_further_calls_or_gc(monkeypatch):
    monkeypatch.setattr(tokenizing, "_IDLE_SECONDS", 1)
    tokenizer_json = Tokenizer(models.WordLevel({"word": 0}, unk_token="word")).to_str()
    cache = tokenizing._EncoderCache()
    encoder_ref = weakref.ref(
        cache._encoders.setdefault(tokenizer_json, tokenizing.Encoder(tokenizer_json))
    )
    gc.disable()
    try:
        cache.encode(tokenizer_json, pa.array(["word"]))
        cache._expiry.join()
        assert encoder_ref() is None
    finally:
        gc.enable()
