import time
from collections import Counter

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from terrace.llm import jaccard_join
from terrace.llm.common import stalls
from terrace.llm.common.cluster import prepare_workers
from terrace.llm.jaccard import shingles
from terrace.session import temporary_settings
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows_equal

TEXTS = [f"{generate_text(i % 3, 20)} {generate_text(-1 - i, 20)}" for i in range(12)]


@pytest.fixture
def docs(spark):
    prepare_workers(spark)
    return documents(spark, TEXTS).select("doc_id", "text")


def test_shingle_udfs_consume_all_input_before_yielding(docs, cut, monkeypatch):
    stats_df = cut(shingles.compute_shingle_stats(docs, 5))
    udfs = []
    map_in_arrow = type(docs).mapInArrow

    def spy_map_in_arrow(df, udf, schema):
        udfs.append(udf)
        return map_in_arrow(df, udf, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    shared_df = shingles.find_shared_shingles(docs, stats_df, 5)
    batches = docs.toArrow().to_batches(max_chunksize=2)
    for udf in udfs:
        input_batches = iter(batches)
        output_batches = udf(input_batches)
        first_batch = next(output_batches)
        assert next(input_batches, None) is None
        output_table = pa.Table.from_batches([first_batch, *output_batches])
        batches = output_table.sort_by(output_table.column_names[0]).to_batches(
            max_chunksize=2
        )
    assert_rows_equal(
        shared_df, [tuple(row.values()) for row in output_table.to_pylist()]
    )


@pytest.mark.parametrize("batch_rows", [1, 5, 10_000])
def test_bucket_counts_are_independent_of_batch_boundaries(
    spark, docs, cut, monkeypatch, batch_rows
):
    monkeypatch.setattr(shingles, "_BUCKET_SHINGLES", 10)
    shingle_sets = [
        hashes.tolist() for hashes in shingles.shingle_sets(pa.array(TEXTS), 5)
    ]
    counts = Counter(shingle for hashes in shingle_sets for shingle in hashes)
    expected = [
        (doc_id, counts[shingle], shingle)
        for doc_id, hashes in enumerate(shingle_sets)
        for shingle in hashes
        if counts[shingle] > 1
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert_rows_equal(
            shingles.find_shared_shingles(
                docs, cut(shingles.compute_shingle_stats(docs, 5)), 5
            ),
            expected,
        )


def test_stalled_worker_fails_task_instead_of_blocking_join(docs, monkeypatch):
    monkeypatch.setattr(stalls, "_MOST_SILENT_SECONDS", 3)
    monkeypatch.setattr(shingles, "find_sorted", lambda *_: time.sleep(60))
    with pytest.raises(Py4JJavaError, match="idle timeout|exited unexpectedly"):
        jaccard_join(docs)


def test_log_only_idle_timeout_does_not_kill_workers(spark):
    with temporary_settings(
        spark, {"spark.sql.execution.pyspark.udf.idleTimeoutSeconds": 1}
    ):
        with stalls.idle_worker_timeout(spark):
            assert (
                spark.conf.get("spark.sql.execution.pyspark.udf.killOnIdleTimeout")
                == "false"
            )
