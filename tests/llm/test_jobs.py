"""Tests for the built-in corpus jobs and the pipeline, using the sample tables."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from terrace.llm import jobs
from terrace.llm.jobs_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_dicts, make_df, values


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


def column(folder, table, key_col, value_col):
    return {
        row[key_col]: row[value_col]
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    }


def test_near_duplicate_components_match_reference_sql(spark, folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = conn.sql(NEAR_DUPLICATE_COMPONENTS_SQL).to_arrow_table()
    assert_rows_equal(jobs.near_duplicate_components(spark, folder), expected)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder):
    items = [
        text.upper() for text in column(folder, "benchmark", "item_id", "text").values()
    ]
    texts = column(folder, "documents", "doc_id", "text")
    expected_ids = sorted(
        doc_id
        for doc_id, text in texts.items()
        if any(item in text.upper() for item in items)
    )
    assert (
        expected_ids
        and values(
            jobs.benchmark_contamination(spark, folder).where("contaminated"), "doc_id"
        )
        == expected_ids
    )


def test_toxicity_classifier_has_high_f1_on_held_out_documents(spark, samples):
    folder = str(samples / "sf0.1")
    labels = column(folder, "labels", "doc_id", "toxic")
    held_out = collect_dicts(jobs.toxicity_scores(spark, folder).where("held_out"))
    confusion = Counter(
        (labels[row["doc_id"]], row["predicted"])
        for row in held_out
        if row["doc_id"] in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )


def test_source_mix_meets_each_target_to_the_nearest_word(spark, folder):
    totals = (
        jobs.source_mix(spark, folder)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert len(totals) == 20 and all(
        abs(word_count - target) <= 0.5 for _, target, word_count in totals
    )


def test_pipeline_applies_every_stage(spark, tmp_path, encode):
    # "grobnak" is an insult made up for this test.
    clean = {doc_id: generate_text(doc_id, 60) for doc_id in range(200)}
    benchmark_item = generate_text("item", 30)
    toxic = {
        doc_id: f"{generate_text(doc_id, 30)} grobnak {generate_text(-doc_id, 30)}"
        for doc_id in range(200, 260)
    }
    other_rejects = {
        300: clean[7],
        301: clean[8] + " more",
        302: f"{generate_text(302, 50)} {benchmark_item}",
        303: None,
        304: "",
    }
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2])
        for doc_id, text in (clean | toxic | other_rejects).items()
    ]
    tables = {
        "documents": with_conflicting_columns(documents(spark, rows + rows[:3])),
        "labels": make_df(
            spark,
            "doc_id BIGINT, toxic INT",
            [(doc_id, int(doc_id in toxic)) for doc_id in range(250)],
        ),
        "benchmark": make_df(
            spark, "item_id BIGINT, text STRING", [(0, benchmark_item)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    output_rows = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    assert Counter(row["doc_id"] % 2 for row in output_rows) == {0: 67, 1: 133}
    for row in output_rows:
        token_ids = [*encode(clean[row["doc_id"]]), jobs.END_OF_DOCUMENT]
        assert row["ids_crc32"] == zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_every_stage_handles_empty_input(spark, folder):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.isEmpty()
