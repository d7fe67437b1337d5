import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrace.llm import cycling_weights, mix_sources, plan_mix
from terrace.llm.mixing.knapsack import bounded_knapsack, fit_budget
from terrace.session import temporary_settings
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, get_physical_plan


def weights(spark, rows):
    return make_df(spark, "source STRING, weight DOUBLE", rows)


def make_documents_by_source(spark, word_counts):
    """Build documents with the given word counts for each source."""
    doc_specs = [
        (source, length)
        for source, lengths in word_counts.items()
        for length in lengths
    ]
    return documents(
        spark,
        [
            (doc_id, "w " * length, "en", source)
            for doc_id, (source, length) in enumerate(doc_specs)
        ],
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), min_size=1, max_size=4),
    st.integers(0, 300),
)
def test_knapsack_finds_sum_closest_to_budget(counts_by_length, budget):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    selected_counts = bounded_knapsack(lengths, counts, budget)
    feasible_sums = (
        np.array(list(itertools.product(*(range(count + 1) for count in counts))))
        @ lengths
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert (
        abs(selected_counts @ lengths - budget) == np.abs(feasible_sums - budget).min()
    )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(1, 5_001)
    counts = 10**9 // lengths
    budget = int(1.4 * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget, 3, np.random.default_rng(0))
    assert selected_counts @ lengths == budget
    assert selected_counts / counts == pytest.approx(1.4, abs=0.01)


def test_small_source_is_upsampled_unevenly_to_fit_budget():
    assert fit_budget(
        np.array([100, 10]), np.array([1, 1]), 130, 3, np.random.default_rng(0)
    ).tolist() == [1, 3]


def test_redistributes_excess_budget_from_capped_sources_and_meets_targets(spark):
    word_counts = {
        "tiny": [10],
        "small": [20] * 9,
        "large": range(1, 41),
        None: range(1, 45),
    }
    weights_df = weights(
        spark,
        [
            ("tiny", 4.0),
            ("small", 2.0),
            ("large", 1.0),
            (None, 1.0),
            (None, 1.0),
            ("absent", 9.0),
        ],
    )
    plan_by_source = plan_mix(
        make_documents_by_source(spark, word_counts), weights_df
    ).groupBy("row.source", "source_size", "target")
    expected = [
        ("tiny", 10, 30.0, 30, 3, 3),
        ("small", 180, 540.0, 540, 3, 3),
        ("large", 820, 1430 / 3, 477, 0, 1),
        (None, 990, 2860 / 3, 953, 0, 1),
    ]
    assert_rows_equal(
        plan_by_source.agg(F.sum("taken"), F.min("copies"), F.max("copies")), expected
    )


def test_sampling_equal_length_documents_depends_on_seed_not_partitioning(spark):
    docs = make_documents_by_source(spark, {"hot": [7] * 3_000})
    weights_df = weights(spark, [("hot", 1.0)])

    def sample_ids(df, seed):
        return sorted(
            mix_sources(df, weights_df, share=0.25, seed=seed)
            .select("doc_id")
            .collect()
        )

    baseline = sample_ids(docs, 1)
    assert len(baseline) == 750 and baseline == sample_ids(
        docs.repartition(7), 1
    ) != sample_ids(docs, 2)


def test_upsamples_edge_case_rows_with_all_columns_and_drops_unweighted_or_empty_rows(
    spark,
):
    eligible_rows = [(None, "a b"), (1, "a"), (1, "a"), (2, "w " * 300_000)]
    docs = with_conflicting_columns(
        documents(
            spark, [*eligible_rows, (3, None), (4, " "), (5, "a", "en", "unweighted")]
        )
    )
    weights_df = weights(spark, [("web", 1.0), ("unweighted", None)])
    mixed_df = mix_sources(docs, weights_df, share=5.0, max_epochs=2)
    assert (
        mixed_df.columns == docs.columns
        and get_physical_plan(mixed_df).count("- ArrowEvalPython") == 1
    )
    assert_rows_equal(mixed_df.select("doc_id", "text"), eligible_rows * 2)
    assert mix_sources(documents(spark, []), weights_df).isEmpty()


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources = [*sorted(["", "B", "a", "é", "～", "🙂", *map(str, range(30))]), None]
    docs = documents(spark, [(0, "", "en", source) for source in reversed(sources * 2)])
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert_rows_equal(
            cycling_weights(docs, (1, 2, 3)),
            list(zip(sources, itertools.cycle((1.0, 2.0, 3.0)))),
        )
