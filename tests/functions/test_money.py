import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from terrace.functions import money
from tests.brute_force import divide_to_cents
from tests.support import INF, NAN, assert_rows_equal, make_df

amounts = (
    st.decimals(-(10**9), 10**9, places=5)
    | st.decimals(-100, 100, places=12)
    | st.decimals(-(10**16), 10**16, places=2)
    | st.decimals("-0.01", "0.01", places=24)
).map(float)


def compute_quotients(spark, pairs):
    df = make_df(spark, "a DOUBLE, b DOUBLE", pairs).selectExpr(
        money.rounded_quotient("a", "b")
    )
    return [quotient for (quotient,) in df.collect()]


def totals(spark, groups):
    """Return each group's rounded total and mean by merging partial aggregates from three batches."""
    rows = [
        (key, index % 3, amount)
        for key, group in enumerate(groups)
        for index, amount in enumerate(group)
    ]
    merged_df = (
        make_df(spark, "key INT, batch INT, amount DOUBLE", rows)
        .groupBy("key", "batch")
        .agg(expr(money.build_sum_state("amount")).alias("part"))
        .groupBy("key")
        .agg(expr(money.merge_sum_states("part")).alias("whole"))
        .selectExpr("key", money.rounded_total("whole"), money.rounded_mean("whole"))
    )
    return [(total, mean) for _, total, mean in sorted(merged_df.collect())]


def test_half_cents_round_up_where_doubles_would_round_down(spark):
    pairs = [
        (2.01, 2.0),
        (69758.54, 4.0),
        (1.005, 1.0),
        (-2.01, 2.0),
        (0.01, 2.0),
        (1.0, 3.0),
    ]
    assert compute_quotients(spark, pairs) == [1.01, 17439.64, 1.01, -1.01, 0.01, 0.33]


def test_quotients_are_exact_for_small_fares_and_even_distances(spark):
    pairs = [
        (fare / 100, miles / 100)
        for fare in range(1, 1500)
        for miles in (8, 16, 40, 56, 120, 200, 280, 600)
    ]
    assert compute_quotients(spark, pairs) == [
        divide_to_cents([fare], miles) for fare, miles in pairs
    ]


def test_quotients_of_special_values_follow_float_semantics(spark):
    pairs = [
        (NAN, 1.0),
        (1.0, NAN),
        (INF, 2.0),
        (2.0, INF),
        (INF, INF),
        (1e300, 1e-300),
        (1.0, 0.0),
        (None, 1.0),
    ]
    assert_rows_equal(
        [compute_quotients(spark, pairs)], [(NAN, NAN, INF, 0.0, NAN, INF, None, None)]
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(amounts, min_size=1, max_size=8), min_size=5, max_size=20))
def test_merged_sum_states_match_exact_arithmetic(spark, groups):
    assert totals(spark, groups) == [
        (divide_to_cents(group), divide_to_cents(group, len(group))) for group in groups
    ]


def test_large_and_high_precision_amounts_stay_exact(spark):
    under_half_cent = 0.0049999999999996
    groups = [
        [1000000000000.01] * 1000,
        [under_half_cent],
        [under_half_cent, 4e-16],
        [0.005, -1e-20],
        [-0.005, 1e-20],
    ]
    assert totals(spark, groups) == [
        (divide_to_cents(group), divide_to_cents(group, len(group))) for group in groups
    ]
    pairs = [(1e14, 3.0), (20000000000000.01, 2.0), (1e16, 7.0)]
    assert compute_quotients(spark, pairs) == [
        divide_to_cents([amount], quantity) for amount, quantity in pairs
    ]


def test_sum_is_independent_of_row_order(spark):
    group = [999_999_999_999.99, -999_999_999_999.99, *[0.001] * 5, *[0.1] * 1000]
    shuffled = [random.Random(seed).sample(group, len(group)) for seed in range(4)]
    assert totals(spark, shuffled) == [(100.01, 0.1)] * 4


@pytest.mark.parametrize(
    ("group", "expected"),
    [
        ([1.0, 1.01], (2.01, 1.01)),
        ([1.0, None], (1.0, 1.0)),
        ([None], (None, None)),
        ([1.0, NAN], (NAN, NAN)),
        ([1.0, INF], (INF, INF)),
        ([INF, -INF], (NAN, NAN)),
        ([3e12, 0.5], (3_000_000_000_000.5, 1_500_000_000_000.25)),
        ([1e308, 1e308], (INF, INF)),
    ],
)
def test_totals_and_means_handle_edge_cases(spark, group, expected):
    assert_rows_equal(totals(spark, [group]), [expected])
