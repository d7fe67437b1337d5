import random
from itertools import groupby

import pytest
from pyspark.sql.functions import expr, isnull

from terrace.operators import joins
from terrace.plans.history import update_history
from tests.costs import costs_of, wide_rows
from tests.support import NAN, assert_rows_equal, make_df, hour

SCHEMA = "id STRING, fare DOUBLE, at TIMESTAMP"


def update(history, delivery_id, rows):
    update_history(
        history,
        make_df(history.spark, SCHEMA, rows),
        {"delivery": delivery_id},
        ["id"],
        ["at"],
    )


def test_versions_are_independent_of_hour_and_delivery_boundaries(table):
    rng = random.Random(0)
    states = [
        (key, rng.choice([1.0, 1.0, 1.0, 2.0, None]), hour(step / 3))
        for step in range(90)
        for key in "ab"
    ]
    for delivery_id, (start, end) in enumerate([(0, 50), (50, 51), (51, 180)]):
        update(table, delivery_id, states[start:end] * 2)

    expected = []
    for key in "ab":
        changes = [
            next(group)
            for _, group in groupby(
                (s for s in states if s[0] == key), lambda state: state[1]
            )
        ]
        end_times = [*(ts for _, _, ts in changes[1:]), None]
        expected += [
            (*state, version, end)
            for version, (state, end) in enumerate(zip(changes, end_times), start=1)
        ]
    assert_rows_equal(table.read(), expected)


def test_skips_unchanged_special_values_and_replayed_delivery_and_rejects_late_delivery(
    table,
):
    fares = [NAN, NAN, 0.0, -0.0, None, None]
    rows = [("a", fare, hour(step / 2 + 0.5)) for step, fare in enumerate(fares)]
    for _ in range(2):
        update(table, 1, [*rows, (None, 1.0, hour(0)), ("a", 1.0, None)])
    with pytest.raises(ValueError, match="before the current versions"):
        update(table, 2, [("a", 5.0, hour(1))])
    assert_rows_equal(
        table.read().select("fare", "version_number"), [(NAN, 1), (0.0, 2), (None, 3)]
    )


def test_shuffles_delivery_twice_without_shuffling_stored_history(
    spark, table, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    update_history(table, wide_rows(spark, 0, 4_000), {"delivery": 1}, ["id"], ["at"])
    updates_df = wide_rows(spark, 3_950, 7_950, load=1).withColumn(
        "at", expr("at + INTERVAL 240 HOURS")
    )
    with costs_of(spark) as costs:
        update_history(table, updates_df, {"delivery": 2}, ["id"], ["at"])
    counts_df = table.read().groupBy("version_number", isnull("valid_to")).count()
    assert_rows_equal(counts_df, [(1, True, 7_900), (1, False, 50), (2, True, 50)])
    assert costs.shuffled_bytes < 3 * 4_000 * 1_024


def test_versions_are_correct_for_skewed_and_regular_keys(table):
    rng = random.Random(0)
    states = [
        ("hot", rng.choice([1.0, 1.0, 1.0, 2.0, None]), hour(step / 400))
        for step in range(16_000)
    ]
    for delivery_id, (start, end) in enumerate([(0, 8_100), (8_100, 16_000)]):
        update(
            table,
            delivery_id,
            [
                *states[start:end],
                states[start],
                ("rare", float(delivery_id), hour(delivery_id)),
            ],
        )

    changes = [next(group) for _, group in groupby(states, lambda state: state[1])]
    end_times = [*(ts for _, _, ts in changes[1:]), None]
    expected = [
        (*state, version, end)
        for version, (state, end) in enumerate(zip(changes, end_times), start=1)
    ]
    assert_rows_equal(
        table.read(),
        [
            *expected,
            ("rare", 0.0, hour(0), 1, hour(1)),
            ("rare", 1.0, hour(1), 2, None),
        ],
    )
