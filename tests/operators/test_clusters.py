import random
from itertools import pairwise

from terrace.operators.clusters import ride_clusters
from terrace.operators.components import connected_components
from tests import brute_force
from tests.support import assert_rows_equal, collect_dicts, make_df, hour, trip, trips


def test_connected_components_converge_quickly_on_chain_star_and_random_graphs(
    spark, cut
):
    rng = random.Random(1)
    chain_edges = list(pairwise(rng.sample(range(1000), 1000)))
    star_edges = [(1000, leaf) for leaf in range(1001, 7000)]
    random_edges = [tuple(rng.sample(range(7000, 7400), 2)) for _ in range(200)]
    edges = chain_edges + star_edges + random_edges
    checkpoint_calls = []

    def checkpoint_spy(df):
        checkpoint_calls.append(df)
        return cut(df)

    components_df = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", [*edges, (9000, 9000), (9001, None)]),
        checkpoint_spy,
    )
    actual = brute_force.group_by_keys(
        collect_dicts(components_df), "component"
    ).values()
    expected = {
        id(members): sorted(members)
        for members in brute_force.components(edges).values()
    }
    assert sorted(
        sorted(row["node"] for row in members) for members in actual
    ) == sorted(expected.values())
    assert len(checkpoint_calls) < 30


def test_records_linked_transitively_by_id_or_timestamps_form_one_cluster(spark, cut):
    linked_trips = [
        trip(
            10 - step,
            trip_id=f"id{step // 2}",
            pickup_datetime=hour(-((step + 1) // 2)),
        )
        for step in range(9)
    ]
    unrelated_trips = [
        trip(20, trip_id="", vendor_id=None),
        trip(21, trip_id="", vendor_id=None),
        trip(22, trip_id=None, dropoff_zip=None),
        trip(23, trip_id=None, dropoff_zip=None),
        trip(24, trip_id="ID0", vendor_id=2),
    ]
    clusters_df = ride_clusters(
        trips(spark, *linked_trips, linked_trips[0], *unrelated_trips), cut
    )
    singletons = [(record_id, record_id, 1, True) for record_id in range(20, 25)]
    assert_rows_equal(
        clusters_df,
        [(record_id, 2, 9, record_id == 10) for record_id in range(2, 11)] + singletons,
    )
