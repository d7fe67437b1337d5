import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, rank

from terrace.operators.outliers import sigma_clipped_means
from terrace.operators.ranking import with_descending_rank
from terrace.operators.reports import district_rollup, top_zones_by_day
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    make_df,
    get_physical_plan,
    trip,
    trips,
)


def test_top_zones_breaks_revenue_ties_by_zip_and_applies_limit(spark):
    top_trip = trip(1, pickup_zip="c", fare_amount=11.0)
    other_trips = [
        trip(2, pickup_zip="a"),
        trip(3, pickup_zip="B"),
        trip(4, fare_amount=NAN),
        trip(5, pickup_datetime=None),
    ]
    day = date(2025, 1, 10)
    top_zones_df = top_zones_by_day(
        trips(spark, top_trip, top_trip, *other_trips), top=2
    )
    assert_rows_equal(top_zones_df, [(day, 1, "c", 1, 11.0), (day, 2, "B", 1, 10.0)])


def test_rollup_groups_unmatched_zips_and_missing_districts_under_null(spark):
    zones_df = make_df(
        spark,
        "zip STRING, district STRING",
        [("a", "North"), ("b", None), ("idle", "South")],
    )
    trips_df = trips(
        spark,
        trip(1, pickup_zip="a"),
        trip(2, pickup_zip="b"),
        trip(3, pickup_zip="?", fare_amount=40.0),
    )
    assert_rows_equal(
        district_rollup(trips_df, zones_df),
        [
            ("zone", "North", "a", 1, 10.0, 10.0),
            ("zone", None, "b", 1, 10.0, 10.0),
            ("zone", None, "?", 1, 40.0, 40.0),
            ("district", "North", None, 1, 10.0, 10.0),
            ("district", None, None, 2, 50.0, 25.0),
            ("city", None, None, 3, 60.0, 20.0),
        ],
    )


@pytest.mark.parametrize("ordinary", [0, 300])
def test_range_partitioned_rank_matches_global_rank(spark, ordinary):
    rng = random.Random(2)
    revenues = [float(rng.randrange(80)) for _ in range(ordinary)] + [
        NAN,
        NAN,
        None,
        None,
    ]
    df = make_df(
        spark,
        "revenue DOUBLE",
        [(revenue,) for revenue in revenues + [INF, -INF][:ordinary]],
    )
    ranked_df = with_descending_rank(df, "revenue", "place")
    assert_rows_equal(
        ranked_df, df.withColumn("place", rank().over(Window.orderBy(desc("revenue"))))
    )
    assert not ordinary or "SinglePartition" not in get_physical_plan(ranked_df)


def test_sigma_clipping_stops_at_convergence_or_max_passes(spark, cut):
    inliers = [4 + step / 100 for step in range(60)]
    groups = {
        "single": [7.0],
        "equal": [0.1] * 30,
        "calm": inliers,
        None: [*inliers, -20.0, 900.0],
        "endless": [*inliers, *(100.0**power for power in range(1, 7))],
    }
    df = make_df(
        spark,
        "zone STRING, rate DOUBLE",
        [(zone, rate) for zone, rates in groups.items() for rate in rates],
    )
    expected = [
        (zone, *brute_force.sigma_clip(rates, max_passes=4))
        for zone, rates in groups.items()
    ]
    assert [passes for *_, passes, _ in expected] == [0, 0, 0, 2, 4]
    assert_rows_equal(
        sigma_clipped_means(df, ["zone"], "rate", cut, max_passes=4), expected
    )
