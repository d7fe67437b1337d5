"""Test the models on sparse, skewed and empty data. Model accuracy is covered by the job tests."""

from datetime import date

import numpy as np
import pytest

from terrace.models.demand import forecast_demand
from terrace.models.fares import estimate_fares, fit_fare_model
from terrace.models.flows import rank_zones_by_flow
from terrace.models.hotspots import cluster_pickups
from terrace.models.zones import fit_zone_model, predict_zones
from tests.support import assert_rows_equal, make_df, hour, trip, trips, values

COORDINATES_SCHEMA = "pickup_longitude DOUBLE, pickup_latitude DOUBLE"
FARE_SCHEMA = (
    "rate_code_id INT, trip_distance DOUBLE, minutes DOUBLE, fare_amount DOUBLE"
)


def make_zones_df(spark, zip_codes):
    return make_df(spark, "zip STRING", [(zip_code,) for zip_code in zip_codes])


def test_fare_model_is_robust_to_outliers_and_handles_unknown_tariffs(spark):
    features = [(1.0 + i % 7, 5.0 + i % 11) for i in range(200)]
    metered_fares = [
        (1, miles, minutes, 3 + 2 * miles + minutes / 2) for miles, minutes in features
    ]
    outliers = [(1, 2.0, 8.0, 60.0)] * 8 + [(1, 1e-9, 1e6, 1e300)]
    model = fit_fare_model(make_df(spark, FARE_SCHEMA, metered_fares + outliers))
    assert model.by_tariff[1] == pytest.approx([3, 2, 0.5], rel=0.01)
    unknown_tariff_df = make_df(
        spark, FARE_SCHEMA, [(None, 2.0, 10.0, None), (99, 2.0, 10.0, None)]
    )
    assert values(
        estimate_fares(unknown_tariff_df, model), "predicted_fare"
    ) == pytest.approx([12, 12], rel=0.01)


def test_fare_and_zone_predictions_are_null_without_training_data(spark):
    fare_model = fit_fare_model(make_df(spark, FARE_SCHEMA, []))
    assert values(
        estimate_fares(make_df(spark, FARE_SCHEMA, [(1, 1.0, 1.0, 1.0)]), fare_model),
        "predicted_fare",
    ) == [None]
    unmatched_df = make_df(
        spark, f"pickup_zip STRING, {COORDINATES_SCHEMA}", [("unlisted", 1.0, 1.0)]
    )
    assert values(
        predict_zones(
            unmatched_df, fit_zone_model(unmatched_df, make_zones_df(spark, "a"))
        ),
        "predicted_zip",
    ) == [None]


def test_predicts_only_zips_in_zones_table(spark):
    pickups_df = make_df(
        spark,
        f"pickup_zip STRING, {COORDINATES_SCHEMA}",
        [("a", 1.0, 1.0), ("b", 5.0, 5.0), ("N/A", 9.0, 9.0)],
    )
    model = fit_zone_model(pickups_df, make_zones_df(spark, "abc"))
    assert values(predict_zones(pickups_df, model), "predicted_zip") == ["a", "b", "b"]


def test_flow_shares_converge_to_exact_pagerank(spark, cut):
    routes = ["ab", "ab", "ac", "ba", "bb", "xa"]
    trips_df = trips(
        spark,
        *(
            trip(record_id, pickup_zip=src, dropoff_zip=dst)
            for record_id, (src, dst) in enumerate(routes)
        ),
    )
    ranked_zones = sorted(
        rank_zones_by_flow(trips_df, make_zones_df(spark, "abcd"), cut).collect()
    )
    transition_matrix = np.array(
        [[0, 2 / 3, 1 / 3, 0], [1 / 2, 1 / 2, 0, 0], [0, 0, 0, 0], [0, 0, 0, 0]]
    )
    exact_scores = np.linalg.solve(np.eye(4) - 0.85 * transition_matrix.T, np.ones(4))
    assert [zone[:3] for zone in ranked_zones] == [
        ("a", 3, 1),
        ("b", 2, 3),
        ("c", 0, 1),
        ("d", 0, 0),
    ]
    assert [zone.flow_share for zone in ranked_zones] == pytest.approx(
        exact_scores / exact_scores.sum(), abs=1e-9
    )


@pytest.mark.parametrize(
    "places", [[], [(1.0, 1.0)], [(1.0, 1.0), (1.0, 1.000001), (50.0, 50.0)]]
)
def test_small_input_yields_one_cluster_per_distinct_point(spark, cut, places):
    clusters_df = cluster_pickups(make_df(spark, COORDINATES_SCHEMA, places * 2), cut)
    assert_rows_equal(clusters_df.drop("cluster_id"), [(*point, 2) for point in places])


def test_steady_demand_forecast_ignores_spikes_and_rows_after_cutoff(spark, cut):
    def make_trip(record_id, day, received_day=None):
        return trip(
            record_id,
            pickup_zip="a",
            pickup_datetime=hour(24 * day),
            received_at=hour(24 * (received_day or day)),
        )

    baseline = [make_trip(record_id, -1 - record_id // 2) for record_id in range(112)]
    spike = [make_trip(200 + n, -3) for n in range(50)]
    late_arrivals = [make_trip(300 + n, -1, received_day=1) for n in range(4)]
    trips_df = trips(
        spark, *baseline, *spike, *late_arrivals, make_trip(400, 1), make_trip(400, 1)
    )
    forecast_df = forecast_demand(
        trips_df, make_zones_df(spark, "ab"), date(2025, 1, 10), 2, cut
    ).drop("forecast_date")
    assert_rows_equal(
        forecast_df, [("a", 0, 2.0), ("a", 1, 2.0), ("b", 0, 0.0), ("b", 0, 0.0)]
    )


def test_forecast_uses_old_history_but_ignores_implausible_timestamps(spark, cut):
    def forecast_by_zip(pickups):
        records = (
            trip(
                record_id,
                pickup_zip=zip_code,
                pickup_datetime=hour(24 * day),
                received_at=hour(24 * max(day, -200)),
            )
            for record_id, (zip_code, day) in enumerate(pickups)
        )
        forecast_df = forecast_demand(
            trips(spark, *records),
            make_zones_df(spark, "ab"),
            date(2025, 1, 10),
            1,
            cut,
        )
        return dict(forecast_df.select("zip", "predicted_trips").collect())

    baseline = [("a", day) for day in range(-140, 0)]
    assert forecast_by_zip([*baseline, ("b", -130)])["b"] > 0
    assert forecast_by_zip([*baseline, ("a", -5_000)]) == pytest.approx(
        {"a": 1.0, "b": 0.0}
    )
