"""Tests for weight calibration and travel time models."""

import random
from statistics import median

import numpy as np
import pytest
from routegraph.learning.calibration import calibrate_weights
from routegraph.learning.travel_times import fit_travel_times
from routegraph.queries.tables import network, table
from tests import brute_force, odd_tables
from tests.odd_tables import TRIP_SCHEMA
from tests.sample_graphs import EDGE_CASE_GRAPH
from tests.support import create_edges_df, create_df, to_sorted_tuples


def test_calibration_matches_least_squares_fit(spark, odd_edges):
    trips = odd_tables.generate_trips(random.Random(3))
    weights = brute_force.min_edge_weights(EDGE_CASE_GRAPH)
    samples = {
        trip_id: (1, brute_force.walk_cost(weights, stops), len(stops) - 1, duration)
        for trip_id, _, stops, duration in trips
        if duration
        and stops
        and len(stops) > 1
        and brute_force.walk_cost(weights, stops) is not None
    }
    features, durations = np.hsplit(np.array(list(samples.values()), dtype=float), [3])
    coefficients, (rss,), *_ = np.linalg.lstsq(features, durations[:, 0], rcond=1e-15)
    fit = calibrate_weights(create_df(spark, trips, TRIP_SCHEMA), odd_edges).first()
    assert tuple(fit) == pytest.approx(
        (len(samples), *coefficients, np.sqrt(rss / len(samples))), rel=1e-5
    )


def test_calibration_is_null_when_cost_and_leg_count_are_collinear(spark):
    trips = [(n, None, ["a"] * (n + 1), 10 * n * n) for n in range(1, 5)]
    fit_df = calibrate_weights(
        create_df(spark, trips, TRIP_SCHEMA), create_edges_df(spark, "a,a,2147483647")
    )
    assert to_sorted_tuples(fit_df) == [(4, None, None, None, None)]


def _collect_valid_trips(trips_df, weights):
    return {
        trip.trip_id: trip
        for trip in trips_df.filter("duration_s > 0 AND size(stops) > 1").collect()
        if brute_force.walk_cost(weights, trip.stops) is not None
    }


def test_travel_times_fit_single_trip_and_are_null_without_training_data(spark):
    edges_df = create_edges_df(spark, "a,b,0 b,c,9")
    trips_df = create_df(spark, [(1, None, ["a", "b"], 60)], TRIP_SCHEMA)
    assert fit_travel_times(trips_df, edges_df).predict(
        trips_df
    ).first().predicted_s == pytest.approx(60, rel=0.01)
    untrained_model = fit_travel_times(trips_df.filter("duration_s < 0"), edges_df)
    assert to_sorted_tuples(untrained_model.links) == [
        ("a", "b", 0, None),
        ("b", "c", 9, None),
    ]
    assert to_sorted_tuples(untrained_model.predict(trips_df)) == [(1, None, None)]


def _random_pairs(distances):
    rng, nodes = random.Random(0), sorted(distances)
    return [tuple(rng.sample(nodes, 2)) for _ in range(2000)]
