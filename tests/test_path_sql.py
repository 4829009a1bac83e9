"""Shortest-path jobs against recursive DuckDB references."""

import pytest

from aerograph.plans import path_jobs as pj
from aerograph.plans import trip_jobs as tj
from tests.helpers import assert_same, duck_rows, spark_rows

CASES = [
    (pj.shortest_paths_from, pj.SHORTEST_PATHS_FROM_SQL),
    (pj.shortest_paths_to, pj.SHORTEST_PATHS_TO_SQL),
    (pj.path_itinerary, pj.PATH_ITINERARY_SQL),
    (pj.landmark_distances, pj.LANDMARK_DISTANCES_SQL),
    (pj.landmark_distance_maps, pj.LANDMARK_DISTANCE_MAPS_SQL),
    (pj.landmark_hop_counts, pj.LANDMARK_HOP_COUNTS_SQL),
    (pj.cheapest_fares_from, pj.CHEAPEST_FARES_FROM_SQL),
    (pj.reachable_within_legs, pj.REACHABLE_WITHIN_LEGS_SQL),
    (pj.round_trip_reachability, pj.ROUND_TRIP_REACHABILITY_SQL),
    (pj.hub_distance_matrix, pj.HUB_DISTANCE_MATRIX_SQL),
    (pj.shortest_path_between, pj.SHORTEST_PATH_BETWEEN_SQL),
    (pj.landmark_distance_between, pj.LANDMARK_DISTANCE_BETWEEN_SQL),
    (tj.trip_request_itineraries, tj.TRIP_REQUEST_ITINERARIES_SQL),
    (tj.trip_request_fares, tj.TRIP_REQUEST_FARES_SQL),
    (tj.trip_request_landmark_estimates, tj.TRIP_REQUEST_LANDMARK_ESTIMATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_recursive_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(spark_rows(job(spark, folder)), duck_rows(folder, sql))
