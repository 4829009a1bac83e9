"""Every job that has reference SQL returns the same rows as DuckDB on the tables."""

import pytest

from aerograph.plans import graph_jobs as gj
from aerograph.plans import history_jobs as hj
from tests.helpers import assert_same, duck_rows, spark_rows

CASES = [
    (gj.airports_distinct, gj.AIRPORTS_DISTINCT_SQL),
    (gj.routes_distinct, gj.ROUTES_DISTINCT_SQL),
    (gj.graph_edges, gj.GRAPH_EDGES_SQL),
    (gj.graph_vertices, gj.GRAPH_VERTICES_SQL),
    (gj.airport_code_lookup, gj.AIRPORT_CODE_LOOKUP_SQL),
    (gj.route_triplets, gj.ROUTE_TRIPLETS_SQL),
    (gj.long_routes, gj.LONG_ROUTES_SQL),
    (gj.route_fares, gj.ROUTE_FARES_SQL),
    (gj.source_seed_costs, gj.SOURCE_SEED_COSTS_SQL),
    (gj.in_degrees, gj.IN_DEGREES_SQL),
    (gj.out_degrees, gj.OUT_DEGREES_SQL),
    (gj.total_degrees, gj.TOTAL_DEGREES_SQL),
    (gj.in_degree_ranking, gj.IN_DEGREE_RANKING_SQL),
    (gj.longest_routes, gj.LONGEST_ROUTES_SQL),
    (gj.busiest_routes, gj.BUSIEST_ROUTES_SQL),
    (gj.airport_degree_histogram, gj.AIRPORT_DEGREE_HISTOGRAM_SQL),
    (gj.carrier_network_stats, gj.CARRIER_NETWORK_STATS_SQL),
    (gj.unreturned_routes, gj.UNRETURNED_ROUTES_SQL),
    (gj.parallel_route_distances, gj.PARALLEL_ROUTE_DISTANCES_SQL),
    (gj.destination_only_airports, gj.DESTINATION_ONLY_AIRPORTS_SQL),
    (gj.airport_profiles, gj.AIRPORT_PROFILES_SQL),
    (gj.airport_delay_stats, gj.AIRPORT_DELAY_STATS_SQL),
    (gj.route_delay_stats, gj.ROUTE_DELAY_STATS_SQL),
    (gj.airport_count, gj.AIRPORT_COUNT_SQL),
    (gj.route_count, gj.ROUTE_COUNT_SQL),
    (gj.max_in_degree, gj.MAX_IN_DEGREE_SQL),
    (gj.max_out_degree, gj.MAX_OUT_DEGREE_SQL),
    (gj.max_total_degree, gj.MAX_TOTAL_DEGREE_SQL),
    (gj.top_incoming_airports, gj.TOP_INCOMING_AIRPORTS_SQL),
    (gj.top_outgoing_airports, gj.TOP_OUTGOING_AIRPORTS_SQL),
    (hj.flights_fill_defaults, hj.FLIGHTS_FILL_DEFAULTS_SQL),
    (hj.table_preview, hj.TABLE_PREVIEW_SQL),
    (hj.daily_network_activity, hj.DAILY_NETWORK_ACTIVITY_SQL),
    (hj.new_routes_by_month, hj.NEW_ROUTES_BY_MONTH_SQL),
    (hj.route_changes_by_month, hj.ROUTE_CHANGES_BY_MONTH_SQL),
    (hj.late_loaded_flights, hj.LATE_LOADED_FLIGHTS_SQL),
    (hj.flight_duplicate_report, hj.FLIGHT_DUPLICATE_REPORT_SQL),
    (hj.airport_code_conflicts, hj.AIRPORT_CODE_CONFLICTS_SQL),
    (hj.route_distance_check, hj.ROUTE_DISTANCE_CHECK_SQL),
    (hj.airport_hourly_departures, hj.AIRPORT_HOURLY_DEPARTURES_SQL),
    (hj.late_aircraft_knock_on, hj.LATE_AIRCRAFT_KNOCK_ON_SQL),
    (hj.route_late_share_by_month, hj.ROUTE_LATE_SHARE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(spark_rows(job(spark, folder)), duck_rows(folder, sql))
