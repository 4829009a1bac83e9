"""The command-line runner."""

import os

from aerograph.__main__ import jobs, main


def test_job_catalogue_lists_every_plan_job():
    names = jobs()
    assert {"graph_edges", "shortest_paths_from", "stream_flight_ingest", "airport_pagerank"} <= set(names)
    assert len(names) >= 70


def test_runs_a_job_to_parquet(spark, sf0001, tmp_folder):
    out = os.path.join(tmp_folder, "busiest")
    assert main(["busiest_routes", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10
