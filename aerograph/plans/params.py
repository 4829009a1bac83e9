"""Data-derived defaults for job parameters.

Each helper runs one small aggregate and returns a single value to the
Spark driver; no table rows are collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.degrees import total_degrees


def busiest_origin(flights: DataFrame) -> int | None:
    """The origin id with most flights, in flight rows or their ``route_summary``; ties to the smallest id."""
    n = F.sum("flights") if "flights" in flights.columns else F.count(F.lit(1))
    row = (flights.groupBy("org_id").agg(n.alias("n"))
           .orderBy(F.desc("n"), F.asc("org_id")).select("org_id").first())
    return None if row is None else row[0]


def largest_vertex(edges: DataFrame) -> int | None:
    """The largest id among all edge endpoints."""
    row = edges.agg(F.greatest(F.max("src"), F.max("dst")).alias("m")).first()
    return None if row is None else row[0]


def top_hubs(edges: DataFrame, n: int) -> list[int]:
    """The n vertices with the highest total degree, ties to the smaller id."""
    # n rows reach the Spark driver; n is the requested number of hubs.
    rows = total_degrees(edges).orderBy(F.desc("degree"), F.asc("id")).limit(n).collect()
    return [r["id"] for r in rows]


def landmark_set(landmarks: DataFrame, set_name: str | None) -> DataFrame:
    """Distinct landmark ids of one named set, or of all sets when ``set_name`` is None."""
    rows = landmarks if set_name is None else landmarks.where(F.col("set_name") == F.lit(set_name))
    return rows.select("airport_id").distinct()
