"""How closely the vertices of a network are linked: core levels and clustering.

Both look at neighbours only: direction, repeated links and self-loops do not matter.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.iterate import RoundStore
from aerograph.session import Scratch

log = logging.getLogger(__name__)


def _both_ways(pairs: DataFrame) -> DataFrame:
    """``(id, other)``: every neighbour of every vertex once."""
    ends = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                   F.struct(F.col("b").alias("id"), F.col("a").alias("other")))
    return pairs.where("a != b").select(F.explode(ends).alias("e")).select("e.*").distinct()


def _degrees(pairs: DataFrame, near: DataFrame) -> DataFrame:
    """``(id, neighbours)`` of all vertices, also of those without a neighbour."""
    vertices = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return (vertices.join(near.groupBy("id").agg(F.count("*").alias("neighbours")), "id", "left")
            .select("id", F.coalesce("neighbours", F.lit(0)).alias("neighbours")))


def core_levels(pairs: DataFrame) -> DataFrame:
    """``id, neighbours, level`` of each vertex in ``pairs (a, b)``.

    ``level`` is the largest k for which a set of vertices holds this one and gives each member
    k neighbours inside it.  It starts at the number of neighbours.  In each round a vertex keeps
    the largest k for which k of its neighbours still have level k or more, until no level falls.
    Neighbours are counted by level before they are ranked, so a hub has a row per level, not per
    neighbour.
    """
    store = RoundStore(pairs.sparkSession, "core-levels")
    near = store.keep(_both_ways(pairs), "neighbours")
    degrees = store.keep(_degrees(pairs, near), "degrees")
    state = store.write(degrees.select("id", F.col("neighbours").cast("int").alias("level"),
                                       (F.col("neighbours") > 0).alias("is_new")))
    while store.changed():
        levels = state.select("id", "level")
        seen = (near.join(levels.select(F.col("id").alias("other"), F.col("level").alias("k")), "other")
                .groupBy("id", "k").agg(F.count("*").alias("n")))
        at_least = F.expr("sum(n) over (partition by id order by k desc)")
        held = (seen.select("id", F.least(F.col("k"), at_least).cast("int").alias("held"))
                .groupBy("id").agg(F.max("held").alias("held")))
        state = store.write(levels.join(held, "id", "left").select(
            "id", F.least("level", "held").alias("level"), F.coalesce(F.col("held") < F.col("level"), F.lit(False)).alias("is_new")))
    log.info("core levels settled after %d rounds", store.round)
    return degrees.join(state.select("id", "level"), "id")


def clustering(pairs: DataFrame) -> DataFrame:
    """``id, neighbours, triangles, clustering`` of each vertex in ``pairs (a, b)``.

    Links point from the end with fewer neighbours to the one with more.  Each triangle is found
    once, at its first vertex.  With m links no vertex has more than sqrt(2 m) links that leave it,
    so hubs do not multiply rows.  ``clustering`` is NULL with fewer than two neighbours.
    """
    spark = pairs.sparkSession
    scratch = Scratch(spark, "clustering")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := scratch.path(name))
        return spark.read.schema(df.schema).parquet(path)

    near = keep(_both_ways(pairs), "neighbours")
    degrees = keep(_degrees(pairs, near), "degrees")
    rank = F.struct("neighbours", "id")
    links = keep(near.join(degrees.select("id", rank.alias("x")), "id")
                 .join(degrees.select(F.col("id").alias("other"), rank.alias("y")), "other")
                 .where("x < y").select("x", "y"), "links")
    corners = links.join(links.withColumnRenamed("y", "z"), "x").where("y < z")
    found = corners.join(links.select(F.col("x").alias("y"), F.col("y").alias("z")), ["y", "z"])
    triangles = (found.select(F.explode(F.array("x.id", "y.id", "z.id")).alias("id"))
                 .groupBy("id").agg(F.count("*").alias("triangles")))
    n = F.col("neighbours")
    return (degrees.join(triangles, "id", "left").withColumn("triangles", F.coalesce("triangles", F.lit(0)))
            .withColumn("clustering", F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2))))
