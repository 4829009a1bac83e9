"""The shortest set of links that keeps a network together.

Every group of vertices, at first each vertex by itself, takes its shortest link to another
group.  All groups do so in the same round and merge over the links taken, so their number
at least halves, and links within a group drop out.  Links are ordered by length and then by
their ends; no two are equal, so the links taken never close a circle.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.components import connected_components
from aerograph.session import Scratch

log = logging.getLogger(__name__)


def spanning_links(links: DataFrame) -> DataFrame:
    """``a, b, dist`` (a < b) of the backbone of ``links (a, b, dist)``.

    Direction and self-loops do not matter.  Of parallel links the shortest counts; a NULL
    length is read as 0, and a negative one as it is.
    """
    spark = links.sparkSession
    scratch = Scratch(spark, "backbone")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := scratch.path(name))
        return spark.read.schema(df.schema).parquet(path)

    low, high = F.least("a", "b"), F.greatest("a", "b")
    link = F.struct(F.coalesce("dist", F.lit(0)).alias("dist"), low.alias("a"), high.alias("b"))
    # Groups g and h, and the shortest link between them.
    open_ = keep(links.where("a != b").groupBy(low.alias("g"), high.alias("h")).agg(F.min(link).alias("link")), "links-0")
    taken, rounds = [], 0
    while not open_.isEmpty():
        ends = F.explode(F.array(F.struct(F.col("g"), F.col("h")), F.struct(F.col("h").alias("g"), F.col("g").alias("h"))))
        best = open_.select("link", ends.alias("e")).groupBy("e.g").agg(F.min(F.struct("link", "e.h")).alias("best"))
        chosen = keep(best.select("g", "best.h", "best.link"), f"chosen-{rounds}")
        taken.append(chosen)
        merged = keep(connected_components(chosen.select(F.col("g").alias("a"), F.col("h").alias("b")))
                      .select("id", "component"), f"groups-{rounds}")
        g = merged.select(F.col("id").alias("g"), F.col("component").alias("cg"))
        h = merged.select(F.col("id").alias("h"), F.col("component").alias("ch"))
        rounds += 1
        open_ = keep(open_.join(g, "g").join(h, "h").where("cg != ch")
                     .groupBy(F.least("cg", "ch").alias("g"), F.greatest("cg", "ch").alias("h"))
                     .agg(F.min("link").alias("link")), f"links-{rounds}")
    log.info("backbone found in %d rounds", rounds)
    found = open_
    for chosen in taken:
        found = found.unionByName(chosen)
    # Two groups can take the same link.
    return found.select("link.a", "link.b", "link.dist").distinct()
