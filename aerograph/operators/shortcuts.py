"""Shortest paths for many pairs of airports, without a search over the whole network for each origin.

Most airports have routes to a few others only.  Round by round, airports with few
neighbours are taken out of the network, no two neighbours at once.  Where one is taken
out, each pair of its neighbours gets a shortcut that stands for the way through it.  The
densely linked hubs that stay form the core.

A best path then climbs from its origin over shortcuts, each to an airport that was taken
out later, crosses the core and descends in the same manner.  So an airport needs only its
few ways up and down, and all paths within the core.  A network without sparse parts
stays whole as the core; its paths are then those of a search from every airport.

Legs and paths are rows ``(src, dst, d, hops[, path])``; ``path`` lists the ids after ``src``.
Less ``d`` is better, then fewer ``hops``, then the smaller ``path``.  This order holds for
joined paths as well, so shortcuts lose no best path, and ties are settled as in a plain search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.operators.paths import DISTANCE_HOPS, PATH, relax
from aerograph.session import Scratch

NEIGHBOURS = 8           # most neighbours of an airport that is taken out, which bounds its shortcuts
CORE_LEGS = 2000         # a core of so few legs is searched as it is


def _best(legs: DataFrame) -> DataFrame:
    rank = legs.columns[2:]
    return (legs.groupBy("src", "dst").agg(F.min(F.struct(*rank)).alias("best"))
            .select("src", "dst", *[f"best.{c}" for c in rank]))


def _joined(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every path of ``first`` followed by every path of ``second`` that starts at its end."""
    rank = first.columns[2:]
    second = second.select(F.col("src").alias("mid"), "dst", *[F.col(c).alias(f"{c}_2") for c in rank])
    both = first.withColumnRenamed("dst", "mid").join(second, "mid")
    return both.select("src", "dst", *[(F.concat(c, f"{c}_2") if c == "path" else F.col(c) + F.col(f"{c}_2")).alias(c)
                                       for c in rank])


def _marked(legs: DataFrame) -> DataFrame:
    """``legs`` with ``out``: which end, ``src`` or ``dst``, is taken out now; NULL if none is."""
    ends = legs.select("src", "dst").unionByName(legs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    keys = ends.groupBy("src").agg(F.count("*").alias("n")).select("src", F.struct("n", F.xxhash64("src"), "src").alias("key"))
    least = (ends.join(keys.select(F.col("src").alias("dst"), F.col("key").alias("other")), "dst")
             .groupBy("src").agg(F.min("other").alias("other")))
    chosen = keys.join(least, "src").where((F.col("key") < F.col("other")) & (F.col("key.n") <= NEIGHBOURS)).select("src")
    return (legs.join(chosen.select("src", F.lit("src").alias("low")), "src", "left")
            .join(chosen.select(F.col("src").alias("dst"), F.lit("dst").alias("high")), "dst", "left")
            .select(*legs.columns, F.coalesce("low", "high").alias("out")))


def best_paths(edges: DataFrame, pairs: DataFrame, mode: str = PATH, weight: Column | None = None) -> DataFrame:
    """``(src, dst, d, hops[, path])`` for the rows of ``pairs (src, dst)`` that a path connects.

    ``edges``: ``(src, dst, dist)``; ``weight`` defaults to ``dist``, and neither may be negative.
    ``mode`` is ``PATH``, or ``DISTANCE_HOPS`` to leave out ``path``, which here starts with ``src``.
    """
    if mode not in (PATH, DISTANCE_HOPS):
        raise ValueError(f"unknown mode: {mode}")
    spark = edges.sparkSession
    scratch = Scratch(spark, "shortcuts")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := scratch.path(name))
        return spark.read.schema(df.schema).parquet(path)

    w = (F.col("dist") if weight is None else weight).cast("double")
    bad = F.coalesce((w < 0) | F.isnan(w) | (F.col("dist") < 0), F.lit(True))
    tail = [F.array("dst").alias("path")] if mode == PATH else []
    given = keep(edges.select("src", "dst", w.alias("d"), F.lit(1).alias("hops"), *tail, bad.alias("bad")), "edges")
    if not given.where("bad").isEmpty():
        raise ValueError("edge weights must be non-negative numbers")
    given = given.drop("bad")
    rank = given.columns[2:]
    none = [F.lit(0.0).alias("d"), F.lit(0).alias("hops"), *([F.array().cast("array<bigint>").alias("path")] if tail else [])]
    vertices = given.select(F.explode(F.array("src", "dst")).alias("src")).where("src is not null").distinct()
    stay = keep(vertices.select("src", F.col("src").alias("dst"), *none), "vertices")

    legs, rounds = keep(_best(given.where("src != dst")), "legs-0"), []
    while legs.count() > CORE_LEGS:
        marked = keep(_marked(legs), f"marked-{len(rounds)}")
        # Rounds that take out little cost more than they save.
        if marked.where("out is null").count() > 0.9 * legs.count():
            break
        up, down = (marked.where(F.col("out") == end).drop("out") for end in ("src", "dst"))
        rounds.append((up, down))
        rest = marked.where("out is null").drop("out").unionByName(_joined(down, up).where("src != dst"))
        legs = keep(_best(rest), f"legs-{len(rounds)}")

    hubs = legs.select(F.explode(F.array("src", "dst")).alias("root")).distinct()
    core = relax(legs, hubs, mode=mode, weight=F.col("d"), label="core").state.withColumnsRenamed({"root": "src", "id": "dst"})
    if tail:
        core = core.withColumn("path", F.expr("slice(path, 2, size(path))"))
    across = core.select("src", "dst", *rank).unionByName(stay.join(hubs, stay["src"] == hubs["root"], "left_anti"))

    # Airports taken out last come first: the ways of their lower neighbours lead through them.
    climbs = descents = stay
    for k, (up, down) in reversed([*enumerate(rounds)]):
        climbs = climbs.unionByName(keep(_best(_joined(up, climbs)), f"climbs-{k}"))
        descents = descents.unionByName(keep(_best(_joined(descents, down)), f"descents-{k}"))

    pairs = keep(pairs.select("src", "dst").distinct(), "pairs")
    reached = keep(_best(_joined(climbs.join(pairs.select("src").distinct(), "src", "left_semi"), across)), "reached")
    ends = descents.select(F.col("src").alias("mid"), "dst", *[F.col(c).alias(f"{c}_2") for c in rank])
    found = pairs.join(ends, "dst").join(reached.withColumnRenamed("dst", "mid"), ["src", "mid"])
    found = found.select("src", "dst", (F.col("d") + F.col("d_2")).alias("d"), (F.col("hops") + F.col("hops_2")).alias("hops"),
                         *([F.concat("path", "path_2").alias("path")] if tail else []))
    found = _best(found)
    return found.withColumn("path", F.concat(F.array("src"), "path")) if tail else found
