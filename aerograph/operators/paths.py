"""Shortest paths as an iterative DataFrame job.

The search is a frontier Bellman-Ford relaxation over many roots at once:

1. The edge table is reduced to its lightest edge per ordered pair and
   written once to the run's scratch folder.
2. State holds one row per ``(root, id)`` reached so far.  Seeds start at
   distance 0.
3. Each round joins only the rows that improved in the previous round (the
   frontier) to the edges, unions the candidates with the state and keeps the
   best row per key.  Exact ties keep the old row, so a round that finds
   nothing better ends the loop.
4. Every round is written as Parquet below ``spark.checkpoint.dir`` and read
   back, which cuts the lineage, survives executor loss and gives the planner
   true sizes; the previous round's files are then released.

Three kinds of state are kept:

* ``distance``: the least total weight.  Hash aggregate on a number.
* ``distance_hops``: least weight, then fewest legs, as ``min(struct(...))``.
* ``path``: least weight, fewest legs, then the lexicographically smallest id
  list, as ``min(struct(...))``.  Paths of optimal routes are prefixes (or,
  searching towards a root, suffixes) of each other, so extending the best
  row of the predecessor is exact.

The number of rounds is the most legs on any best path plus one, not the
number of vertices.  Weights must be non-negative; the job checks this before
it starts.  They may be fractions; sums of whole numbers are exact up to 2**53.
The edge table, which meets the frontier every round, is read from Parquet, so
Spark broadcasts it while it is under its broadcast threshold and otherwise
shuffles, with adaptive skew handling for hub airports.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.functions.expressions import fare_from_units, fare_units
from aerograph.operators.graph import attach_codes
from aerograph.operators.iterate import path_exists
from aerograph.session import Scratch

log = logging.getLogger(__name__)

DISTANCE = "distance"
DISTANCE_HOPS = "distance_hops"
PATH = "path"


class IterationLimitReached(RuntimeError):
    """The relaxation did not settle within the allowed number of rounds."""


@dataclass
class SearchResult:
    state: DataFrame
    rounds: int


def _prepared_edges(edges: DataFrame, weight: Column, reverse: bool,
                    validate: Column | None = None) -> DataFrame:
    """Lightest edge per ordered pair, with a flag for invalid weights.

    Edges that stand for several legs keep their ``hops`` and, if they have one, their ``path``.
    """
    frm, to = ("dst", "src") if reverse else ("src", "dst")
    w = weight.cast("double")
    bad = w.isNull() | F.isnan(w) | (w < 0)
    if validate is not None:
        bad = bad | F.coalesce(validate.cast("double") < 0, F.lit(False))
    if "hops" in edges.columns:
        spans = [F.col(c).alias(f"e_{c}") for c in ("hops", "path") if c in edges.columns]
        ranked = edges.select(F.col(frm).alias("frm"), F.col(to).alias("to"), F.struct(w.alias("w"), *spans).alias("best"),
                              bad.alias("bad"))
        return (ranked.groupBy("frm", "to").agg(F.min("best").alias("best"), F.max("bad").alias("bad"))
                .select("frm", "to", "best.*", "bad"))
    return (edges.select(F.col(frm).alias("frm"), F.col(to).alias("to"),
                         w.alias("w"), bad.alias("bad"))
            .groupBy("frm", "to").agg(F.min("w").alias("w"), F.max("bad").alias("bad")))


def relax(edges: DataFrame, roots: DataFrame, *, mode: str = DISTANCE,
          weight: Column | None = None, reverse: bool = False,
          max_rounds: int | None = None, max_legs: int | None = None,
          label: str = "paths", start: DataFrame | None = None,
          validate: Column | None = None, wanted: DataFrame | None = None) -> SearchResult:
    """Best distances from every root (or towards it when ``reverse``).

    ``edges``: ``(src, dst, dist)``; ``weight`` defaults to ``dist``.  Edges that stand for
    several legs also have ``hops`` and, for ``PATH``, ``path``: the ids after ``src``.  They
    cannot be searched in ``reverse``.
    ``roots``: a one-column DataFrame ``root`` of vertex ids; ids that are no
    vertex and repeated ids have no effect.
    Returns state ``(root, id, d[, hops][, path])`` with ``d`` a double.
    ``max_legs`` stops after that many rounds (a leg-limited search);
    ``max_rounds`` (default: vertex count + 1) raises ``IterationLimitReached``.
    ``start``: an earlier state with an ``is_new`` flag to continue from, for
    example after edges were added; its ``is_new`` rows form the first frontier
    and ``roots`` is then ignored.
    ``validate``: a further edge column that must not be negative (the
    distance, when the weight is derived from it).
    ``wanted``: ``(root, id)`` pairs, if only their answers matter.  Whatever lies
    beyond the farthest of a root's wanted vertices is then left out of the state.
    While one of them has not been reached, that root is searched in full.
    """
    spark = edges.sparkSession
    weight = F.col("dist") if weight is None else weight
    scratch = Scratch(spark, label)
    spans = "hops" in edges.columns
    if spans and reverse:
        raise ValueError("edges of several legs cannot be searched in reverse")
    hops = F.col("e_hops") if spans else F.lit(1)
    tail = F.col("e_path") if spans else F.array("to")

    edge_path = scratch.path("edges")
    _prepared_edges(edges, weight, reverse, validate).write.parquet(edge_path)
    e_all = spark.read.parquet(edge_path)
    if e_all.where("bad").limit(1).count() > 0:
        scratch.drop(edge_path)
        raise ValueError("edge weights must be non-negative numbers")
    e = e_all.drop("bad")

    # Roots that are no vertex have no effect; repeated roots count once.
    ends = e_all.select(F.explode(F.array("frm", "to")).alias("root"))
    seeds = (roots.select(F.col("root").cast("bigint").alias("root")).distinct()
             .join(ends, "root", "left_semi"))
    seeds = seeds.select("root", F.col("root").alias("id"), F.lit(0.0).alias("d"))
    if mode in (DISTANCE_HOPS, PATH):
        seeds = seeds.withColumn("hops", F.lit(0))
    if mode == PATH:
        seeds = seeds.withColumn("path", F.array(F.col("id")))
    state_cols = seeds.columns
    path = scratch.path("round-0")
    seeded = seeds.withColumn("is_new", F.lit(True))
    if start is not None:
        seeded = start.withColumn("d", F.col("d").cast("double")).select(
            *seeds.columns, F.col("is_new").cast("boolean"))
    schema = seeded.schema  # reading with a known schema skips footer discovery each round
    frontier_schema = seeds.schema
    seeded.write.partitionBy("is_new").parquet(path)
    if not path_exists(spark, f"{path}/is_new=true"):
        scratch.drop(edge_path)
        log.info("%s search has no root among the vertices", label)
        return SearchResult(spark.createDataFrame([], seeds.schema), 0)
    state = spark.read.schema(schema).parquet(path)

    if wanted is not None:
        # A pair whose end is no vertex has no answer to wait for.
        wanted_path = scratch.path("wanted")
        (wanted.join(ends.select(F.col("root").alias("id")).distinct(), "id", "left_semi")
         .select("root", "id").distinct().write.parquet(wanted_path))
        wanted = spark.read.parquet(wanted_path)
    rounds = 0
    while True:
        if max_legs is not None and rounds >= max_legs:
            break
        if max_rounds is None and rounds >= 64:
            # Long searches are rare on route networks; only then pay for the bound.
            max_rounds = ends.distinct().count() + 1
        if max_rounds is not None and rounds >= max_rounds:
            raise IterationLimitReached(f"shortest paths did not settle within {max_rounds} rounds")
        frontier = spark.read.schema(frontier_schema).parquet(f"{path}/is_new=true")
        cand = frontier.join(e, frontier["id"] == e["frm"]).select(
            "root", F.col("to").alias("id"), (F.col("d") + F.col("w")).alias("d"),
            *([(F.col("hops") + hops).alias("hops")] if mode != DISTANCE else []),
            *([(F.concat(F.array("to"), "path") if reverse else F.concat("path", tail)).alias("path")]
              if mode == PATH else []))
        old = state.select(*state_cols)
        merged = _merge(old, cand, mode)
        if wanted is not None:
            # Weights are not negative, so no best path leads through a vertex farther than its end.
            reach = (wanted.join(state.select("root", "id", "d"), ["root", "id"], "left").groupBy("root")
                     .agg(F.max(F.coalesce("d", F.lit(float("inf")))).alias("reach")))
            merged = merged.join(reach, "root").where("d <= reach")
        rounds += 1
        next_path = scratch.path(f"round-{rounds}")
        merged.select(*schema.fieldNames()).write.partitionBy("is_new").parquet(next_path)
        state = spark.read.schema(schema).parquet(next_path)
        scratch.drop(path)
        path = next_path
        if not path_exists(spark, f"{path}/is_new=true"):
            break
    scratch.drop(edge_path)
    log.info("%s search settled after %d rounds", label, rounds)
    return SearchResult(state.select(*state_cols), rounds)


def _merge(old: DataFrame, cand: DataFrame, mode: str) -> DataFrame:
    keys = ["root", "id"]
    if mode in (DISTANCE_HOPS, PATH):
        rank = ["d", "hops", "path"] if mode == PATH else ["d", "hops"]
        both = (old.withColumn("is_new", F.lit(False))
                .unionByName(cand.withColumn("is_new", F.lit(True))))
        best = both.groupBy(*keys).agg(F.min(F.struct(*rank, "is_new")).alias("b"))
        return best.select(*keys, *[f"b.{c}" for c in rank], "b.is_new")
    both = (old.select(*keys, "d", F.lit(False).alias("n"))
            .unionByName(cand.select(*keys, "d", F.lit(True).alias("n"))))
    best = both.groupBy(*keys).agg(
        F.min("d").alias("d"),
        F.min(F.when(~F.col("n"), F.col("d"))).alias("d_old"))
    return best.select(*keys, "d", (F.col("d_old").isNull() | (F.col("d") < F.col("d_old"))).alias("is_new"))


def _single_root(vertices: DataFrame, root: int | None) -> DataFrame:
    return vertices.where(F.col("id") == F.lit(root).cast("bigint")).select(F.col("id").alias("root"))


def _when_root_exists(df: DataFrame, roots: DataFrame, root: int | None) -> DataFrame:
    """Keep ``df`` only when ``root`` is a vertex (an equi semi-join on one value)."""
    return (df.withColumn("_root", F.lit(root).cast("bigint"))
            .join(roots.select(F.col("root").alias("_root")), "_root", "left_semi").drop("_root"))


def shortest_paths_from(edges: DataFrame, vertices: DataFrame, origin: int | None) -> DataFrame:
    """``(id, code, distance, hops, path)`` for every vertex, from one origin."""
    roots = _single_root(vertices, origin)
    state = relax(edges, roots, mode=PATH, label="paths-from").state
    out = vertices.join(state.drop("root"), "id", "left").select(
        "id", "code", F.col("d").cast("double").alias("distance"), "hops", "path")
    return _when_root_exists(out, roots, origin)


def shortest_paths_to(edges: DataFrame, vertices: DataFrame, destination: int | None) -> DataFrame:
    """``(id, distance, hops, path)`` from every vertex to one destination."""
    roots = _single_root(vertices, destination)
    state = relax(edges, roots, mode=PATH, reverse=True, label="paths-to").state
    out = vertices.join(state.drop("root"), "id", "left").select(
        "id", F.col("d").cast("double").alias("distance"), "hops", "path")
    return _when_root_exists(out, roots, destination)


def path_itinerary(edges: DataFrame, vertices: DataFrame, origin: int | None,
                   destination: int | None) -> DataFrame:
    """The best path from origin to destination as ordered stops with codes."""
    roots = _single_root(vertices, origin)
    state = relax(edges, roots, mode=PATH, label="itinerary").state
    target = state.where(F.col("id") == F.lit(destination).cast("bigint"))
    stops = target.select(F.posexplode("path").alias("stop", "id"))
    dist = state.select("id", F.col("d").cast("double").alias("distance"))
    out = stops.join(dist, "id")
    out = attach_codes(out, vertices, "id", "code")
    return out.select(F.col("stop").cast("int").alias("stop"), "id", "code", "distance")


def landmark_distances(edges: DataFrame, landmarks: DataFrame) -> DataFrame:
    """``(id, landmark, distance)``: least distance from each vertex to each landmark."""
    roots = landmarks.select(F.col("airport_id").alias("root"))
    state = relax(edges, roots, mode=DISTANCE, reverse=True, label="landmarks").state
    return state.select("id", F.col("root").alias("landmark"), F.col("d").cast("double").alias("distance"))


def landmark_distance_maps(distances: DataFrame, vertices: DataFrame) -> DataFrame:
    """One ``landmark -> distance`` map per vertex, empty when none is reachable."""
    # A vertex has at most one entry per landmark, so each collected list is small.
    maps = (distances.groupBy("id")
            .agg(F.map_from_entries(F.sort_array(F.collect_list(
                F.struct("landmark", "distance")))).alias("distances")))
    empty = F.create_map().cast("map<bigint,double>")
    return (vertices.select("id").join(maps, "id", "left")
            .select("id", F.coalesce("distances", empty).alias("distances")))


def landmark_hop_counts(edges: DataFrame, landmarks: DataFrame) -> DataFrame:
    """``(id, landmark, hops)``: fewest legs from each vertex to each landmark."""
    roots = landmarks.select(F.col("airport_id").alias("root"))
    state = relax(edges, roots, mode=DISTANCE, weight=F.lit(1), reverse=True,
                  label="landmark-hops").state
    return state.select("id", F.col("root").alias("landmark"), F.col("d").cast("int").alias("hops"))


def cheapest_fares_from(edges: DataFrame, vertices: DataFrame, origin: int | None) -> DataFrame:
    """``(id, fare, legs)`` for vertices reachable from origin, legs priced 50 + dist/20."""
    roots = _single_root(vertices, origin)
    state = relax(edges, roots, mode=DISTANCE_HOPS, weight=fare_units(F.col("dist")),
                  validate=F.col("dist"), label="fares-from").state
    return state.select("id", fare_from_units(F.col("d")).alias("fare"), F.col("hops").alias("legs"))


def reachable_within_legs(edges: DataFrame, vertices: DataFrame, origin: int | None,
                          max_legs: int) -> DataFrame:
    """``(id, legs)`` for vertices at most ``max_legs`` legs from origin."""
    roots = _single_root(vertices, origin)
    state = relax(edges, roots, mode=DISTANCE, weight=F.lit(1), max_legs=max_legs,
                  label="within-legs").state
    return state.select("id", F.col("d").cast("int").alias("legs"))


def round_trip_reachability(edges: DataFrame, vertices: DataFrame, origin: int | None) -> DataFrame:
    """Vertices reachable from origin and able to return, with both distances."""
    roots = _single_root(vertices, origin)
    out = relax(edges, roots, mode=DISTANCE, label="round-trip-out").state
    back = relax(edges, roots, mode=DISTANCE, reverse=True, label="round-trip-back").state
    return (out.select("id", F.col("d").cast("double").alias("out_distance"))
            .join(back.select("id", F.col("d").cast("double").alias("back_distance")), "id")
            .where(F.col("id") != F.lit(origin).cast("bigint")))


def hub_distance_matrix(edges: DataFrame, hubs: list[int]) -> DataFrame:
    """``(from_id, to_id, distance, hops)`` for every ordered pair of distinct hubs."""
    spark = edges.sparkSession
    hub_ids = [int(h) for h in hubs]
    roots = spark.createDataFrame([(h,) for h in hub_ids], "root bigint")
    state = relax(edges, roots, mode=DISTANCE_HOPS, label="hub-matrix").state
    # The pair list has len(hubs)**2 rows, bounded by the requested number of hubs.
    pairs = roots.select(F.col("root").alias("from_id"),
                         F.explode(F.array(*[F.lit(h).cast("bigint") for h in hub_ids])).alias("to_id")) \
        if hub_ids else spark.createDataFrame([], "from_id bigint, to_id bigint")
    pairs = pairs.where(F.col("from_id") != F.col("to_id"))
    found = state.select(F.col("root").alias("from_id"), F.col("id").alias("to_id"),
                         F.col("d").cast("double").alias("distance"), "hops")
    return pairs.join(found, ["from_id", "to_id"], "left")
