"""Connected and strongly connected components of the airport network.

Both are label propagation loops on DataFrames: each round sends the labels
that changed in the previous round across the edges and keeps the minimum per
vertex (a hash aggregate on numbers), so a round costs in proportion to the
changes, and the number of rounds follows the graph's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.iterate import RoundStore


def propagate_min(links: DataFrame, labels: DataFrame, label: str = "components",
                  store: RoundStore | None = None) -> DataFrame:
    """Least label reaching each vertex along ``links (frm, to)``.

    ``labels``: ``(id, label)`` initial labels; a vertex keeps the minimum of
    its own label and every label that can reach it.  Vertices without an
    initial label get one only if some label reaches them.
    """
    spark = links.sparkSession
    store = store or RoundStore(spark, label)
    links = store.keep(links.select("frm", "to").distinct(), f"links-{store.round + 1}")
    state = store.write(labels.select("id", "label", F.lit(True).alias("is_new")))
    while store.changed():
        frontier = store.frontier()
        cand = (frontier.join(links, frontier["id"] == links["frm"])
                .select(F.col("to").alias("id"), "label"))
        both = (state.select("id", "label", F.lit(False).alias("n"))
                .unionByName(cand.select("id", "label", F.lit(True).alias("n"))))
        best = both.groupBy("id").agg(F.min("label").alias("label"),
                                      F.min(F.when(~F.col("n"), F.col("label"))).alias("old"))
        state = store.write(best.select(
            "id", "label", (F.col("old").isNull() | (F.col("label") < F.col("old"))).alias("is_new")))
    return state.select("id", "label")


def _with_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")


def connected_components(pairs: DataFrame) -> DataFrame:
    """``(id, component, size)`` ignoring direction; component = smallest id in it.

    ``pairs``: ``(a, b)`` links between vertices.
    """
    und = (pairs.select(F.col("a").alias("frm"), F.col("b").alias("to"))
           .unionByName(pairs.select(F.col("b").alias("frm"), F.col("a").alias("to"))))
    vertices = und.select(F.col("frm").alias("id")).distinct()
    labels = propagate_min(und, vertices.withColumn("label", F.col("id")), "weak-components")
    return _with_sizes(labels.withColumnRenamed("label", "component"))


def strong_components(pairs: DataFrame) -> DataFrame:
    """``(id, component, size)`` along edge direction; component = smallest id in it.

    Each pass trims vertices without an incoming or without an outgoing edge
    (they are components of their own) until none is left, colours every remaining vertex with
    the smallest id that reaches it, and takes as one component each colour
    root ``c`` together with the vertices of colour ``c`` that reach ``c``
    through vertices of that colour.  Those are removed and the pass repeats
    on what is left.
    """
    spark = pairs.sparkSession
    store = RoundStore(spark, "strong-components")
    edges = store.keep(pairs.select(F.col("a").alias("frm"), F.col("b").alias("to"))
                       .where(F.col("frm") != F.col("to")).distinct(), "edges")
    active = store.keep(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "active-0")
    found: list[DataFrame] = []
    passes = 0
    while True:
        passes += 1
        # Trimming a vertex can leave its neighbours without an edge on one side.
        live = (edges.join(active.withColumnRenamed("id", "frm"), "frm", "left_semi")
                .join(active.withColumnRenamed("id", "to"), "to", "left_semi"))
        live = store.keep(live, f"live-{passes}")
        has_in = live.select(F.col("to").alias("id")).distinct()
        has_out = live.select(F.col("frm").alias("id")).distinct()
        core = active.join(has_in, "id", "left_semi").join(has_out, "id", "left_semi")
        trimmed = store.keep(active.join(core, "id", "left_anti").select("id", F.col("id").alias("component")),
                             f"trim-{passes}")
        found.append(trimmed)
        shrunk = not trimmed.isEmpty()
        if shrunk:
            edges, active = live, store.keep(core, f"core-{passes}")
        if active.isEmpty():
            break
        if shrunk:
            continue
        core = active
        colour = propagate_min(live, core.withColumn("label", F.col("id")),
                               store=RoundStore(spark, f"colour-{passes}"))
        colour = store.keep(colour, f"colour-{passes}")
        same = (live.join(colour.select(F.col("id").alias("frm"), F.col("label").alias("cf")), "frm")
                .join(colour.select(F.col("id").alias("to"), F.col("label").alias("ct")), "to")
                .where(F.col("cf") == F.col("ct"))
                .select(F.col("to").alias("frm"), F.col("frm").alias("to")))
        roots = colour.where(F.col("id") == F.col("label"))
        reach = propagate_min(same, roots, store=RoundStore(spark, f"reach-{passes}"))
        members = store.keep(reach.select("id", F.col("label").alias("component")), f"scc-{passes}")
        found.append(members)
        active = store.keep(core.join(members, "id", "left_anti"), f"active-{passes}")
        if active.limit(1).count() == 0:
            break
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return _with_sizes(out)
