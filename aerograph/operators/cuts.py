"""Airports whose closure splits the network.

No vertex is removed in turn.  A breadth-first tree gives every vertex its path from the
root of its component.  Closing v leaves the subtrees below v's children and the rest of
the component.  Only links outside the tree hold such parts together, and each link does
so for the vertices on its two paths alone.  Its cost follows the depth of the tree, which
is small in a network with hubs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.components import connected_components
from aerograph.operators.paths import PATH, relax
from aerograph.session import Scratch


def _joined_parts() -> F.Column:
    """For one link with paths ``px`` and ``py``: ``(v, a, b)`` for parts a and b that it joins when v is closed.

    A part is named after the child of v on top of it, the rest of the component after v.
    """
    shared = F.size(F.filter(F.arrays_zip("px", "py"), lambda z: z["px"] == z["py"]))

    def part(v, a, b):
        return F.struct(v.alias("v"), a.alias("a"), b.alias("b"))

    def below(path: str):
        # Vertices of this path below the fork: their part is joined to the rest.
        steps = F.filter(F.sequence(F.lit(0), F.size(path)), lambda i: (i >= shared) & (i < F.size(path) - 1))
        return F.transform(steps, lambda i: part(F.get(path, i), F.get(path, i + 1), F.get(path, i)))

    fork = part(F.get("px", shared - 1), F.get("px", shared), F.get("py", shared))
    both = (F.size("px") > shared) & (F.size("py") > shared)
    return F.concat(F.filter(F.array(fork), lambda _: both), below("px"), below("py"))


def critical_vertices(pairs: DataFrame) -> DataFrame:
    """``id, groups, cut_off`` for each vertex of ``pairs (a, b)`` whose closure leaves several groups.

    ``cut_off`` counts the vertices outside the largest group.  Direction, repeats and self-loops do not matter.
    """
    spark = pairs.sparkSession
    scratch = Scratch(spark, "critical-vertices")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := scratch.path(name))
        return spark.read.schema(df.schema).parquet(path)

    links = keep(pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    components = keep(connected_components(links), "components")
    edges = links.select(F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                                           F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))).alias("e"))
    tree = relax(edges.select("e.*", F.lit(1).alias("dist")), components.select(F.col("component").alias("root")).distinct(),
                 mode=PATH, label="critical-tree").state
    tree = keep(tree.select("id", "path").join(components, "id"), "tree")

    joined = (links.join(tree.select(F.col("id").alias("a"), F.col("path").alias("px")), "a")
              .join(tree.select(F.col("id").alias("b"), F.col("path").alias("py")), "b")
              .select(F.inline(_joined_parts())).distinct())
    groups = connected_components(joined.select(F.struct("v", F.col("a").alias("part")).alias("a"),
                                                F.struct("v", F.col("b").alias("part")).alias("b")))

    below = tree.select(F.explode("path").alias("id")).groupBy("id").agg(F.count("*").alias("below"))
    inner = tree.where("size(path) > 1").join(below, "id")
    parts = (inner.select(F.get("path", F.size("path") - 2).alias("v"), F.col("id").alias("part"), F.col("below").alias("n"))
             .unionByName(inner.select(F.col("id").alias("v"), F.col("id").alias("part"), (F.col("size") - F.col("below")).alias("n"))))
    parts = parts.withColumn("id", F.struct("v", "part")).join(groups.select("id", "component"), "id", "left")
    sizes = parts.groupBy("v", F.coalesce("component", "id").alias("group")).agg(F.sum("n").alias("n"))
    return (sizes.groupBy(F.col("v").alias("id")).agg(F.count("*").alias("groups"), (F.sum("n") - F.max("n")).alias("cut_off"))
            .where("groups > 1"))
