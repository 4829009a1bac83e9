"""PageRank of airports over route edges.

The ranks with uniform redistribution of dangling mass are the normalised
solution of ``x = (1 - d) / N + d * P^T x``, where ``P`` has no rows for
vertices without outgoing edges.  Iterating that linear system needs no
global sum per round, so each round reads the previous one exactly once and
several rounds run in one Spark job before the result is written.  The loop
stops when a block of rounds changes the normalised ranks by less than a
tolerance, or raises after ``max_rounds``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.iterate import RoundStore


def pagerank(edges: DataFrame, damping: float = 0.85, relative_accuracy: float = 1e-5,
             rounds_per_block: int = 5, max_rounds: int = 5000) -> DataFrame:
    """``(id, pagerank)`` for every endpoint of ``edges (src, dst)``.

    Parallel edges and self-loops count: a vertex's weight on each out-edge is
    1 / its number of out-edges.  Every rank is at least ``(1 - d) / N``, so
    stopping when a block changes the ranks by less than
    ``relative_accuracy * (1 - d) / N`` in total bounds each rank's relative
    error by about ``relative_accuracy``.
    """
    spark = edges.sparkSession
    store = RoundStore(spark, "pagerank")
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    links = store.keep(
        edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
        .join(out, "src").select("src", "dst", (F.col("m") / F.col("out")).alias("w")), "links")
    vertices = store.keep(edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct(),
                          "vertices")
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "id bigint, pagerank double")
    teleport = (1.0 - damping) / n
    tolerance = relative_accuracy * teleport

    zeros = vertices.select("id", F.lit(0.0).alias("f"))
    x = vertices.select("id", F.lit(1.0 / n).alias("x"))
    x = store.write(x.withColumn("is_new", F.lit(True))).select("id", "x")
    rounds = 0
    while True:
        y = x
        for _ in range(rounds_per_block):
            # One shuffle per round: the flows along edges plus a zero row per
            # vertex, so vertices without inflow keep their teleport share.
            flow = (y.join(links, y["id"] == links["src"])
                    .select(F.col("dst").alias("id"), (F.col("x") * F.col("w")).alias("f"))
                    .unionByName(zeros))
            y = flow.groupBy("id").agg(
                (F.lit(teleport) + F.lit(damping) * F.sum("f")).alias("x"))
        rounds += rounds_per_block
        step = (y.join(x.withColumnRenamed("x", "x0"), "id")
                .withColumn("is_new", F.lit(True)))
        written = store.write(step)
        stats = written.agg(F.sum("x").alias("t"), F.sum("x0").alias("t0"),
                            F.sum(F.abs(F.col("x") - F.col("x0"))).alias("diff")).first()
        x = written.select("id", "x")
        change = stats["diff"] / stats["t"]
        if change < tolerance:
            total = stats["t"]
            break
        if rounds >= max_rounds:
            raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")
    return x.select("id", (F.col("x") / F.lit(total)).alias("pagerank"))
