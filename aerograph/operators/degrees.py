"""Route degrees of airports: edges are counted, not flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.graph import attach_codes
from aerograph.operators.ranking import rank_all, top_k


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree)`` for vertices with at least one incoming edge."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)`` for vertices with at least one outgoing edge."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def total_degrees(edges: DataFrame) -> DataFrame:
    """``(id, degree)``: in plus out; a self-loop adds 2."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))


def degree_table(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree, degree)`` for every vertex, zeros filled in."""
    ends = edges.select(
        F.explode(F.array(
            F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e"))
    return (ends.groupBy(F.col("e.id").alias("id"))
            .agg(F.sum("e.i").cast("bigint").alias("in_degree"),
                 F.sum("e.o").cast("bigint").alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def max_degree(degrees: DataFrame, col: str) -> DataFrame:
    """The one vertex with the highest ``col``, ties to the smaller id."""
    return degrees.orderBy(F.desc(col), F.asc("id")).limit(1)


def degree_ranking(degrees: DataFrame, col: str, codes: DataFrame,
                   k: int | None = None) -> DataFrame:
    """``(rank, id, code, col)`` highest first, ties by smaller id; codes from an ``(id, code)`` table."""
    order = [F.desc(col), F.asc("id")]
    ranked = rank_all(degrees, order) if k is None else top_k(degrees, order, k)
    return attach_codes(ranked, codes, "id", "code").select("rank", "id", "code", col)


def degree_histogram(degrees: DataFrame, col: str = "degree") -> DataFrame:
    """``(degree, airports)``: how many vertices have each degree."""
    return (degrees.groupBy(F.col(col).alias("degree"))
            .agg(F.count(F.lit(1)).alias("airports")))
