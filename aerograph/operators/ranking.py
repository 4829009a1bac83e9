"""Ordered results without funnelling rows through one task.

``top_k`` keeps a bounded number of rows: every task keeps its own best k
(``TakeOrderedAndProject``) and only those k rows are numbered.

``rank_all`` numbers every row of a large table.  The rows are range
partitioned on the sort keys, each row takes ``monotonically_increasing_id``
(partition index in the high bits, position in the low bits), and a
per-partition row count -- one row per partition -- gives each partition's
offset.  The numbered rows are written once and read back, so counts and
offsets always describe the same partitioning.  No window runs over the
whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerograph.session import Scratch

_POSITION_BITS = 33


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` (a total order), numbered 1..k."""
    best = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank",
             partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id()))
    # Written once, so the counts and the rows come from the same partitioning
    # even if a task is re-run after an executor loss.
    path = Scratch(spark, "ranking").path("ordered")
    ordered.write.parquet(path)
    ordered = spark.read.parquet(path)
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a cumulative sum over a table of partition counts.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    pos = F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + pos + 1).cast("int"))
            .drop("_mid", "_part", "_offset"))
