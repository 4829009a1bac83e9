"""Approximate aggregates with bounded memory.

* distinct aircraft per airport: HyperLogLog++ (``approx_count_distinct``);
* delay quantiles per airport: Greenwald-Khanna summaries (``percentile_approx``);
* heavy airport pairs: Misra-Gries summaries built per partition in one pass
  and merged by summing counters.

All three merge partial states across tasks, so a hub holding a large share
of the rows contributes one small summary per task, never its raw rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.session import Scratch

DISTINCT_RELATIVE_ERROR = 0.01
QUANTILE_ACCURACY = 10000


def approx_distinct_tails(flights: DataFrame, rsd: float = DISTINCT_RELATIVE_ERROR) -> DataFrame:
    """Per origin: exact departures and an estimate of distinct aircraft."""
    return (flights.groupBy("org_id")
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.approx_count_distinct("tailnum", rsd).alias("aircraft")))


def approx_delay_quantiles(flights: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per origin with arrivals: the 50th, 90th and 99th percentile arrival delay."""
    q = F.percentile_approx("arrdelay", [0.5, 0.9, 0.99], accuracy)
    return (flights.where(F.col("arrdelay").isNotNull())
            .groupBy("org_id")
            .agg(F.count(F.lit(1)).alias("arrived"), q.alias("q"))
            .select("org_id", "arrived", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


_SUMMARY_SCHEMA = "org_id bigint, dest_id bigint, est bigint, rows bigint"


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary over ``(org_id, dest_id)`` batches.

    After each Arrow batch the exact batch counts are added to the summary and,
    when more than ``counters`` keys remain, every count is lowered by the
    (counters+1)-th largest and non-positive keys are dropped.  Each key is
    undercounted by at most rows / (counters + 1).
    """
    def run(batches):
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            if pdf.empty:
                continue
            counts = pdf.groupby(["org_id", "dest_id"]).size()
            summary = counts if summary.empty else summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        if summary.empty:
            # A task without rows, or without a pair that stood out, has no index to reset.
            out = pd.DataFrame({"org_id": [], "dest_id": [], "est": []})
        else:
            out = summary.rename("est").reset_index()
        out["rows"] = pd.Series([None] * len(out), dtype="Int64")
        total = pd.DataFrame({"org_id": pd.array([None], dtype="Int64"),
                              "dest_id": pd.array([None], dtype="Int64"),
                              "est": pd.array([None], dtype="Int64"),
                              "rows": pd.array([rows], dtype="Int64")})
        yield pd.concat([out.astype({"org_id": "Int64", "dest_id": "Int64", "est": "Int64"}), total])
    return run


def route_heavy_hitters(flights: DataFrame, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Airport pairs carrying at least ``share`` of all flight rows.

    Every pair with at least ``share * N`` rows is returned, none with fewer
    than ``(share - error) * N``, and ``est_flights`` undercounts by at most
    ``error * N``.  Memory per task is bounded by ``ceil(1 / error)`` counters.
    """
    counters = math.ceil(1.0 / error)
    spark = flights.sparkSession
    summaries = (flights.select("org_id", "dest_id")
                 .mapInPandas(_misra_gries(counters), _SUMMARY_SCHEMA))
    merged = (summaries.groupBy("org_id", "dest_id")
              .agg(F.sum("est").alias("est_flights"), F.sum("rows").alias("rows")))
    # The merged summary has at most (tasks x counters) rows; it is written once
    # so that the row total and the filter read it instead of recomputing it.
    path = Scratch(spark, "heavy-hitters").path("summary")
    merged.write.parquet(path)
    merged = spark.read.parquet(path)
    n = merged.where(F.col("org_id").isNull()).agg(F.sum("rows")).first()[0] or 0
    return (merged.where(F.col("org_id").isNotNull())
            .where(F.col("est_flights") >= F.lit((share - error) * n))
            .select("org_id", "dest_id", F.col("est_flights").cast("bigint").alias("est_flights")))
