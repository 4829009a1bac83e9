"""Global ranking across many partitions, and bounded top-k."""

import random

from pyspark.sql import functions as F

from aerograph.operators.ranking import rank_all, top_k


def test_rank_all_matches_a_full_sort(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 50)) for i in range(5000)]  # many ties on the score
    df = spark.createDataFrame(rows, "id bigint, score int").repartition(13)
    order = [F.desc("score"), F.asc("id")]
    got = {r["id"]: r["rank"] for r in rank_all(df, order, partitions=7).collect()}
    want = {rid: pos + 1 for pos, (rid, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_rank_all_on_empty_input(spark):
    df = spark.createDataFrame([], "id bigint, score int")
    assert rank_all(df, [F.desc("score"), F.asc("id")]).count() == 0


def test_top_k_breaks_ties_by_the_order(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "id bigint, score int").repartition(4)
    got = [(r["rank"], r["id"]) for r in top_k(df, [F.desc("score"), F.asc("id")], 4).orderBy("rank").collect()]
    assert got == [(1, 2), (2, 5), (3, 8), (4, 11)]
