"""Quality rules: robust multivariate outliers of text statistics.

Two fixed rules reject very short and very repetitive texts.  The others are
described by a vector of transformed statistics.  For every language and source
a minimum-covariance-determinant estimate gives centre and scatter of ordinary
texts, and texts far from the centre in Mahalanobis distance are rejected.

The estimate is found by concentration steps on the whole table of vectors.
Each step is one Spark job of partial aggregates: the distance that covers half
of each group, then counts, sums and products of the rows within it.  Groups
with few texts use the estimate of their language, or of all texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.llm.text_arrays import (SPACES, Texts, numbered, original, repeats, sums, windows,
                                        with_columns)
from aerograph.session import Scratch
from aerograph.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COVERED = 0.5            # share of a group that the estimate rests on
STEPS = 5                # concentration steps
MIN_GROUP = 200          # texts that a group needs for an estimate of its own
CONSISTENCY = 1.92       # makes the scatter of the nearer half estimate that of all texts
CUTOFF = 40.0            # squared distance beyond which a text is rejected
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

STATS = [T.StructField(n, T.LongType()) for n in
         ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]
# Transformed statistics, each with the least spread it is taken to have in any group.
# Repeated lines alone can pass the cutoff.  Repeated words pass it only with them: one
# repeated line among four already makes half of the words repeated.
VECTOR = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.03,
    "n_dup_lines / n_lines": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}
DIM = len(VECTOR)
PAIRS = [(i, j) for i in range(DIM) for j in range(i, DIM)]


def text_stats(texts: Texts, column: pa.Array) -> list[np.ndarray]:
    """The ``STATS`` of each text; a null text has no words and no lines."""
    found, at = windows(texts.word_hashes(), texts.word_at, 3)
    twice = repeats(found, at)[1] > 1
    # A word counts once, however many repeated windows cover it.
    counts = np.diff(texts.word_at)
    cover = np.zeros(len(texts.starts) + 3, np.int64)
    text = np.repeat(np.arange(len(counts)), np.diff(at))
    first = texts.word_at[text] + np.arange(len(found)) - at[text]
    for k in range(3):
        cover[first[twice] + k] = 1
    lines, copies = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i, value in enumerate(column.to_pylist()):
        if value:
            full = [x for x in value.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
            lines[i], copies[i] = len(full), len(full) - len(set(full))
    # Code points start at every byte that is not a UTF-8 continuation byte.
    points = ~SPACES[texts.bytes] & ((texts.bytes & 0xC0) != 0x80)
    return [counts, texts.per_text(points), texts.per_text(SYMBOLS[texts.bytes]), lines, copies,
            sums(cover[:len(texts.starts)], texts.word_at)]


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def group_key(lang: str = "lang", source: str = "source") -> Column:
    """Language and source as one key that tells null from empty text."""
    return F.to_json(F.struct(F.col(lang).cast("string").alias("l"), F.col(source).cast("string").alias("s")))


def vector() -> Column:
    """The transformed statistics, null for texts that fail the fixed rules."""
    return F.when(~base_failed(), F.array(*[F.expr(f"double({e})") for e in VECTOR]))


def _distance(v: Column) -> Column:
    """Squared Mahalanobis distance of ``v`` from ``centre`` under ``inverse``."""
    def length(off: Column) -> Column:
        terms = [off[i] * off[j] * F.col("inverse")[k] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS)]
        return sum(terms[1:], terms[0])

    # The one-element array names the difference, so that it is computed once.
    return F.transform(F.array(F.zip_with(v, "centre", lambda x, c: x - c)), length)[0]


def _estimate(frames):
    """Centre and inverse scatter of each pool from its count, means and mean products."""
    floor = np.diag(np.square(list(VECTOR.values())))
    for frame in frames:
        rows = []
        for pool, off, products, centre in frame[["pool", "off", "products", "centre"]].itertuples(index=False):
            scatter = np.zeros((DIM, DIM))
            for (i, j), x in zip(PAIRS, products):
                scatter[i, j] = scatter[j, i] = x - off[i] * off[j]
            inverse = np.linalg.inv(CONSISTENCY * scatter + floor)
            rows.append((pool, np.add(centre, off), [inverse[i, j] for i, j in PAIRS]))
        yield pd.DataFrame(rows, columns=["pool", "centre", "inverse"])


def fit(stats: DataFrame) -> DataFrame:
    """``(group, centre, inverse)`` for every language and source in ``stats``.

    ``stats``: ``group`` (a ``group_key``) and the ``STATS`` of all texts, read again in
    every step, so it should be stored.  Texts that fail the fixed rules take no
    part.  Groups under ``MIN_GROUP`` texts are pooled by language, and pools
    that are still as small into one.
    """
    spark = stats.sparkSession
    scratch = Scratch(spark, "outlier-rules")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := scratch.path(name))
        return spark.read.schema(df.schema).parquet(path)

    usable = stats.where(~base_failed()).select(
        "group", F.get_json_object("group", "$.l").alias("lang"), vector().alias("v"))
    sizes = usable.groupBy("group", "lang").agg(F.count("*").alias("n"))
    small = sizes.where(F.col("n") < MIN_GROUP).groupBy("lang").agg(F.sum("n").alias("pooled"))
    homes = keep(sizes.join(small, "lang", "left").select("group", F.when(F.col("n") >= MIN_GROUP, F.col("group"))
                 .when(F.col("pooled") >= MIN_GROUP, F.concat(F.lit("language "), "lang"))
                 .otherwise("all").alias("pool")), "homes")
    vectors = keep(usable.join(homes, "group").select("pool", "v"), "vectors")
    spread = [1 / (4 * s * s) for s in VECTOR.values()]
    model = keep(vectors.groupBy("pool").agg(
        F.array(*[F.percentile_approx(F.col("v")[i], 0.5) for i in range(DIM)]).alias("centre"),
        F.array(*[F.lit(spread[i] if i == j else 0.0) for i, j in PAIRS]).alias("inverse")), "start")
    for step in range(STEPS):
        placed = vectors.join(model, "pool").withColumn("d", _distance(F.col("v")))
        # Stored, so that Spark knows how small it is and leaves the vectors where they are.
        radius = keep(placed.groupBy("pool").agg(F.percentile_approx("d", COVERED).alias("radius")), f"radius-{step}")
        off = [F.col("v")[i] - F.col("centre")[i] for i in range(DIM)]
        moments = (placed.join(radius, "pool").where("d <= radius").groupBy("pool").agg(
            F.array(*[F.avg(x) for x in off]).alias("off"),
            F.array(*[F.avg(off[i] * off[j]) for i, j in PAIRS]).alias("products"),
            F.first("centre").alias("centre")))
        model = keep(moments.mapInPandas(_estimate, model.schema), f"step-{step}")
    return homes.join(model, "pool").select("group", "centre", "inverse")


def judge(measured: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` (null if base_failed) and ``kept`` to rows with ``group`` and ``STATS``."""
    return (measured.join(model, "group", "left")
            .withColumns({"base_failed": base_failed(), "distance": _distance(vector())})
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF))
            .drop("centre", "inverse"))


def stored_stats(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns``, ``group`` and ``STATS`` of ``docs (text, lang, source)``, written once and read back."""
    spark = docs.sparkSession
    path = Scratch(spark, "text-stats").path("stats")
    docs = docs.select(*columns, "text", group_key().alias("group"))
    with_columns(docs, "text", STATS, text_stats).drop("text").write.parquet(path)
    return spark.read.parquet(path)


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``, ``distance``.

    Null and empty texts have no words and fail the fixed rules.  Null languages and
    sources form groups of their own.  Repeated rows are judged alike and all returned.
    """
    stats = stored_stats(read_table(spark, folder, "documents"), "doc_id")
    return judge(stats, fit(stats)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "distance")


def keep_ordinary(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``text``, ``lang``, ``source`` and any others) that the rules keep."""
    model = fit(stored_stats(docs))
    rows, back = numbered(docs)
    rows = rows.withColumn("group", group_key(back["lang"], back["source"]))
    return original(judge(with_columns(rows, back["text"], STATS, text_stats), model).where("kept"), docs)
