"""What each text filter removes, alone and after others, in every order.

One pass over the UTF-8 bytes of the texts decides all filters.  A transducer with two
states, outside and inside a word, reads a byte and gives a set of marks: a word begins, a
capital, a code point, a symbol.  Its state depends on the last byte alone, so the table
is applied to all bytes of a batch at once.  The word spans it finds go into a hash table
that compares the bytes of colliding words, which counts the distinct words of each text.

Documents are then counted by the set of filters they fail; those few counts give the
result of every order.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerograph.llm.text_arrays import SPACES, Texts, mix, slices
from aerograph.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 200              # A: fewer words
MIN_DISTINCT_PERCENT = 50    # B: a smaller share of distinct words
MAX_CAPITAL_PERCENT = 3      # C: a larger share of capitals among the code points
SYMBOLS = b"#$%&*|"          # D: any of these; E: same text as a document with a smaller id

BEGINS, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8


def _transducer() -> np.ndarray:
    """Marks by state (0 outside, 1 inside a word) and byte."""
    byte = np.arange(256)
    marks = CAPITAL * ((byte >= ord("A")) & (byte <= ord("Z"))) + POINT * (byte >> 6 != 2)
    marks += SYMBOL * np.isin(byte, list(SYMBOLS))
    return np.stack([marks + BEGINS * ~SPACES, marks]).astype(np.uint8)


MARKS = _transducer()


def marks_of(texts: Texts) -> np.ndarray:
    """The transducer's marks for every byte; each text starts outside a word."""
    state = np.zeros(len(texts.bytes), np.intp)
    state[1:] = ~SPACES[texts.bytes[:-1]]
    state[texts.offsets[:-1][texts.offsets[:-1] < len(state)]] = 0
    return MARKS[state, texts.bytes]


def _same_bytes(texts: Texts, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b``, given by number, have the same bytes."""
    starts, sizes = texts.starts, texts.ends - texts.starts
    same = sizes[a] == sizes[b]
    left, at = np.flatnonzero(same), 0
    while len(left) and at < 32:
        equal = texts.bytes[starts[a[left]] + at] == texts.bytes[starts[b[left]] + at]
        same[left[~equal]] = False
        at += 1
        left = left[equal & (sizes[a[left]] > at)]
    for k in left:
        one, two, size = starts[a[k]], starts[b[k]], sizes[a[k]]
        same[k] = np.array_equal(texts.bytes[one:one + size], texts.bytes[two:two + size])
    return same


def distinct_words(texts: Texts, hashes: np.ndarray) -> np.ndarray:
    """Number of distinct words of each text.

    All words enter one open hash table, every one that still seeks a place at the same
    time.  A word stays where it meets itself or an equal word of its text, and
    otherwise tries the next place.
    """
    text = np.repeat(np.arange(len(texts)), np.diff(texts.word_at))
    places = np.full(1 << int(2 * len(text) + 1).bit_length(), -1)
    place = (mix(hashes + text.astype(np.uint64)) % np.uint64(len(places))).astype(np.intp)
    distinct, seeking = np.zeros(len(texts), np.int64), np.arange(len(text))
    while len(seeking):
        here = place[seeking]
        free = places[here] < 0
        places[here[free]] = seeking[free]
        held = places[here]
        new = held == seeking
        distinct += np.bincount(text[seeking[new]], minlength=len(texts))
        other = np.flatnonzero(~new)
        settled = text[held[other]] == text[seeking[other]]
        settled[settled] = _same_bytes(texts, held[other[settled]], seeking[other[settled]])
        seeking = seeking[other[~settled]]
        place[seeking] = (place[seeking] + 1) % len(places)
    return distinct


def _measure(batches):
    for part in slices(batches, "text"):
        texts = Texts(part.column("text"))
        marks = marks_of(texts)
        counts = [texts.per_text(marks & mark > 0) for mark in (BEGINS, CAPITAL, POINT, SYMBOL)]
        counts.append(distinct_words(texts, texts.word_hashes()))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), part.column("digest"),
                                          *map(pa.array, counts)],
                                         names=["doc_id", "lang", "digest", "words", "capitals", "points", "symbols", "distinct"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, failed`` for every row of ``docs (doc_id, text, lang)``; ``failed`` names the filters.

    Null texts and languages count as empty ones.  A row without an id is no copy and has none.
    """
    text = F.coalesce("text", F.lit(""))
    measured = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"),
                            text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
                .mapInArrow(_measure, "doc_id long, lang string, digest binary, words long, capitals long, points long, "
                                      "symbols long, distinct long"))
    firsts = (docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), F.col("doc_id").cast("long").alias("doc_id"))
              .groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("digest", "first"))
    fails = [F.col("words") < MIN_WORDS, 100 * F.col("distinct") < MIN_DISTINCT_PERCENT * F.col("words"),
             100 * F.col("capitals") > MAX_CAPITAL_PERCENT * F.col("points"), F.col("symbols") > 0,
             F.col("first") < F.col("doc_id")]
    return measured.join(firsts, "digest", "left").select(
        "doc_id", "lang", F.concat(*[F.when(test, name).otherwise("") for name, test in zip(FILTERS, fails)]).alias("failed"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the filters and step, with what the step's filter does there.

    ``kept`` documents pass this step and all before; ``removed`` fail here first;
    ``redundant`` fail the filter but were removed before; ``unique_fails`` fail no other
    filter.  ``good_lost`` and ``toxic_lost`` are removed documents with such a row in
    ``labels (doc_id, quality, toxic)``.  ``shapley`` is the sum of the filter's removed
    documents over all orders.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = (failed_filters(docs).join(marks, "doc_id", "left").groupBy("lang", "failed")
              .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    places = [F.when(F.contains("failed", F.lit(name)), F.instr("filter_order", name)) for name in FILTERS]
    steps = (counts.withColumn("filter_order", F.explode(orders))
             # The step of the first filter that the documents fail; a step too many for none.
             .withColumn("ends", F.coalesce(F.least(*places), F.lit(len(FILTERS) + 1)))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1))))
    here, fails = F.col("ends") == F.col("step"), F.contains("failed", "filter")

    def total(condition, count="n"):
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    table = steps.groupBy(F.col("lang").alias("part"), "filter_order", "step", "filter").agg(
        total(F.col("ends") > F.col("step")).alias("kept"), total(here).alias("removed"),
        total(fails & (F.col("ends") < F.col("step"))).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(here, "good").alias("good_lost"), total(here, "toxic").alias("toxic_lost"))
    return table.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """``filter_interactions`` of all documents."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
