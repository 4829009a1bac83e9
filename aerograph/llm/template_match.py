"""Benchmark decontamination by templates.

A text becomes a template when numbers, names and units are replaced by typed
placeholders.  Windows of eight template words are hash-joined with those of the
benchmark, so a question is found even when its numbers and names were changed.
Windows also match word for word, whatever their case (of Latin letters).
A match with other values counts only if each replaced word becomes the same new
word throughout that stretch.  Different words may become one, as small numbers
often coincide.  Where a word has several replacements, only the windows with the
one that most windows hold count, or those that match word for word if they are more.

A fixed-size bitmap of the benchmark's window hashes travels to every task and
keeps nearly all other windows of the corpus out of the join.  A larger benchmark
makes it less selective, but never changes the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.llm.text_arrays import Texts, mix, slices, sums, windows
from aerograph.sources.tables import read_table

WINDOW = 8               # template words per window
LITERALS = 4             # windows with fewer plain words are compared only word for word
COVERED = 0.5            # share of an item's windows that makes a document contaminated
RUN = 13                 # words of an item in a row, word for word, that do so as well
FILTER_BITS = 24         # the bitmap has 2 ** FILTER_BITS bits
# Units of measure and currency that follow a number.
UNITS = """% percent mm cm m km mg g kg t ml l s h min sec seconds minutes hours days weeks months years
 inch inches feet ft miles mile yards pounds lb lbs ounces oz litres liters metres meters kilometres kilometers
 grams kilograms dollars dollar cents euros euro $ € £ degrees watts volts stunden tage jahre heures jours
 horas días años""".split()

_PUNCTUATION, _DIGITS, _CAPITALS = (np.zeros(256, bool) for _ in range(3))
_PUNCTUATION[list(b".,;:!?\"'()[]{}*&$%#|-_")] = True
_DIGITS[48:58] = True
_CAPITALS[65:91] = True
_NUMBER, _NAME, _UNIT = mix(np.array([11, 12, 13], np.uint64))


def _hash_words(words: list[str]) -> np.ndarray:
    return np.sort(Texts(pa.array([" ".join(words)])).word_hashes())


_UNIT_HASHES = _hash_words(UNITS)


def templates(texts: Texts) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Words without case and outer punctuation; for templates, then for plain words, the keys of
    all windows and which to use; and each text's offset among the windows."""
    data, starts, ends = texts.bytes, texts.starts.copy(), texts.ends.copy()
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    capital = _CAPITALS[data] | latin
    texts.bytes = np.where(capital, data + np.uint8(32), data)
    if not len(starts):
        return texts.word_hashes(), [], np.zeros(len(texts) + 1, np.int64)
    whole = texts.word_hashes()
    for _ in range(3):
        starts += _PUNCTUATION[data[starts]] & (ends - starts > 1)
        ends -= _PUNCTUATION[data[ends - 1]] & (ends - starts > 1)
    words = texts.word_hashes(starts, ends)
    # One capital letter, at the start, makes a name; a word in capitals is plain.
    capitals, digits = (np.concatenate([[0], np.cumsum(x)]) for x in (capital, _DIGITS[data]))
    second = np.minimum(starts + 1 + latin[np.minimum(starts + 1, len(data) - 1)], ends)
    name = (capitals[second] > capitals[starts]) & (capitals[ends] == capitals[second])
    number = digits[ends] > digits[starts]
    unit = np.isin(words, _UNIT_HASHES) | np.isin(whole, _UNIT_HASHES)
    unit[1:] &= number[:-1]
    unit[0] = False
    template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, words)))
    keys, at = windows(template, texts.word_at, WINDOW)
    plain = np.concatenate([[0], np.cumsum(~(number | unit | name))])
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    first = texts.word_at[text] + np.arange(len(keys)) - at[text]
    literals = plain[np.minimum(first + WINDOW, texts.word_at[text + 1])] - plain[first]
    return words, [(keys, literals >= LITERALS),
                   (windows(words, texts.word_at, WINDOW)[0], np.ones(len(keys), bool))], at


def short_windows(words: np.ndarray, word_at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and keys of all windows of ``size`` words, each keyed like a text of its own."""
    text_end = np.repeat(word_at[1:], np.diff(word_at))
    first = np.flatnonzero(np.arange(len(words)) + size <= text_end)
    flat = words[(first[:, None] + np.arange(size)).ravel()]
    return first, windows(flat, np.arange(len(first) + 1) * size, WINDOW)[0]


def window_table(rows: DataFrame, key: str, text: str, bitmap: np.ndarray | None = None,
                 short: tuple[int, ...] = ()) -> DataFrame:
    """``(id, at, n, free, n_free, window, words)``: windows of each text that the bitmap may hold.

    ``at`` is the window's position, ``n`` the number of windows of the text.  ``free`` tells
    whether the window can match with other values, ``n_free`` how many of the text can.
    Windows of the ``short`` sizes are added, once for each text that has them.
    """
    def run(batches):
        for part in slices(batches, text):
            texts = Texts(part.column(text))
            words, kinds, at = templates(texts)
            free = kinds[0][1] if kinds else np.zeros(0, bool)
            n_free = sums(free, at)
            for keys, usable in kinds:
                if bitmap is not None:
                    usable = usable & bitmap[keys >> np.uint64(64 - FILTER_BITS)]
                hit = np.flatnonzero(usable)
                owner = np.searchsorted(at, hit, side="right") - 1
                place = hit - at[owner]
                first = texts.word_at[owner] + place
                yield table(part.column(key), words, owner, place, first, np.minimum(WINDOW, texts.word_at[owner + 1] - first),
                            keys[hit], np.diff(at)[owner], free[hit], n_free[owner])
            for size in short:
                first, keys = short_windows(words, texts.word_at, size)
                hit = np.flatnonzero(bitmap[keys >> np.uint64(64 - FILTER_BITS)])
                owner = np.searchsorted(texts.word_at, first[hit], side="right") - 1
                once = np.unique(keys[hit] ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
                first, keys, owner = first[hit][once], keys[hit][once], owner[once]
                none = np.zeros(len(once), np.int64)
                yield table(part.column(key), words, owner, first - texts.word_at[owner], first, none + size, keys,
                            none, none.astype(bool), none)

    def table(ids, words, owner, place, first, size, keys, n, free, n_free) -> pa.RecordBatch:
        ends = np.concatenate([[0], np.cumsum(size)])
        flat = np.repeat(first - ends[:-1], size) + np.arange(ends[-1])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[flat].view(np.int64)))
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(owner)), pa.array(place), pa.array(n), pa.array(free), pa.array(n_free),
             pa.array(keys.view(np.int64)), lists], names=["id", "at", "n", "free", "n_free", "window", "words"])

    return rows.select(F.col(key).cast("long").alias(key), text).mapInArrow(
        run, "id long, at long, n long, free boolean, n_free long, window long, words array<long>")


def bitmap_of(spark: SparkSession, benchmark: DataFrame) -> np.ndarray:
    """Which leading ``FILTER_BITS`` bits occur among the window hashes of the benchmark.

    Spark merges the bits; at most ``2 ** FILTER_BITS / 64`` numbers reach the driver.
    """
    bit = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    groups = benchmark.select(F.shiftright(bit, 6).alias("block"), F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(window, {64 - FILTER_BITS}) & 63 as int))").alias("bits"))
    found = groups.groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    blocks = np.zeros(2 ** FILTER_BITS // 64, np.int64)
    blocks[found["block"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return np.unpackbits(blocks.astype("<i8").view(np.uint8), bitorder="little").astype(bool)


def consistent(found: Column) -> Column:
    """The windows of one stretch, ``(item_at, slots (theirs, words))`` each, without those that replace
    a word otherwise than most windows do."""
    def named(value: Column, result) -> Column:
        # The one-element array names the value, so that it is computed once.
        return F.transform(F.array(value), result)[0]

    def without_losers(slots: Column) -> Column:
        rivals = F.filter(slots, lambda s: F.size(F.filter(slots, lambda t: t["theirs"] == s["theirs"])) > 1)
        counted = F.transform(rivals, lambda s: F.struct(
            F.size(F.filter(found, lambda w: F.array_contains(w["slots"], s))).alias("n"), s.alias("slot")))
        return named(counted, lambda all_: named(
            F.transform(F.filter(all_, lambda s: F.exists(
                all_, lambda t: (t["slot"]["theirs"] == s["slot"]["theirs"]) & (t > s))), lambda s: s["slot"]),
            lambda lost: F.filter(found, lambda w: ~F.arrays_overlap(w["slots"], lost))))

    return named(F.array_distinct(F.flatten(found["slots"])), lambda slots: F.when(
        F.size(F.array_distinct(slots["theirs"])) == F.size(slots), found).otherwise(without_losers(slots)))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, covered)``: documents that hold a benchmark item, perhaps with other values.

    A document holds an item if it has ``COVERED`` of its windows, or of those that can
    match with other values, or ``RUN`` of its words in a row.  ``covered`` is the larger
    share.  Null and empty texts hold and are held by nothing.  An item of fewer
    than ``WINDOW`` words is found word for word.  Repeated rows count once.
    """
    spark = docs.sparkSession
    items = window_table(benchmark, "item_id", "text")
    short = items.select(F.size("words").alias("size")).where(F.col("size") < WINDOW).distinct().collect()
    found = window_table(docs, "doc_id", "text", bitmap_of(spark, items), tuple(r.size for r in short))
    items = items.select("window", F.col("id").alias("item_id"), F.col("at").alias("item_at"), "n",
                         "free", "n_free",
                         F.col("words").alias("theirs"))
    matches = (found.select("window", F.col("id").alias("doc_id"), "at", "words").join(items, "window")
               .groupBy("doc_id", "item_id", "n", "n_free", (F.col("at") - F.col("item_at")).alias("shift"))
               .agg(F.collect_set(F.struct("item_at", "free", F.arrays_zip("theirs", "words").alias("slots"))).alias("found"))
               .withColumn("equal", F.filter("found", lambda w: F.forall(w["slots"], lambda s: s["theirs"] == s["words"])))
               .withColumn("places", consistent(F.col("found")))
               .withColumn("places", F.when(F.size("equal") > F.size("places"), F.col("equal")).otherwise(F.col("places")))
               .select("doc_id", "item_id", "n", "n_free", F.transform("places", lambda w: w.dropFields("slots")).alias("places"),
                       in_a_row(F.col("equal")["item_at"]).alias("run")))
    places = F.array_distinct(F.flatten(F.collect_set("places")))
    covered = F.greatest(F.size("places") / F.col("n"),
                         F.size(F.filter("places", lambda w: w["free"])) / F.greatest("n_free", F.lit(1)))
    return (matches.groupBy("doc_id", "item_id", "n", "n_free").agg(places.alias("places"), F.max("run").alias("run"))
            .withColumn("covered", covered).where((F.col("covered") >= COVERED) | F.col("run"))
            .select("doc_id", "item_id", "covered"))


def in_a_row(places: Column) -> Column:
    """Whether windows at ``places`` cover ``RUN`` words without a gap."""
    more = RUN - WINDOW
    places = F.array_sort(places)
    ends = F.zip_with(places, F.slice(places, more + 1, F.greatest(F.size(places), F.lit(1))), lambda a, b: b - a == more)
    return F.exists(ends, lambda x: F.coalesce(x, F.lit(False)))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds; see ``contaminated``."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and any others) that hold no benchmark item."""
    leaks = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
