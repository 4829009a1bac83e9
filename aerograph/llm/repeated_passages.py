"""Removal of passages that documents repeat from others, with phrase automata.

A window is ``WINDOW`` consecutive words.  A document loses every word of each window
that also starts in a document with a smaller id.

1. Recurring passages are confirmed.  Of the phrases inside a window, half as long as
   it, the one with the least hash is its anchor; equal windows have equal anchors.  Only
   windows whose anchor occurs in several documents are compared, each by its hash.  A
   window found in several documents belongs to the first of them, and windows that
   follow each other there form one passage.
2. Passages are dealt to shards.  Each shard becomes an Aho-Corasick automaton over word
   numbers.  Its patterns are phrases: the words that up to ``PHRASE + 1`` neighbouring
   windows of a passage have in common.  Where a copy of a text changes a word, all windows
   of its own passage hold that word, and so do the phrases: other copies do not meet them.
3. Documents stream through the shards that hold passages of theirs.  A phrase found is
   extended word by word along the passage, so hashes never decide what is removed.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.llm.text_arrays import Texts, mix, slices
from aerograph.session import Scratch
from aerograph.sources.tables import read_table

WINDOW = 50                  # words of the shortest passage that counts as repeated
PHRASE = WINDOW // 2         # words of an anchor, and of the shortest pattern of an automaton
SHARD_WINDOWS = 300_000      # windows whose passages share an automaton
SHARD_DOCUMENTS = 5_000      # documents that pass one copy of a shard's automaton
_ODD = np.uint64(0x9E3779B97F4A7C15)


def stretches(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, put together from runs of 1, 2, 4, ... words."""
    count = max(len(words) - size + 1, 0)
    whole, done, part, length = np.zeros(count, np.uint64), 0, words, 1
    while count and length <= size:
        if size & length:
            whole = mix(whole * _ODD + part[done:done + count])
            done += length
        part = mix(part[:-length] * _ODD + part[length:])
        length *= 2
    return whole


def least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    length = 1
    while 2 * length <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[:len(values) - size + length], values[size - length:])


def _anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of every window; one array for all texts, with windows across their ends."""
    return least_of(stretches(words, PHRASE), WINDOW - PHRASE + 1) if len(words) >= WINDOW else np.zeros(0, np.uint64)


def _scan(batches):
    for part in slices(batches, "text"):
        texts = Texts(part.column("text"))
        words = texts.word_hashes()
        anchors = _anchors(words).view(np.int64)
        two = [mix(words + np.uint64(k)) * _ODD for k in (1, 2)]
        found, digests = [], []
        for a, b in zip(texts.word_at, texts.word_at[1:]):
            found.append(np.unique(anchors[a:max(b - WINDOW + 1, a)]))
            place = mix(np.arange(b - a, dtype=np.uint64))
            digests.append(b"".join(mix(w[a:b] ^ place).sum().tobytes() for w in two))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("mark"), pa.array(np.diff(texts.word_at)), pa.array(digests, pa.binary()),
             pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "mark", "n_words", "digest", "anchors"])


def _windows(batches):
    for part in slices(batches, "text"):
        texts = Texts(part.column("text"))
        words = texts.word_hashes()
        anchors, keys = _anchors(words).view(np.int64), stretches(words, WINDOW).view(np.int64)
        rows, at = [], []
        for row, (a, b) in enumerate(zip(texts.word_at, texts.word_at[1:])):
            shared = part.column("shared")[row].values.to_numpy()
            here = np.flatnonzero(np.isin(anchors[a:max(b - WINDOW + 1, a)], shared))
            rows.append(np.full(len(here), row))
            at.append(here)
        rows, at = np.concatenate(rows), np.concatenate(at)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[texts.word_at[rows] + at]), part.column("doc_id").take(pa.array(rows)),
             part.column("mark").take(pa.array(rows)), pa.array(at.astype(np.int32))],
            names=["window", "doc_id", "mark", "at"])


def _cut(batches):
    """The passages of each first document: runs of neighbouring windows in ``starts``."""
    for part in slices(batches, "text"):
        owners, passages = [], []
        for owner, text, starts in zip(*(part.column(c) for c in ("doc_id", "text", "starts"))):
            words, starts = text.as_py().encode().split(), np.unique(starts.values.to_numpy())
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                owners.append(owner.as_py())
                passages.append(b" ".join(words[run[0]:run[-1] + WINDOW]).decode())
        yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(passages, pa.string())],
                                         names=["doc_id", "text"])


class Phrases:
    """An automaton over the phrases of passages, each with the document that it comes from."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.passages: list[tuple[int, np.ndarray]] = []
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)

    def add(self, owner: int, words: list[bytes]) -> None:
        passage = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
        windows, step = len(passage) - WINDOW + 1, WINDOW - PHRASE + 1
        for first in range(0, windows, step):
            stop = first + WINDOW
            phrase = tuple(passage[min(first + step, windows) - 1:stop])
            places = self.automaton.get(phrase, None)
            if places is None:
                self.automaton.add_word(phrase, places := [])
            places.append((len(self.passages), stop))
        self.passages.append((owner, np.array(passage, np.uint32)))

    def repeated(self, doc_id: int, words: list[bytes]) -> list[int]:
        """Starts and ends of all stretches of at least a window that an earlier document's passage holds."""
        if self.automaton.kind != ahocorasick.AHOCORASICK:
            self.automaton.make_automaton()
        text = tuple([self.numbers.get(w, 0) for w in words])
        numbers, seen, gone = np.array(text, np.uint32), set(), bytearray(len(text))
        for end, places in self.automaton.iter(text):
            for k, stop in places:
                owner, passage = self.passages[k]
                shift = end + 1 - stop
                a, b = max(shift, 0), min(shift + len(passage), len(text))
                # A passage can add nothing where all words are gone already.
                if owner >= doc_id or gone.find(0, a, b) < 0 or (k, shift) in seen:
                    continue
                # All words that the two have in common at this distance, not only those around the phrase.
                seen.add((k, shift))
                differ = np.flatnonzero(numbers[a:b] != passage[a - shift:b - shift])
                edges = np.concatenate([[-1], differ, [b - a]])
                for i in np.flatnonzero(np.diff(edges) > WINDOW):
                    one, two = a + int(edges[i]) + 1, a + int(edges[i + 1])
                    gone[one:two] = b"\1" * (two - one)
        return np.flatnonzero(np.diff(np.frombuffer(b"\0" + gone + b"\0", np.int8))).tolist()


def _locate(batches):
    """Rows come by shard, its passages before its documents."""
    shard, phrases = None, None
    for part in slices(batches, "text"):
        ids, marks, spans = [], [], []
        for *key, scanned, doc_id, mark, text in zip(*(part.column(c).to_pylist() for c in range(6))):
            if key != shard:
                shard, phrases = key, Phrases()
            words = text.encode().split()
            if not scanned:
                phrases.add(doc_id, words)
            elif found := phrases.repeated(doc_id, words):
                ids.append(doc_id)
                marks.append(mark)
                spans.append(found)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(marks, pa.int64()),
                                          pa.array(spans, pa.list_(pa.int32()))], names=["doc_id", "mark", "spans"])


def _remove(batches):
    for part in slices(batches, "text"):
        counts, removed, texts = [], [], []
        for text, whole, spans in zip(*(part.column(c).to_pylist() for c in ("text", "whole", "spans"))):
            words = text.encode().split()
            gone = np.full(len(words), bool(whole))
            for a, b in zip((spans or [])[::2], (spans or [])[1::2]):
                gone[a:b] = True
            counts.append(len(words))
            removed.append(int(gone.sum()))
            texts.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words).decode())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs (doc_id, text)``.

    ``text`` holds the words that stay, joined by single spaces.  Words are runs of
    characters other than space and \\x09-\\x0D; a null text has none.  Windows are judged on
    the texts as given, not on what is left of them.  Rows that share an id take nothing
    from each other.  A row without an id keeps all its words, and others keep what they
    share with it.  Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeated-passages")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := scratch.path(name))
        return spark.read.schema(df.schema).parquet(path)

    # Rows may share an id; the mark tells their texts apart.
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("mark", F.xxhash64("text"))
    row = ["doc_id", "mark"]
    scanned = keep(docs.mapInArrow(_scan, "doc_id long, mark long, n_words long, digest binary, anchors array<long>"),
                   "scanned").where(f"doc_id is not null and n_words >= {WINDOW}")

    # Copies of a whole text need no search.
    copied = (scanned.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("digest", "first"))
    copies = keep(scanned.join(copied, "digest").where("doc_id > first").select(*row).distinct(), "copies")

    anchors = (scanned.join(copies, row, "left_anti").select(*row, F.explode("anchors").alias("anchor")))
    recurring = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                 .where("first < last").select("anchor"))
    shared = anchors.join(recurring, "anchor").groupBy(*row).agg(F.collect_set("anchor").alias("shared"))
    # The two joins that move all texts have the same plan at every size.
    suspects = keep(docs.join(shared.hint("merge"), row), "suspects")

    windows = keep(suspects.mapInArrow(_windows, "window long, doc_id long, mark long, at int"), "windows")
    owned = keep(windows.groupBy("window").agg(F.min(F.struct("doc_id", "mark", "at")).alias("first"),
                                               F.max("doc_id").alias("last"))
                 .where("first.doc_id < last").select("window", "first.*"), "owned")
    shards = 1 + owned.count() // SHARD_WINDOWS
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards))

    passages = (suspects.join(owned.groupBy(*row).agg(F.collect_list("at").alias("starts")), row)
                .mapInArrow(_cut, "doc_id long, text string").withColumn("shard", shard))
    routes = keep(windows.join(owned.select("window", F.col("doc_id").alias("first"), shard.alias("shard")), "window")
                  .where("doc_id > first").select("shard", *row).distinct(), "routes")
    # A shard that many documents need is copied, so that no task gets them all.
    copies_of = routes.groupBy("shard").agg((1 + F.floor(F.count("*") / SHARD_DOCUMENTS)).alias("n"))
    lists = passages.join(copies_of, "shard").select(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("copy"), F.lit(False).alias("scanned"),
        "doc_id", F.lit(0).cast("long").alias("mark"), "text")
    scans = (routes.join(copies_of, "shard").join(suspects, row)
             .select("shard", F.pmod(F.xxhash64(*row), "n").alias("copy"), F.lit(True).alias("scanned"), *row, "text"))
    found = (lists.unionByName(scans).repartition("shard", "copy").sortWithinPartitions("shard", "copy", "scanned")
             .mapInArrow(_locate, "doc_id long, mark long, spans array<int>"))

    spans = found.groupBy(*row).agg(F.flatten(F.collect_set("spans")).alias("spans"), F.lit(False).alias("whole"))
    gone = keep(spans.unionByName(copies.select(*row, F.lit(None).cast("array<int>").alias("spans"),
                                                F.lit(True).alias("whole"))), "gone")
    return docs.join(gone.hint("merge"), row, "left").mapInArrow(_remove, "doc_id long, n_words long, n_removed long, text string")


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of every document; see ``without_repeats``."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
