"""How the vocabularies of sources differ within each language.

Every partition folds its documents into stripes: a hash table from term to its document
frequency and its count in each source.  A full table is written out and emptied.  Spark
merges the stripes of a term by key, and each merged stripe gives the term's share of every
divergence.  Nothing else is ever kept by term and source.

The smoothed share of a term in a group of documents, in parts of ``SCALE``, is
``p = 1 + floor(SCALE * (count + 2) / (N + 2 * V))``, with N the group's terms and V the
language's vocabulary.  Two shares diverge by ``floor((p - q)**2 / (p + q))``, a triangular
discrimination.  All of it is integer arithmetic.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerograph.llm.text_arrays import slices
from aerograph.sources.tables import read_table
from aerograph.session import Scratch

MIN_DOCUMENTS = 10           # documents of a language that hold a kept term
TOP_TERMS = 10               # terms reported for each source
SCALE = 10**9
TABLE_BYTES = 100_000_000    # stripes that a task holds before it writes them out
ENTRY_BYTES = 150            # a term with its count in a table
# Letters are A-Z, a-z and all characters beyond ASCII; every other byte ends a term.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
_STRIPES = "lang string, term string, documents long, counts array<struct<source: string, n: long>>"


def _stripes(batches):
    # Terms by (language, source), and by language the documents that hold them.
    counts, documents, size = defaultdict(Counter), defaultdict(Counter), 0
    for part in slices(batches, "text"):
        for lang, source, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms, own, every = text.encode().translate(_TERM_BYTES).split(), counts[lang, source], documents[lang]
            size -= len(own) + len(every)
            own.update(terms)
            every.update(set(terms))
            size += len(own) + len(every)
        if size * ENTRY_BYTES > TABLE_BYTES:
            yield from _written(counts, documents)
            counts, documents, size = defaultdict(Counter), defaultdict(Counter), 0
    yield from _written(counts, documents)


def _written(counts: dict, documents: dict):
    for lang, table in documents.items():
        place = dict(zip(table, range(len(table))))
        sources = [(source, own) for (other, source), own in counts.items() if other == lang]
        rows = np.concatenate([np.fromiter(map(place.__getitem__, own), np.int64, len(own)) for _, own in sources])
        n = np.concatenate([np.fromiter(own.values(), np.int64, len(own)) for _, own in sources])
        names = np.repeat(np.arange(len(sources)), [len(own) for _, own in sources])
        order = np.argsort(rows, kind="stable")
        at = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(table)))]).astype(np.int32)
        cells = pa.StructArray.from_arrays([pa.array([source for source, _ in sources], pa.string()).take(pa.array(names[order])),
                                            pa.array(n[order])], ["source", "n"])
        stripes = pa.RecordBatch.from_arrays(
            [pa.array([lang], pa.string()).take(pa.array(np.zeros(len(table), np.int64))),
             pa.array(list(table), pa.binary()).cast(pa.string()), pa.array(list(table.values()), pa.int64()),
             pa.ListArray.from_arrays(pa.array(at), cells)], names=["lang", "term", "documents", "counts"])
        for a in range(0, len(table), 10_000):
            yield stripes.slice(a, 10_000)


def shares(counts: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """Smoothed shares in parts of ``SCALE``.  Long division by thousands keeps every step within 64 bits."""
    whole = total + 2 * vocabulary
    share, rest = np.zeros(np.broadcast(counts, total).shape, np.int64), counts + 2
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // whole, rest % whole
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _divergences(batches):
    for batch in batches:
        # A batch may hold several languages; each has its own sources.
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(langs)):
            rows = np.flatnonzero(langs == lang)
            sources = batch.column("sources")[rows[0]].as_py()
            step = max(1, 1_000_000 // len(sources))        # bounds memory when there are many sources
            for a in range(0, len(rows), step):
                yield from _of_language(lang, sources, batch.take(pa.array(rows[a:a + step])))


def _of_language(lang: str, sources: list[dict], part: pa.RecordBatch):
    names = [s["source"] for s in sources]
    totals = np.array([s["n"] for s in sources], np.int64)
    terms, stripes = part.column("term").to_pylist(), part.column("counts")
    cells = stripes.flatten()
    counts = np.zeros((len(terms), len(names)), np.int64)
    np.add.at(counts, (np.repeat(np.arange(len(terms)), pc.list_value_length(stripes).to_numpy()),
                       pc.index_in(cells.field("source"), pa.array(names, pa.string())).to_numpy()), cells.field("n").to_numpy())
    vocabulary = part.column("vocabulary")[0].as_py()
    p = shares(counts, totals, vocabulary)
    q = shares(counts.sum(1), totals.sum(), vocabulary)
    for k, name in enumerate(names):
        sums = divergence(p[:, k:k + 1], p).sum(0)
        value = divergence(p[:, k], q)
        over = np.flatnonzero((counts[:, k] > 0) & (p[:, k] > q))
        # No term beyond the first of this part can be among the first of all.
        if len(over) > TOP_TERMS:
            over = over[value[over] >= np.partition(value[over], -TOP_TERMS)[-TOP_TERMS]]
        over = sorted(over.tolist(), key=lambda i: (-value[i], terms[i].encode()))[:TOP_TERMS]
        items = names + [terms[i] for i in over]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(items)), pa.array([name] * len(items)),
             pa.array(["pair"] * len(names) + ["term"] * len(over)), pa.array(items, pa.string()),
             pa.array(np.concatenate([sums, value[over]]).astype(np.int64))],
            names=["lang", "source", "part", "item", "value"])


def source_divergences(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for ``docs (text, lang, source)``.

    Part ``pair`` compares a source with each other source of its language, over all kept
    terms.  Part ``term`` lists the ``TOP_TERMS`` terms that most set the source apart from
    its language.  Ranks start at 1 for the largest value; ties go to the smaller item.
    Null texts, languages and sources count as empty ones.  A source without kept terms
    is compared like any other, and a language without kept terms has only zeros.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "source-divergence")
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # A term has one stripe from each full table, so few meet in a list.
    merged = (docs.mapInArrow(_stripes, _STRIPES).groupBy("lang", "term")
              .agg(F.sum("documents").alias("documents"), F.flatten(F.collect_list("counts")).alias("counts"))
              .where(F.col("documents") >= MIN_DOCUMENTS).select("lang", "term", "counts"))
    merged.write.parquet(path := scratch.path("stripes"))
    merged = spark.read.schema(merged.schema).parquet(path)

    counted = merged.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = (docs.select("lang", "source").distinct().join(counted, ["lang", "source"], "left")
              .select("lang", "source", F.coalesce("n", F.lit(0)).alias("n")))
    sources = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources"))
    sources = sources.join(merged.groupBy("lang").agg(F.count("*").alias("vocabulary")), "lang", "left")
    sources.write.parquet(path := scratch.path("sources"))
    sources = spark.read.schema(sources.schema).parquet(path)

    parts = merged.join(sources, "lang").mapInArrow(
        _divergences, "lang string, source string, part string, item string, value long")
    other = F.explode(F.transform("sources", lambda s: s["source"]))
    none = (sources.select("lang", other.alias("source"), "sources").select("lang", "source", other.alias("item"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    values = (parts.unionByName(none).where("part = 'term' or source != item")
              .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order)).where(f"part = 'pair' or rank <= {TOP_TERMS}")


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """``source_divergences`` of all documents."""
    return source_divergences(read_table(spark, folder, "documents"))
