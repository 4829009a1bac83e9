"""Near-duplicate documents by order min-hash and banded alignment.

A text is its sequence of five-word windows.  A sketch takes the distinct windows
with the least hashes and keeps them in text order, so two texts share it when they
have the same windows in the same order: a sign of small edit distance.  A window that
a text repeats counts once, as texts with only a repeated phrase in common are not similar.
Texts that share sketches are aligned, and linked if enough windows match along the
alignment and enough distinct ones agree.

Most links are found without comparing all pairs of a bucket.  Every member is first aligned
with one leader only, the member whose sketches are most common: the source of a family
of copies rather than one of them.  Members that are unlike a leader of theirs are dealt anew,
by two sketches at once and then by three.  Such buckets hold closer relatives and have
other leaders.

Two texts may still be similar to each other and not to their leaders.  So members of a bucket
that are not in one class by then are all compared by outline: counts of their windows
that tell most unlike pairs apart and never reject a similar one.  The pairs that are left are
aligned as well.  Classes are the connected components of all links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.llm.text_arrays import Texts, mix, repeats, slices, windows, with_columns
from aerograph.operators.components import connected_components
from aerograph.session import Scratch
from aerograph.sources.tables import read_table

WINDOW = 5               # words per window
SIMILARITY = 0.8         # least share of matching windows of linked texts
SKETCHES = 20            # sketches per text
SAMPLE = 4               # windows per sketch
COMMON = 2               # sketches that texts must share to be aligned
LEVELS = 3               # sketches that make up a bucket of the last level
STRIDES = (1, 3, 7)      # distances between the sketches that make up one bucket
MEMBERS = 2000           # texts that are aligned with one copy of their leader
BINS = 256               # window counts in an outline
BLOCK = 500              # texts of a bucket whose outlines are compared with those of another block at a time
# A pair at the threshold shares one sketch with probability about 0.8 ** SAMPLE = 0.41,
# and fewer than two of the twenty with about 0.0004.
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def sketches(values: np.ndarray) -> np.ndarray:
    """The ``SKETCHES`` keys of one text's distinct windows; none for an empty text."""
    if not len(values):
        return np.zeros(0, np.int64)
    keys = np.arange(SKETCHES, dtype=np.uint64)
    step = max(1, 2_000_000 // len(values))        # bounds memory on very long texts
    for a in range(0, SKETCHES, step):
        order = (values[None, :] ^ _SEEDS[a:a + step, None]) * _SEEDS[a:a + step, None]
        if len(values) > SAMPLE:
            chosen = np.sort(np.argpartition(order, SAMPLE - 1, axis=1)[:, :SAMPLE], axis=1)
        else:
            chosen = np.broadcast_to(np.arange(len(values)), (len(order), len(values)))
        for column in values[chosen].T:
            keys[a:a + step] = mix(keys[a:a + step] ^ column)
    return keys.view(np.int64)


def outlines(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many windows of each text fall into each of ``BINS`` bins, 255 at most."""
    rows = len(at) - 1
    bins = np.repeat(np.arange(rows) * BINS, np.diff(at)) + (mix(found) % np.uint64(BINS)).astype(np.int64)
    return np.minimum(np.bincount(bins, minlength=rows * BINS), 255).astype(np.uint8).reshape(rows, BINS)


def _sketch_texts(texts: Texts, _: pa.Array) -> list:
    words = texts.word_hashes()
    found, at = windows(words, texts.word_at, WINDOW)
    hashed, first = mix(found), repeats(found, at)[0] == 0
    digests, keys = [], []
    place = mix(np.arange(len(words), dtype=np.uint64) - np.repeat(texts.word_at[:-1], np.diff(texts.word_at))
                .astype(np.uint64))
    for a, b, c, d in zip(texts.word_at, texts.word_at[1:], at, at[1:]):
        own = words[a:b] ^ place[a:b]
        digests.append(int(b - a).to_bytes(4, "big") + mix(own).sum().tobytes() + mix(own + np.uint64(7)).sum().tobytes())
        keys.append(sketches(hashed[c:d][first[c:d]]))
    counts = [row.tobytes() for row in outlines(found, at)]
    return [pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(np.diff(at), pa.int64()),
            pa.array(counts, pa.binary())]


def matching_windows(a: np.ndarray, b: np.ndarray) -> int:
    """Most windows of ``a`` and ``b`` that match in order, or 0 if that is too few to link them.

    Linked texts leave few windows unmatched, so matches lie in a band around
    the diagonal.  The alignment keeps one bit per window of ``a`` and updates
    all of them at once for each window of ``b``.
    """
    need = int(np.ceil(SIMILARITY / (1 + SIMILARITY) * (len(a) + len(b)) - 1e-9))
    band = len(a) + len(b) - 2 * need
    if abs(len(a) - len(b)) > band:
        return 0
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    a, b, short = a[head:], b[head:], short - head
    differ = np.flatnonzero(a[len(a) - short:][::-1] != b[len(b) - short:][::-1])
    tail = int(differ[0]) if len(differ) else short
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if head + tail + min(np.isin(a, b).sum(), np.isin(b, a).sum()) < need:
        return 0
    places: dict[int, int] = {}
    for i, value in enumerate(a.tolist()):
        places[value] = places.get(value, 0) | 1 << i
    inside, free = (1 << 2 * band + 1) - 1, (1 << len(a)) - 1
    everything = free
    for j, value in enumerate(b.tolist()):
        if match := places.get(value):
            match &= inside << j - band if j > band else inside >> band - j
            taken = free & match
            free = ((free + taken) | (free - taken)) & everything
    found = head + tail + len(a) - free.bit_count()
    return found if found >= need else 0


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of windows that match along the alignment; 0 if the texts are not similar.

    Repeated windows match often, so the distinct ones must agree as well.
    """
    found = matching_windows(a, b)
    if not found:
        return 0.0
    one, two = np.unique(a), np.unique(b)
    same = np.isin(one, two, assume_unique=True).sum()
    return min(found / (len(a) + len(b) - found), same / (len(one) + len(two) - same))


def compare(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs (a, b)`` of leaders and members whose texts are similar.

    A leader's text comes once, before those of its members.  A leader of very many
    members is copied, so that no task gets them all.
    """
    parts = pairs.groupBy("a").agg((1 + F.floor(F.count("*") / MEMBERS)).alias("parts"))
    leaders = (parts.join(docs.withColumnRenamed("doc_id", "a"), "a")
               .select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                       F.lit(None).cast("long").alias("b"), "text"))
    members = (pairs.join(parts, "a").join(docs.withColumnRenamed("doc_id", "b"), "b")
               .select("a", F.pmod(F.xxhash64("b"), "parts").alias("part"), "b", "text"))

    def run(batches):
        group, leader = None, []
        for part in slices(batches, "text"):
            texts = Texts(part.column("text"))
            found, at = windows(texts.word_hashes(), texts.word_at, WINDOW)
            links = []
            for row, (a, number, b) in enumerate(zip(*(part.column(k).to_pylist() for k in range(3)))):
                own = found[at[row]:at[row + 1]]
                if b is None:
                    # Rows that share an id may have several texts.
                    leader = [*(leader if group == (a, number) else []), own.copy()]
                    group = a, number
                elif any(similarity(one, own) >= SIMILARITY for one in leader):
                    links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return (leaders.unionByName(members).repartition("a", "part").sortWithinPartitions("a", "part", "b")
            .mapInArrow(run, "a long, b long"))


def bucket_keys(level: int) -> Column:
    """The buckets of a text: its ``keys``, or hashes of ``level`` of them at a time."""
    if level == 1:
        return F.col("keys")
    return F.array(*[F.xxhash64(F.lit(stride), *[F.get("keys", F.lit((i + k * stride) % SKETCHES)) for k in range(level)])
                     for i in range(SKETCHES) for stride in STRIDES])


def leader_pairs(members: DataFrame) -> DataFrame:
    """``(key, a, b)``: each bucket's leader a with every other member b of ``members (key, id)``."""
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(shared, "key")
    common = members.groupBy("id").agg(F.sum("n").alias("common"))
    leaders = (members.join(common, "id").groupBy("key")
               .agg(F.max(F.struct("common", (-F.col("id")).alias("least"))).alias("top"))
               .select("key", (-F.col("top.least")).alias("a")))
    return members.join(leaders, "key").where("a != id").select("key", "a", F.col("id").alias("b"))


def possible_pairs(group: pa.Table) -> pa.Table:
    """``(a, b)``: texts of a bucket that may be similar and are not in one class.

    The rows are one block of the bucket, or two whose texts are compared with each other.
    Bins that differ by more than linked texts may leave unmatched rule a pair out.
    """
    group = group.sort_by("size")
    ids, classes, size, block = (group.column(name).to_numpy() for name in ("id", "class", "size", "block"))
    counts = np.frombuffer(b"".join(group.column("outline").to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)
    keys = group.column("keys").combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES)
    one_block = block.min() == block.max()
    ends = np.searchsorted(size, size / SIMILARITY + 1e-9, "right")
    found = []
    for i, end in enumerate(ends):
        others = np.arange(i + 1, end)
        others = others[(classes[i + 1:end] != classes[i]) & (one_block | (block[i + 1:end] != block[i]))]
        others = others[(keys[others] == keys[i]).sum(axis=1) >= COMMON]
        both = size[others] + size[i]
        unmatched = both - 2 * np.ceil(SIMILARITY / (1 + SIMILARITY) * both - 1e-9)
        others = others[np.abs(counts[others] - counts[i]).sum(axis=1) <= unmatched]
        found += [(min(ids[i], b), max(ids[i], b)) for b in ids[others]]
    return pa.table([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def pairs_between_classes(led: DataFrame, texts: DataFrame) -> DataFrame:
    """``(a, b)``: all pairs of ``texts (id, class, size, keys, outline)`` that share buckets, are not
    in one class and may be similar; ``led`` has every bucket's leader with each other member.

    Large buckets are cut into blocks, and every two blocks meet in a group of their own.
    """
    classes = texts.select("id", "class")
    mixed = (led.join(classes.toDF("a", "class_a"), "a").join(classes.toDF("b", "class_b"), "b")
             .where("class_a != class_b").select("key").distinct())
    members = led.join(mixed, "key", "left_semi").select("key", F.explode(F.array("a", "b")).alias("id")).distinct()
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = (members.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("key", "id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return (dealt.join(texts, "id").groupBy("key", "low", "high").applyInArrow(possible_pairs, "a long, b long").distinct())


def either_way(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``docs (doc_id, text)``.

    ``class_id`` is the smallest id among all texts connected by links.  Texts
    with the same words are always in one class, so all texts without words, null
    ones included, form a class.  A text of fewer than five words is similar only
    to its exact copies.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "order-minhash")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := scratch.path(name))
        return spark.read.schema(df.schema).parquet(path)

    fields = [T.StructField("digest", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType())),
              T.StructField("size", T.LongType()), T.StructField("outline", T.BinaryType())]
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = keep(with_columns(docs, "text", fields, _sketch_texts).drop("text"), "sketches")
    firsts = keep(sketched.groupBy("digest").agg(F.min("doc_id").alias("first"), *[
        F.any_value(name).alias(name) for name in ("keys", "size", "outline")]), "texts")
    outlined = firsts.where("first is not null and size(keys) > 0").withColumnRenamed("first", "id").drop("digest")
    texts = outlined.select("id", "keys")
    left = texts
    tried = links = spark.createDataFrame([], "a long, b long")
    for level in range(1, LEVELS + 1):
        members = keep(left.select(F.explode(F.array_distinct(bucket_keys(level))).alias("key"), "id"), f"members-{level}")
        led = keep(leader_pairs(members), f"led-{level}")
        if level == 1:
            # The one join that moves all texts; later levels need no others.  It has the same plan at every size.
            some = led.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
            docs = keep(docs.join(some.hint("merge"), "doc_id", "left_semi"), "suspects")
            buckets = led
        # In either order: a pair that was aligned before is not aligned again.
        pairs = led.select("a", "b").distinct().join(either_way(tried), ["a", "b"], "left_anti")
        common = F.size(F.array_intersect("keys", "keys_b"))
        pairs = keep(pairs.join(texts.withColumnRenamed("id", "a"), "a")
                     .join(texts.select(F.col("id").alias("b"), F.col("keys").alias("keys_b")), "b")
                     .where(common >= COMMON).select("a", "b").distinct(), f"pairs-{level}")
        links = links.unionByName(keep(compare(pairs, docs), f"links-{level}"))
        tried = tried.unionByName(pairs)
        if level < LEVELS:
            unlike = led.join(either_way(links), ["a", "b"], "left_anti").select(F.col("b").alias("id")).distinct()
            left = keep(texts.join(unlike, "id", "left_semi"), f"left-{level}")
    known = keep(connected_components(links).select("id", "component"), "known")
    outlined = outlined.join(known, "id", "left").withColumn("class", F.coalesce("component", "id")).drop("component")
    rest = keep(pairs_between_classes(buckets, outlined).join(either_way(tried), ["a", "b"], "left_anti"), "pairs-rest")
    links = known.select(F.col("component").alias("a"), F.col("id").alias("b")).unionByName(keep(compare(rest, docs), "links-rest"))
    classes = connected_components(links).select(F.col("id").alias("first"), "component")
    names = firsts.join(classes, "first", "left").select("digest", F.coalesce("component", "first").alias("class_id"))
    return sketched.join(names, "digest").select("doc_id", "class_id")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, class_id`` of every document; see ``near_duplicate_classes``."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller ``doc_id``.

    Rows that share an id stay or go together; rows without an id stay.
    """
    dropped = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
