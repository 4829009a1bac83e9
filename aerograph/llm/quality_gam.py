"""Quality classifier: an additive model with pairwise interactions.

Every feature has a lookup table over its bins, and the strongest pairs of
features have one over coarser bins.  Boosting visits the tables in turn and
adds a shallow tree, shrunk by the learning rate, to one of them.  A score is the
logistic of a sum of looked-up values, so scoring is one vectorised addition per
table.  The model is fitted on a bounded sample of labelled texts, and scores
whole texts in place.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.llm.text_arrays import SPACES, Texts, numbered, original, repeats, sums, windows, with_columns
from aerograph.sources.tables import read_table

TRAINING_ROWS = 20_000   # most labelled texts that a fit uses
ACCEPT = 0.7             # least score of a text that is predicted to be good
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 60, 8
RATE, RIDGE = 0.1, 2.0

# Byte classes whose share of a text is a feature.
CLASSES = {
    "symbols": b"#*$%&|<>{}[]\\/=+_^~@",
    "capitals": bytes(range(65, 91)),
    "digits": bytes(range(48, 58)),
    "sentence marks": b".,;:?'\"()-",
    "exclamations": b"!",
    "other scripts": bytes(range(128, 256)),
}
FEATURES = [*CLASSES, "words", "word length", "longest word", "short words", "distinct words",
            "repeated phrases", "words per line"]


def features(texts: Texts) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero for a text without words."""
    size = np.maximum(texts.per_text(~SPACES[texts.bytes]), 1)
    columns = []
    for members in CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns.append(texts.per_text(table[texts.bytes]) / size)
    counts, at = np.diff(texts.word_at), texts.word_at
    words, length = np.maximum(counts, 1), texts.ends - texts.starts
    longest = np.zeros(len(texts))
    if len(length):
        longest[counts > 0] = np.maximum.reduceat(length, at[:-1][counts > 0])
    hashes = texts.word_hashes()
    phrases, phrases_at = windows(hashes, at, 3)
    columns += [np.log1p(counts), size / words * (counts > 0), np.log1p(longest), sums(length <= 3, at) / words,
                sums(repeats(hashes, at)[0] == 0, at) / words,
                sums(repeats(phrases, phrases_at)[0] > 0, phrases_at) / words,
                np.log1p(counts / (1 + texts.per_text(texts.bytes == 10)))]
    return np.stack(columns, axis=1).astype(np.float64)


def _cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Best gain and place to cut a row of bins in two; no gain if there is one bin."""
    if len(gradient) < 2:
        return 0.0, 0
    g, h = np.cumsum(gradient), np.cumsum(weight)
    left, right = g[:-1] ** 2 / (h[:-1] + RIDGE), (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + RIDGE)
    gain = left + right - g[-1] ** 2 / (h[-1] + RIDGE)
    best = int(np.argmax(gain))
    return float(gain[best]), best + 1


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> float:
    return RATE * gradient.sum() / (weight.sum() + RIDGE)


def _line_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values, per bin, of a tree with up to four leaves over one feature."""
    step = np.zeros(len(gradient))
    _, middle = _cut(gradient, weight)
    for a, b in ((0, middle), (middle, len(gradient))):
        _, inner = _cut(gradient[a:b], weight[a:b])
        for c, d in ((a, a + inner), (a + inner, b)):
            if c < d:
                step[c:d] = _leaf(gradient[c:d], weight[c:d])
    return step


def _square_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and cell values of a tree that cuts one feature, then each side by the other."""
    best, step = -1.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        gain, parts = 0.0, []
        for side in (slice(0, cut), slice(cut, None)):
            g, h = gradient[side], weight[side]
            _, inner = _cut(g.sum(0), h.sum(0))
            for part in (slice(0, inner), slice(inner, None)):
                gain += g[:, part].sum() ** 2 / (h[:, part].sum() + RIDGE)
                parts.append((side, part, _leaf(g[:, part], h[:, part])))
        if gain > best:
            best, step = gain, np.zeros_like(gradient)
            for side, part, value in parts:
                step[side, part] = value
    return best - gradient.sum() ** 2 / (weight.sum() + RIDGE), step


@dataclass
class QualityModel:
    """Bin edges and lookup tables; a few thousand numbers at any number of texts."""

    base: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    lines: list[np.ndarray]
    squares: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row of ``features`` is of a good text."""
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.lines):
            total += table[np.searchsorted(self.edges[k], x[:, k])]
        for (i, j), table in self.squares.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i]), np.searchsorted(self.coarse[j], x[:, j])]
        return 1 / (1 + np.exp(-total))


def fit_tables(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit by cyclic boosting; with labels of one kind or none, a constant near their share."""
    rate = (y.sum() + 1) / (len(y) + 2)
    def cuts(n: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]

    edges, coarse = cuts(BINS), cuts(PAIR_BINS)
    model = QualityModel(float(np.log(rate / (1 - rate))), edges, coarse, [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    fine = [np.searchsorted(e, c) for e, c in zip(edges, x.T)]
    rough = [np.searchsorted(e, c) for e, c in zip(coarse, x.T)]
    total = np.full(len(y), model.base)

    def histograms(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(place, y - p, size), np.bincount(place, p * (1 - p), size)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.lines):
            step = _line_tree(*histograms(fine[k], len(table)))
            table += step
            total += step[fine[k]]
    shapes = {(i, j): (len(coarse[i]) + 1, len(coarse[j]) + 1) for i, j in combinations(range(x.shape[1]), 2)}
    places = {p: rough[p[0]] * shapes[p][1] + rough[p[1]] for p in shapes}

    def grids(p: tuple[int, int]) -> list[np.ndarray]:
        return [h.reshape(shapes[p]) for h in histograms(places[p], shapes[p][0] * shapes[p][1])]

    gains = {p: _square_tree(*grids(p))[0] for p in shapes}
    for p in sorted(gains, key=lambda p: (-gains[p], p))[:PAIRS]:
        model.squares[p] = np.zeros(shapes[p])
    for _ in range(PAIR_ROUNDS):
        for p, table in model.squares.items():
            _, step = _square_tree(*grids(p))
            table += step
            total += step.ravel()[places[p]]
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by id, that no fit sees."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``docs (doc_id, text)`` with a known ``labels.quality``, outside the held-out quarter.

    At most ``TRAINING_ROWS`` labels are used, chosen by a hash of their id.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    # A broadcast of at most TRAINING_ROWS pairs of numbers.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = with_columns(known, "text", [T.StructField("x", T.ArrayType(T.DoubleType()))],
                            lambda texts, _: [features(texts).tolist()])
    rows = measured.drop("text").dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    x = np.array(rows["x"].tolist(), dtype=np.float64).reshape(-1, len(FEATURES))
    return fit_tables(x, rows["quality"].to_numpy(np.float64))


def score_texts(rows: DataFrame, text: str, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, null texts count as empty) and ``predicted`` (1 from ``ACCEPT`` on)."""
    def compute(texts: Texts, _: pa.Array) -> list[np.ndarray]:
        score = model.score(features(texts))
        return [score, (score >= ACCEPT).astype(np.int32)]

    return with_columns(rows, text, [T.StructField("score", T.DoubleType()),
                                     T.StructField("predicted", T.IntegerType())], compute)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, learnt from the labels table.

    Labels, language, source and id never enter a score.  Repeated rows get the same
    score; without any labels every score is 0.5.
    """
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels"))
    return (score_texts(docs.select("doc_id", "text"), "text", model)
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` (``text`` and any others) that the model predicts to be good."""
    rows, back = numbered(docs)
    return original(score_texts(rows, back["text"], model).where("predicted = 1"), docs)
