"""Words and word windows of Arrow string columns as numpy arrays.

Words are maximal runs of characters other than space and \\x09-\\x0D.  Their
64-bit hashes come from one running polynomial sum over the UTF-8 bytes, so a
whole batch is hashed without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 500_000
_R = np.uint64(0x9E3779B97F4A7C15 | 1)
_R_INV = np.uint64(pow(int(_R), -1, 2**64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    low = np.full(4096, base, np.uint64)
    low[0] = 1
    np.multiply.accumulate(low, out=low)
    high = np.full(n // 4096 + 1, pow(int(base), 4096, 2**64), np.uint64)
    high[0] = 1
    np.multiply.accumulate(high, out=high)
    return np.multiply.outer(high, low).ravel()[:n]


class Texts:
    """One slice of a string column: bytes, word bounds and per-text offsets."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.bytes = data[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        solid = ~SPACES[self.bytes]
        before = np.empty_like(solid)
        after = np.empty_like(solid)
        before[:1], after[-1:] = False, False
        before[1:], after[:-1] = solid[:-1], solid[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(solid))]
        before[edges], after[edges - 1] = False, False
        self.starts = np.flatnonzero(solid & ~before)
        self.ends = np.flatnonzero(solid & ~after) + 1
        #: Position of each text's first word, and the number of all words.
        self.word_at = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def word_hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """Hashes of all words, or of other stretches of bytes."""
        starts, ends = (self.starts, self.ends) if starts is None else (starts, ends)
        n = len(self.bytes) + 1
        total = np.zeros(n, np.uint64)
        np.cumsum((self.bytes.astype(np.uint64) + np.uint64(1)) * _powers(_R, n)[:-1], out=total[1:])
        return mix((total[ends] - total[starts]) * _powers(_R_INV, n)[starts])


def windows(hashes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows per text, and each text's offset among them.

    A text with fewer words, but at least one, gives one window of all its words.
    """
    counts = np.diff(at)
    full = np.maximum(counts - size + 1, 0)
    out_at = np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(full, 1), 0))])
    text = np.repeat(np.arange(len(counts)), np.diff(out_at))
    first = at[text] + np.arange(out_at[-1]) - out_at[text]
    last = at[text + 1]
    value = np.zeros(len(first), np.uint64)
    for k in range(size):
        here = first + k
        inside = here < last
        value = value * _R + np.where(inside, hashes[np.minimum(here, max(len(hashes) - 1, 0))], np.uint64(k)) \
            if len(hashes) else value
    return mix(value), out_at


def repeats(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: how often it came before in its text, and how often it occurs there."""
    text = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at))
    key = values ^ mix(text + np.uint64(1))
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    group = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    earlier, total = np.empty(len(key), np.int64), np.empty(len(key), np.int64)
    earlier[order] = np.arange(len(key)) - first[group] if len(key) else 0
    total[order] = np.diff(np.append(first, len(key)))[group] if len(key) else 0
    return earlier, total


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's part."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[at[1:]] - total[at[:-1]]


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``SLICE_BYTES`` of text, at least one row each."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows] if len(sizes) else []
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns named by position, so that added ones cannot clash, and the new name of each."""
    names = [f"c{i}" for i in range(len(df.columns))]
    return df.toDF(*names), dict(zip(df.columns, names))


def original(rows: DataFrame, df: DataFrame) -> DataFrame:
    """The columns of ``df`` again, from what became of its ``numbered`` rows."""
    return rows.select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(df.columns)])


def with_columns(df: DataFrame, text: str, fields: list[T.StructField], compute) -> DataFrame:
    """Append columns that ``compute(Texts, strings)`` returns as arrays, one per field.

    All columns of ``df`` pass through untouched, so no join is needed to get them back.
    """
    schema = T.StructType([*df.schema.fields, *fields])

    def run(batches):
        for part in slices(batches, text):
            column = part.column(text)
            new = compute(Texts(column), column)
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, new)],
                                             names=[f.name for f in schema.fields])

    return df.mapInArrow(run, schema)
