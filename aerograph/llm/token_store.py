"""Token ids in word-aligned binary files (Simple-8b).

A 64-bit word holds a selector in its top four bits and, below it, as many ids as
fit at one width: 60 ids of one bit down to two of thirty.  A larger id takes the
escape selector and a word of its own.  Ids are packed in blocks, and the offset
of every block is stored, so a reader can unpack any block, or all of them at
once with one array operation per selector.

A file is a row of chunks.  A chunk has a header (magic, numbers of documents,
ids, blocks and words), then document ids, ids per document, block offsets and
packed words, all little-endian.  Files hold ascending ranges of document ids.
"""

from __future__ import annotations

import os
import struct
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerograph.llm.shared_files import listed, new_file, one_task_each, open_file
from aerograph.llm.text_arrays import slices
from aerograph.llm.word_memo import WordMemo, without
from aerograph.session import Scratch
from aerograph.sources.tables import read_table

# Ids per word for each selector; the width of an id is 60 bits divided by it.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = len(COUNTS) - 1
BLOCK = 256              # ids per block
HEADER = "<4sIQIQ"
MAGIC = b"S8B1"
# White space other than single spaces and line ends between words.
ODD_SPACE = r"\A[ \n]|[ \n]\z|[ \n][ \n]|[\t\v\f\r\x1c-\x1f\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}" \
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
END_ID = 2               # closes every document
NO_ID = -2**63           # stands for a null document id


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed words and the offset of each block's first word."""
    rows = -(-len(ids) // BLOCK)
    bits = np.full((rows, BLOCK + 60), 255, np.uint8)
    padded = np.zeros(rows * BLOCK, np.uint64)
    padded[:len(ids)] = ids
    need = np.searchsorted(np.uint64(1) << np.arange(33, dtype=np.uint64), padded, side="right").astype(np.uint8)
    need[len(ids):] = 255
    bits[:, :BLOCK] = need.reshape(rows, BLOCK)
    # Widest id among the next n, for growing n; the last selector that fits packs the most.
    selector = np.full((rows, BLOCK), ESCAPE, np.uint8)
    widest, reach = bits[:, :BLOCK].copy(), 1
    for k in range(ESCAPE - 1, -1, -1):
        while reach < COUNTS[k]:
            np.maximum(widest, bits[:, reach:reach + BLOCK], out=widest)
            reach += 1
        selector[widest <= WIDTHS[k]] = k
    row, at = np.arange(rows), np.zeros(rows, np.int64)
    size = np.minimum(BLOCK, len(ids) - row * BLOCK)
    starts = []
    while len(row):
        starts.append(row * BLOCK + at)
        at = at + COUNTS[selector[row, at]]
        more = at < size[row]
        row, at = row[more], at[more]
    first = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    chosen = selector.ravel()[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for j in range(60):
        part = np.flatnonzero(COUNTS[chosen] > j)
        if not len(part):
            break
        words[part] |= padded[first[part] + j] << (WIDTHS[chosen[part]] * j).astype(np.uint64)
    return words, np.searchsorted(first, np.arange(rows) * BLOCK)


def unpack(words: np.ndarray) -> np.ndarray:
    """All ids of packed words, of one block or of many."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[chosen])
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint32)
    for k in np.unique(chosen):
        part = np.flatnonzero(chosen == k)
        first, mask = ends[part] - COUNTS[k], np.uint64((1 << int(WIDTHS[k])) - 1)
        for j in range(COUNTS[k]):
            out[first + j] = (words[part] >> np.uint64(WIDTHS[k] * j)) & mask
    return out


class ByteTokenizer:
    """A byte-level vocabulary file, applied by the tokenizers library.

    The library splits texts before every single space that precedes a word, so
    words are encoded once each.  Texts with other white space go to it whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        # Strings of special tokens inside a text get the ids of those tokens.
        self.specials = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.known = WordMemo()

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _new(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words in a row, and how many each has.

        A word of letters is, with its space, one unit of the library, so all of them are
        encoded as one text.  Full stops and commas behind letters are a unit of their own.
        """
        stems = [w.rstrip(".,") for w in new]
        letters = {w: i for i, w in enumerate({w for w in stems if w.isalpha()})}
        found = self.library.encode_batch(["".join(" " + w for w in letters)], add_special_tokens=False)[0]
        stem_ids = np.array(found.ids, np.int32)
        ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(-1, len(letters)), side="right").tolist()
        tails = [w[len(stem):] if stem in letters else " " * (w[:1] != "\n") + w for w, stem in zip(new, stems)]
        kinds = {w: i for i, w in enumerate(set(tails), len(letters) + 1)}
        tail_ids = self._plain(list(kinds))
        ends += (ends[-1] + np.cumsum([0, *map(len, tail_ids)])).tolist()
        pool, ends = np.concatenate([stem_ids, np.array(list(chain(*tail_ids)), np.int32)]), np.array(ends)
        # Each word is a stem, or the empty stretch between stems and tails, and a tail.
        chosen = np.empty(2 * len(new), np.int64)
        chosen[::2] = [letters.get(w, len(letters)) for w in stems]
        chosen[1::2] = [kinds[w] for w in tails]
        first, counts = ends[chosen], np.diff(ends)[chosen]
        to = np.cumsum(counts)
        return pool[np.repeat(first - to + counts, counts) + np.arange(to[-1])], counts[::2] + counts[1::2]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, as the library gives them, each followed by ``END_ID``; and their numbers."""
        # Only single spaces and line ends between words: each word can go by itself.
        odd = pc.match_substring_regex(texts, ODD_SPACE)
        for special in self.specials:
            odd = pc.or_(odd, pc.match_substring(texts, special))
        at = np.flatnonzero(odd.fill_null(False).to_numpy(zero_copy_only=False))
        whole = dict(zip(at.tolist(), texts.take(pa.array(at)).to_pylist()))
        plain = without(texts, pc.or_(odd, pc.equal(texts, "")))
        # The first word comes behind a line end too, as it follows no space.
        plain = pc.binary_join_element_wise("", pc.replace_substring(plain, "\n", " \n"), "\n")
        ids, counts = self.known.encode(pc.split_pattern(plain, " "), self._new)
        # The one id of that line end makes room for the end id.
        ends = np.cumsum(counts)
        ids = np.append(ids[1:], np.int32(END_ID))
        ids[ends[counts > 0] - 1] = END_ID
        if whole or not counts.all():
            parts = np.split(ids, ends)[:-1]
            for i, part in enumerate(parts):
                if not len(part):
                    parts[i] = np.array([END_ID], np.int32)
            for i, found in zip(whole, self._plain(list(whole.values()))):
                parts[i] = np.array([*found, END_ID], np.int32)
            ids, counts = np.concatenate(parts), np.array([len(x) for x in parts], np.int64)
        return ids[:counts.sum()], counts


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per worker, so that words are remembered between tasks."""
    return ByteTokenizer(path)


def write_tokens(docs: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Encode ``docs (doc_id, text)`` into files in ``folder``.

    Returns one row per file: ``part`` (files in order of document id), ``file``, ``n_ids``.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        F.col("doc_id")).sortWithinPartitions("doc_id")

    def run(batches):
        tokenizer, total, out = load_tokenizer(vocabulary), 0, None
        for part in slices(batches, "text"):
            if out is None:
                path, out = new_file(folder, ".s8b")
            ids, counts = tokenizer.encode(part.column("text"))
            words, offsets = pack(ids)
            out.write(struct.pack(HEADER, MAGIC, len(counts), len(ids), len(offsets), len(words)))
            for values in (part.column("doc_id").fill_null(NO_ID).to_numpy(), counts, offsets, words):
                out.write(values.astype("<u8" if values.dtype == np.uint64 else "<i8").tobytes())
            total += len(ids)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()),
                                              "file": [path], "n_ids": pa.array([total], pa.int64())})

    return listed(ordered.mapInArrow(run, "part long, file string, n_ids long"), "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files that ``write_tokens`` lists.

    ``start`` is the number of ids of all documents before it.
    """
    # One row per file, so the running sum is over a short table.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches):
        for batch in batches:
            for path, start in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                with open_file(path) as source:
                    while head := source.read(struct.calcsize(HEADER)):
                        magic, n_docs, n_ids, n_blocks, n_words = struct.unpack(HEADER, head)
                        if magic != MAGIC:
                            raise ValueError(f"{path} is damaged")
                        docs, counts, _, words = (np.frombuffer(source.read(8 * n), kind) for n, kind in (
                            (n_docs, "<i8"), (n_docs, "<i8"), (n_blocks, "<i8"), (n_words, "<u8")))
                        ids = unpack(words).astype("<u4", copy=False)
                        ends = np.cumsum(counts)
                        sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(docs, mask=docs == NO_ID), pa.array(start + ends - counts), pa.array(counts),
                             pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])
                        start += n_ids

    return one_task_each(placed).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and read them back.

    One row per document; see ``read_tokens``.  Null and empty texts have the end id
    alone.  Repeated rows are written as often as they occur, one after the other.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = Scratch(spark, "token-store").path("ids")
    return read_tokens(write_tokens(read_table(spark, folder, "documents"), target, vocabulary))
