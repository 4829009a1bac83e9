"""Sub-word encoding and decoding with a vocabulary of pieces.

Texts are cut at spaces into words that start with the marker U+2581.  The best
segmentation of a word is the path of pieces with the greatest sum of log scores
(Viterbi), found over a double-array trie of the pieces' bytes.  Bytes that no
piece covers become byte pieces, so every text decodes to itself.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerograph.llm.text_arrays import Texts, numbered, original, with_columns
from aerograph.llm.word_memo import WordMemo, units, without
from aerograph.sources.tables import read_table

MARKER = "\u2581"
SHORT = 60               # characters of words that are segmented side by side
_remembered: dict[str, WordMemo] = {}


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``value`` of a trie: the child of state s by byte c is
    t = base[s] + c + 1 if check[t] == s; value[t] is the key's number or -1."""
    root: dict = {}
    for key, number in keys.items():
        node = root
        for byte in key:
            node = node.setdefault(byte, {})
        node[-1] = number
    size = 4 * sum(map(len, keys)) + 1024
    base, check, value = (np.full(size, x, np.int32).tolist() for x in (0, -1, -1))
    check[0] = -2
    queue, start, tried = [(0, root)], 1, 0
    for state, node in queue:
        value[state] = node.pop(-1, -1)
        if not node:
            continue
        codes = sorted(byte + 1 for byte in node)
        at = max(start - codes[0], 0)
        while any(check[at + code] != -1 for code in codes):
            at += 1
            tried += 1
        if tried > 32:                       # crowded at the start: search further on
            start, tried = max(start, at), 0
        base[state] = at
        for code in codes:
            check[at + code] = state
            queue.append((at + code, node[code - 1]))
    used = max(i for i, x in enumerate(check) if x != -1) + 257
    return tuple(np.array(x[:used], np.int32) for x in (base, check, value))


class PieceCodec:
    """Encoder and decoder for one vocabulary; small enough to travel with each task."""

    def __init__(self, pieces: list[str], scores: np.ndarray, byte_ids: dict[int, int], usable: np.ndarray, name: str):
        self.name = name
        self.arrays = double_array({p.encode(): i for i, p in enumerate(pieces) if usable[i]})
        self.scores = scores
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.missing = float(scores[usable].min()) - 10.0
        self.outputs = [p.replace(MARKER, " ").encode() if usable[i] else b"" for i, p in enumerate(pieces)]
        for byte, i in byte_ids.items():
            self.outputs[i] = bytes([byte])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "lists"}

    def segment(self, data: bytes) -> list[int]:
        """Piece ids of the best path through ``data``."""
        if "lists" not in self.__dict__:
            self.lists = [*(x.tolist() for x in self.arrays), self.scores.tolist()]
        base, check, value, scores = self.lists
        n = len(data)
        best, source, piece = [0.0] + [-np.inf] * n, [0] * (n + 1), [0] * (n + 1)
        for i in range(n):
            here = best[i]
            if here + self.missing > best[i + 1]:
                best[i + 1], source[i + 1], piece[i + 1] = here + self.missing, i, self.byte_ids[data[i]]
            state = 0
            for j in range(i, n):
                child = base[state] + data[j] + 1
                if check[child] != state:
                    break
                state = child
                found = value[state]
                if found >= 0 and here + scores[found] > best[j + 1]:
                    best[j + 1], source[j + 1], piece[j + 1] = here + scores[found], i, found
        out = []
        while n:
            out.append(piece[n])
            n = source[n]
        return out[::-1]

    def word(self, word: str) -> list[int]:
        """Ids of one of the ``units`` of a text.

        A marker that the text itself holds is written as bytes.
        """
        after_line = word[:1] == "\n"
        first, *others = word[after_line:].split(MARKER)
        ids = [self.byte_ids[10]] if after_line else []
        ids += self.segment(((MARKER if not after_line else "") + first).encode())
        for part in others:
            ids += [self.byte_ids[b] for b in MARKER.encode()] + self.segment(part.encode())
        return ids

    def words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``word`` of many short words without markers, segmented side by side: all ids, and their numbers."""
        base, check, value = self.arrays
        line = np.array([w[:1] == "\n" for w in new])
        raw = [w[1:].encode() if n else (MARKER + w).encode() for w, n in zip(new, line)]
        # Every word has one node more than bytes; the trie is walked from all nodes at once.
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"\xff".join(raw) + b"\xff", np.uint8).astype(np.int64)
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        place = np.arange(len(data)) - np.repeat(starts, sizes + 1)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        state, found, depth = np.zeros(len(at), np.int64), [], 0
        while len(at):
            child = base[state] + data[at + depth] + 1
            alive = check[child] == state
            at, state, depth = at[alive], child[alive], depth + 1
            hit = value[state] >= 0
            found.append((at[hit], np.full(hit.sum(), depth), value[state[hit]]))
            inside = at + depth < len(data)
            at, state = at[inside], state[inside]
        single = np.flatnonzero(data != 0xFF)
        found.append((single, np.ones(len(single), np.int64), np.full(len(single), -1)))
        start, length, piece = map(np.concatenate, zip(*found))
        # Edges by their distance from the word's start, then by length, single bytes first:
        # each step below has at most one edge per node.
        step = (place[start] * 256 + np.where(piece >= 0, length, 0)).astype(np.uint16)
        order = np.argsort(step, kind="stable")
        start, length, piece = start[order], length[order], piece[order]
        score = np.where(piece >= 0, self.scores[piece], self.missing)
        cuts = np.concatenate([[0], np.cumsum(np.unique(step, return_counts=True)[1])])
        best, taken, back = np.full(len(data), -np.inf), np.zeros(len(data), np.int32), np.zeros(len(data), np.int64)
        best[starts] = 0.0
        for a, b in zip(cuts, cuts[1:]):
            end, total = start[a:b] + length[a:b], best[start[a:b]] + score[a:b]
            better = total > best[end]
            end = end[better]
            best[end], taken[end], back[end] = total[better], piece[a:b][better], length[a:b][better]
        taken = np.where(taken >= 0, taken, np.array(self.byte_ids, np.int32)[np.roll(data, 1) & 0xFF])
        owner, node, steps = np.arange(len(raw)), ends, []
        while True:
            open_ = node > starts[owner]
            owner, node = owner[open_], node[open_]
            if not len(owner):
                break
            steps.append((owner, taken[node]))
            node = node - back[node]
        counts = line + sum((np.bincount(o, minlength=len(raw)) for o, _ in steps), np.zeros(len(raw), np.int64))
        last = np.cumsum(counts)
        ids = np.full(counts.sum(), self.byte_ids[10], np.int32)       # stays where a word starts with a line end
        for k, (who, which) in enumerate(steps):
            ids[last[who] - 1 - k] = which
        return ids, counts

    def new_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = self.words([w if len(w) <= SHORT and MARKER not in w else "" for w in new])
        others = {i: self.word(w) for i, w in enumerate(new) if len(w) > SHORT or MARKER in w}
        if others:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            parts = [np.array(others[i], np.int32) if i in others else part for i, part in enumerate(parts)]
            ids, counts = np.concatenate(parts), np.array([len(x) for x in parts])
        return ids, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts in a row, and how many each has; none for an empty one."""
        some = without(texts, pc.equal(texts, ""))
        return _remembered.setdefault(self.name, WordMemo()).encode(units(some), self.new_words)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.outputs.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=4)
def load_codec(path: str) -> PieceCodec:
    """Read a SentencePiece model file.

    The log scores of a unigram model are used as they are.  A merge-based model has
    the rank of each piece in their place; Zipf's law turns rank r into -ln(r + 2).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(n)]
    usable = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
                       for i in range(n)])
    scores = np.array([model.get_score(i) for i in range(n)])
    if np.all(scores[usable] == np.round(scores[usable])):
        scores = -np.log(np.maximum(-scores, 0) + 2)
    return PieceCodec(pieces, scores, {int(pieces[i][1:-1], 16): i for i in range(n) if model.is_byte(i)}, usable, path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(rows: DataFrame, text: str, codec: PieceCodec, decode: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and with ``decode`` the text ``decoded`` from the ids."""
    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType())]
    if decode:
        fields.append(T.StructField("decoded", T.StringType()))

    def compute(_: Texts, column: pa.Array) -> list:
        ids, counts = codec.encode(column)
        ends = np.concatenate([[0], np.cumsum(counts)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
        return [lists, counts, *([[codec.decode(ids[a:b]) for a, b in zip(ends, ends[1:])]] if decode else [])]

    return with_columns(rows, text, fields, compute)


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, token_ids, decoded`` of every document.

    Null and empty texts have no ids and decode to an empty text; every other text
    decodes to itself.  Repeated rows are all returned.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (encode_texts(docs, "text", load_codec(model or default_model()), decode=True)
            .select("doc_id", "n_tokens", "token_ids", "decoded"))


def with_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` (``text`` and any others) with ``token_ids`` and ``n_tokens``.

    Columns that already have one of these names keep it; the new one then gets underscores.
    """
    rows, back = numbered(docs)
    encoded = encode_texts(rows, back["text"], load_codec(model or default_model()))
    taken, names = {c.lower() for c in docs.columns}, []
    for name in ("token_ids", "n_tokens"):
        names.append(name)
        while names[-1] in taken:
            names[-1] += "_"
    old = original(encoded, docs).columns
    return encoded.toDF(*old, *names)
