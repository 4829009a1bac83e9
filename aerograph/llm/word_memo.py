"""Encoding texts word by word, each distinct word once per worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HELD_BYTES = 300_000_000   # estimated size of the remembered words at which a worker starts afresh
WORD_BYTES = 160           # of a word's entry, besides its characters and ids
LONG = 60                  # characters beyond which a word is not remembered, as in text without spaces


def units(texts: pa.Array) -> pa.Array:
    """The words of each text between spaces.  One that starts with a line end follows no space."""
    return pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")


def without(texts: pa.Array, skip: pa.Array) -> pa.Array:
    """``texts`` with a null in place of each one to ``skip``."""
    return texts.take(pa.array(np.arange(len(texts)), mask=skip.fill_null(True).to_numpy(zero_copy_only=False)))


class WordMemo(dict):
    """Numbers words as they are looked up, and keeps the ids of all of them in one array."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1, np.int64)
        self.held = 0

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self.ends) - 1 + len(self.new)
        self.new.append(word)
        return number

    def encode(self, cut: pa.Array,
               encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has; none for a null.

        ``cut`` holds the ``units`` of each text.  ``encode_new`` gives the same as this for new words.
        """
        if self.held > HELD_BYTES:
            self.forget()
        sizes = pc.list_value_length(cut).fill_null(0).to_numpy(zero_copy_only=False)
        coded = cut.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        words = np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        if self.new:
            ids, counts = encode_new(self.new)
            used = self.ends[-1]
            if used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[:used], np.zeros(used + 2 * len(ids), np.int32)])
            self.ids[used:used + len(ids)] = ids
            self.ends = np.concatenate([self.ends, used + np.cumsum(counts)])
            lengths = list(map(len, self.new))
            for word, length in zip(self.new, lengths):
                if length > LONG:
                    del self[word]
            self.held += WORD_BYTES * len(lengths) + 4 * (sum(n for n in lengths if n <= LONG) + len(ids))
            self.new = []
        first = self.ends[words]
        counts = self.ends[words + 1] - first
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(first - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(sizes)])])
