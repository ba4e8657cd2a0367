"""Words of many texts at once, found in their bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def letters(word_bytes: set[int]) -> np.ndarray:
    """A table that maps A-Z to a-z and every byte outside ``word_bytes`` to a space."""
    table = np.full(256, 0x20, dtype=np.uint8)
    for byte in word_bytes:
        table[byte] = byte + 0x20 if 0x41 <= byte <= 0x5A else byte
    return table


class WordSpans:
    """Where the words of a batch of texts stand in ``plain``, their rewritten bytes.

    ``starts`` and ``sizes`` are of all words in order; ``first`` has the number of
    each text's first word, and the end.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        held = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
        self.plain, edges = table[held], offsets - offsets[0]
        inside = np.concatenate([[False], self.plain != 0x20, [False]])
        cut = np.zeros(len(self.plain) + 1, dtype=bool)  # a text also ends a word
        cut[edges] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        self.sizes = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1 - self.starts
        self.first = np.searchsorted(self.starts, edges)
        padded = np.concatenate([self.plain, np.zeros(16, np.uint8)])
        self._eight = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded.data, strides=(1,))

    def eight_bytes(self, begin: int, words: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Up to eight bytes of each word from ``begin`` on, as one number; zero past its end."""
        sizes = np.clip(self.sizes[words] - begin, 0, 8)
        return self._eight[self.starts[words] + np.where(sizes > 0, begin, 0)] & _MASKS[sizes]
