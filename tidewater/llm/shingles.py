"""Documents as sets of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidewater.llm.words import WordSpans, letters

WORDS = 5
_TABLE = letters(set(range(256)) - {0x20, *range(0x09, 0x0E)})


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(spans: WordSpans) -> np.ndarray:
    """A 64-bit hash of each word, taken eight bytes at a time."""
    hashes = _mixed(spans.sizes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    words, begin = np.arange(len(hashes)), 0
    while len(words):
        hashes[words] = _mixed(hashes[words] * np.uint64(0xD6E8FEB86659FD93) + spans.eight_bytes(begin, words))
        begin += 8
        words = words[spans.sizes[words] > begin]
    return hashes


def shingle_lists(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's runs of five words, and where each text's start.

    Words are parted by ASCII white space and A-Z counts as a-z.  A text of one
    to four words is a single shingle; NULL or a text without words has none.
    """
    spans = WordSpans(texts, _TABLE)
    words = _word_hashes(spans)
    count = np.diff(spans.first)
    runs = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
    for i in range(WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(runs)]
    runs = _mixed(runs)
    sizes = np.where(count >= WORDS, count - WORDS + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    # Runs start in their own text; those that would reach into the next one are left out.
    shingles = np.zeros(bounds[-1], dtype=np.uint64)
    for i in np.flatnonzero(count):
        own = shingles[bounds[i] : bounds[i + 1]]
        first = spans.first[i]
        if count[i] >= WORDS:
            own[:] = runs[first : first + len(own)]
            own.sort()
        else:
            few = int(count[i])
            for word in words[first : spans.first[i + 1]]:
                few = (few * 0xD6E8FEB86659FD93 + int(word)) & 0xFFFFFFFFFFFFFFFF
            own[0] = few
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's sorted distinct shingles."""
    shingles, bounds = shingle_lists(texts)
    return [shingles[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
