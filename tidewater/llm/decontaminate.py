"""Benchmark passages inside documents, also when lightly edited.

A passage of m characters that was changed by at most e edits still shares at
least ``m + 1 - q - q * e`` character q-grams with its source (the q-gram
lemma), and all of them lie within e of one diagonal: position in the document
minus position in the passage.  Shared q-grams are therefore counted per band
of 2e diagonals, with bands overlapping by half so that some band holds them
all.  Bands that reach the bound are verified by a banded alignment, which
accepts exactly the stretches within the edit budget.

Excerpts count as well.  So each item is searched for whole and in overlapping
pieces of ``PIECE_CHARS`` characters, and neighbouring pieces that a document
holds in a row are reported as one place.  Items too short to tell an edit from
another text must stand in a document exactly, as whole words.

Documents stay where they are: the benchmark is small, travels to every task,
and nothing is shuffled.  A benchmark over ``BLOCK_CHARS`` characters is taken
in blocks of that size, one pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Q = 12
#: Edits allowed per hundred characters of a passage.
EDITS_PER_100 = 6
#: Items shorter than this are found only where they stand unchanged.
MIN_CHARS = 40
#: An excerpt of ``PIECE_CHARS + PIECE_STEP`` characters holds a whole piece wherever it begins.
PIECE_CHARS, PIECE_STEP = 80, 40
#: The index of a block takes about 160 bytes of memory a character.
BLOCK_CHARS = 2_000_000
_TABLE_BITS = 22
_FOUND = "doc_id long, item_id long, start long, end long, edits int"


def normalised(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits as code points, words parted by one space, and their positions."""
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals lower to two characters
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    apart = (codes < 48) | ((codes > 57) & (codes < 97)) | ((codes > 122) & (codes < 0xC0))
    keep = ~apart
    keep[1:] |= apart[1:] & ~apart[:-1]
    positions = np.flatnonzero(keep)
    return np.where(apart, 32, codes)[positions].astype(np.uint32), positions


def grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters from each position on."""
    if len(codes) < Q:
        return np.empty(0, dtype=np.uint64)
    base = 0x9E3779B97F4A7C15
    power = lambda n: np.uint64(pow(base, n, 1 << 64))
    run = codes.astype(np.uint64) + np.uint64(1)
    for size in (1, 2):  # runs of 2, then of 4 characters
        run = run[:-size] * power(size) + run[size:]
    return (run[:-8] * power(4) + run[4:-4]) * power(4) + run[8:]


class ShortItems:
    """Items that are found only as they are, as whole words."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self):
        self.ids: dict[int, dict[bytes, list[int]]] = {}  # by length and characters
        self.hashes: dict[int, np.ndarray] = {}

    def add(self, item_id: int, codes: np.ndarray) -> None:
        if len(codes) and codes[-1] == 32:
            codes = codes[:-1]
        if len(codes):
            self.ids.setdefault(len(codes), {}).setdefault(codes.tobytes(), []).append(item_id)

    def close(self) -> None:
        """Prepare the look-up, once all items are added."""
        for size, known in self.ids.items():
            rows = np.frombuffer(b"".join(known), dtype=np.uint32).reshape(-1, size)
            self.hashes[size] = np.unique((rows * self._powers(self.BASE, size)).sum(axis=1, dtype=np.uint64))

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))[:n]

    def find(self, codes: np.ndarray) -> list[tuple[int, int, int]]:
        """(item_id, start, end) for each place."""
        if not self.ids or not len(codes):
            return []
        gap = np.concatenate([[True], codes == 32, [True]])  # before each character, and after the last
        starts = np.flatnonzero(gap[:-2] & ~gap[1:-1])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self._powers(self.BASE, len(codes)))])
        back = self._powers(pow(self.BASE, -1, 1 << 64), len(codes))
        found = []
        for size, known in self.ids.items():
            at = starts[starts + size <= len(codes)]
            at = at[gap[at + size + 1]]
            for s in at[np.isin((sums[at + size] - sums[at]) * back[at], self.hashes[size])].tolist():
                found += [(item_id, s, s + size) for item_id in known.get(codes[s : s + size].tobytes(), ())]
        return found


class Passages:
    """Benchmark items and their pieces with their q-grams, sorted for look-up."""

    def __init__(self, items: list[tuple[int, str]], edits_per_100: int = EDITS_PER_100):
        self.short = ShortItems()
        self.texts: list[tuple[int, np.ndarray]] = []
        self.items: list[np.ndarray] = []  # whole items and pieces
        origin = []  # of each: its text, where it begins there, whether it is whole
        for item_id, text in items:
            codes = normalised(text or "")[0]
            if len(codes) < MIN_CHARS:
                self.short.add(item_id, codes)
                continue
            last = len(codes) - PIECE_CHARS
            begins = [*range(0, last, PIECE_STEP), last] if last > 0 else []
            self.items += [codes, *[codes[b : b + PIECE_CHARS] for b in begins]]
            origin += [(len(self.texts), 0, True), *[(len(self.texts), b, False) for b in begins]]
            self.texts.append((item_id, codes))
        self.short.close()
        self.origin = origin
        self.sizes = np.array([len(c) for c in self.items], dtype=np.int64)
        self.edits = self.sizes * edits_per_100 // 100
        self.bounds = np.maximum(1, self.sizes + 1 - Q - Q * self.edits)
        every = [grams(c) for c in self.items]
        hashes = np.concatenate(every) if every else np.empty(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(every)), [len(g) for g in every])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in every])[order] if every else self.item
        self.known = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.known[self.hashes >> np.uint64(64 - _TABLE_BITS)] = True

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item_id, start, end, edits) for each place that holds an item or an excerpt of one."""
        codes, positions = normalised(text)
        places = [(item_id, s, e, 0) for item_id, s, e in self.short.find(codes)]
        if self.items:
            places += self._joined(codes, self._places(codes))
        spans = {(item_id, int(positions[s]), int(positions[e - 1]) + 1, edits) for item_id, s, e, edits in places}
        return sorted(spans, key=lambda span: (span[1], span[0]))

    def holds_passage(self, text: str) -> bool:
        """Whether the text holds an item or excerpt that is long enough to be told from other texts."""
        return bool(self.items) and bool(self._places(normalised(text)[0]))

    def _places(self, codes: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """Start, end and edits of the places that hold each whole item or piece."""
        here = grams(codes)
        at = np.flatnonzero(self.known[here >> np.uint64(64 - _TABLE_BITS)])
        if len(at) < self.bounds.min():
            return {}
        first = np.searchsorted(self.hashes, here[at])
        count = np.searchsorted(self.hashes, here[at], "right") - first
        if count.sum() < self.bounds.min():
            return {}
        hit = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, spot = self.item[hit], np.repeat(at, count)
        diagonal = spot - self.place[hit] + self.sizes[item]  # not negative
        found = []
        width = np.maximum(1, self.edits[item])
        for shift in (0, 1):  # two rows of bands, half a band apart
            band = (diagonal // width + shift) // 2
            keys = item.astype(np.int64) << 40 | band
            # Repeats of one q-gram of the passage within a band count once.
            bands, totals = np.unique(np.unique(np.stack([keys, self.place[hit]]), axis=1)[0], return_counts=True)
            for key in bands[totals >= self.bounds[bands >> 40]]:
                i = int(key >> 40)
                low = int(((key & ((1 << 40) - 1)) * 2 - shift) * max(1, self.edits[i]) - self.sizes[i])
                found.append((i, low))
        places: dict[int, list[tuple[int, int, int]]] = {}
        wholes: dict[int, list[tuple[int, int, int]]] = {}
        for i, low in sorted(found, key=lambda f: not self.origin[f[0]][2]):  # whole items first
            text, _, whole = self.origin[i]
            edits = int(self.edits[i])
            if any(low - edits <= start <= low + 3 * edits for start, _, _ in places.get(i, ())):
                continue  # the overlapping band has found this place already
            if not whole and any(start <= low + PIECE_CHARS // 2 < end for start, end, _ in wholes.get(text, ())):
                continue  # a piece of an item found whole
            match = self._aligned(codes, self.items[i], edits, low)
            if match:
                places.setdefault(i, []).append(match)
                if whole:
                    wholes.setdefault(text, []).append(match)
        return places

    def _joined(self, codes: np.ndarray, places: dict[int, list[tuple[int, int, int]]]) -> list[tuple[int, int, int, int]]:
        """(item_id, start, end, edits) with pieces that follow each other as one place."""
        found, pieces = [], []
        for i, matches in places.items():
            text, begin, whole = self.origin[i]
            if whole:
                found += [(self.texts[text][0], *match) for match in matches]
            else:
                pieces += [(text, start, begin, end, edits) for start, end, edits in matches]
        runs: list[list[int]] = []  # text, start, end, first and last piece's begin, diagonal, edits, pieces
        for text, start, begin, end, edits in sorted(pieces):
            if runs:
                run = runs[-1]
                shift = abs(start - begin - run[5])
                if run[0] == text and run[4] < begin <= run[4] + PIECE_CHARS and shift <= PIECE_STEP // 2:
                    run[2], run[4:] = end, [begin, start - begin, run[6] + edits + shift, run[7] + 1]
                    continue
            runs.append([text, start, end, begin, begin, start - begin, edits, 1])
        for text, start, end, first, last, _, edits, count in runs:
            item_id, whole = self.texts[text]
            # Pieces overlap, so their edits are counted anew over the whole stretch.
            match = self._aligned(codes, whole[first : last + PIECE_CHARS], edits, start) if count > 1 else None
            found.append((item_id, *(match or (start, end, edits))))
        return found

    @staticmethod
    def _aligned(codes: np.ndarray, passage: np.ndarray, edits: int, low: int) -> tuple[int, int, int] | None:
        """Best alignment of ``passage`` on the diagonals from ``low`` on, if within ``edits``."""
        band = 4 * edits + 1
        first = low - edits
        padded = np.zeros(len(passage) + band + 1, dtype=np.uint32)
        begin, end = max(0, first), min(len(codes), first + len(padded))
        if end <= begin:
            return None
        padded[begin - first : end - first] = codes[begin:end]
        exact = codes[begin:end].tobytes().find(passage.tobytes())
        if exact >= 0 and exact % 4 == 0:
            start = begin + exact // 4
            return start, start + len(passage), 0
        offsets = np.arange(band)
        cost = np.zeros(band, dtype=np.int64)  # the passage may start on any diagonal of the band
        came = offsets.copy()
        for row, letter in enumerate(passage):
            match = cost + (padded[row : row + band] != letter)
            skip = np.append(cost[1:] + 1, 1 << 30)  # a letter of the passage is missing
            origin = np.where(skip < match, np.append(came[1:], 0), came)
            new = np.minimum(match, skip)
            # Extra letters in the document: move right along the row at one edit each.
            reach = np.minimum.accumulate(new - offsets) + offsets
            source = np.maximum.accumulate(np.where(new == reach, offsets, 0))
            cost, came = reach, origin[source]
            if cost.min() > edits:
                return None
        last = int(np.argmin(cost))
        start, stop = first + int(came[last]), first + len(passage) + last
        return max(0, start), min(len(codes), stop), int(cost[last])


@lru_cache(maxsize=1)
def passages_of(items: tuple[tuple[int, str], ...], edits_per_100: int) -> Passages:
    """The index of a block of items, built once per Python worker."""
    return Passages(list(items), edits_per_100)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The benchmark's items in blocks of about ``BLOCK_CHARS`` characters."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    blocks = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // BLOCK_CHARS + 1
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield tuple(tuple(row) for row in part.collect())


def find_passages(docs: DataFrame, benchmark: DataFrame, edits_per_100: int = EDITS_PER_100) -> DataFrame:
    """Every place where a row of ``docs`` holds an item of ``benchmark`` or an excerpt of one.

    Returns ``doc_id``, ``item_id``, the place in code points (end exclusive)
    and the number of edits.  Case, punctuation and spacing do not count.
    NULL and empty texts hold nothing, items under ``MIN_CHARS`` characters count
    only where they stand without edits, and repeated documents or items are
    reported each.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL")
    found = None
    for passages in _blocks(benchmark):

        def search(batches: Iterator[pd.DataFrame], passages=passages) -> Iterator[pd.DataFrame]:
            known = passages_of(passages, edits_per_100)
            for batch in batches:
                ids = batch.doc_id.astype("Int64") if batch.doc_id.hasnans else batch.doc_id
                rows = [(d, *place) for d, text in zip(ids, batch.text) for place in known.find(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])

        hits = source.mapInPandas(search, _FOUND)
        found = hits if found is None else found.unionByName(hits)
    return found


def _is_clean(passages: tuple[tuple[int, str], ...], edits_per_100: int):
    """A column function: whether a text holds no long item of one block; true for NULL."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        known = passages_of(passages, edits_per_100)
        return pd.Series([not text or not known.holds_passage(text) for text in texts], dtype=bool)

    return clean


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edits_per_100: int = EDITS_PER_100) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage of ``MIN_CHARS`` characters or more.

    Each row is judged by its own text, so NULL and repeated ids make no difference.
    Shorter items are too common to accuse a document; :func:`find_passages` reports them.
    """
    for passages in _blocks(benchmark):
        docs = docs.where(_is_clean(passages, edits_per_100)("text"))
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All places in documents that hold a benchmark passage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
