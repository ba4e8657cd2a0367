"""Licence notices in texts, by a positional index of rare words.

A notice is known by its template.  The index holds, for every word of the
templates, where it stands in which of them.  Of the words that a text shares with
a template, the rarest in the whole corpus are looked up: each pair of a place in
the text and a place in the template tells where the template would begin.  Where
most of the words agree, its key phrases must stand as they are, and the rest of
the template decides the score.

Words are found without making strings of them: texts are read as bytes, a batch
at a time, and only words of the templates get a number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import portions
from tidewater.llm.words import WordSpans, letters

#: Phrases that name a licence wherever they stand.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, key phrases that must stand unchanged, and the notice as it is usually written.
TEMPLATES = [
    ("apache-2.0", ["apache license", "version 2 0"], "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", ["apache license", "version 2 0"],
     'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
     "with the License. You may obtain a copy of the License at"),
    ("mit", ["mit license"], "Released under the MIT License"),
    ("mit", ["permission is hereby granted free of charge"],
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     'documentation files (the "Software"), to deal in the Software without restriction'),
    ("isc", ["permission to use copy modify and or distribute this software"],
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd", ["redistribution and use in source and binary forms"],
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met"),
    ("gpl-2.0", ["gnu general public license", "version 2"],
     "This work is licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", ["gnu general public license", "version 3"],
     "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", ["gnu general public license", "either version 3"],
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
     "Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("lgpl", ["gnu lesser general public license"], "under the terms of the GNU Lesser General Public License"),
    ("agpl", ["gnu affero general public license"], "under the terms of the GNU Affero General Public License"),
    ("mpl-2.0", ["mozilla public license", "2 0"],
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", ["cc by nc"], "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", ["cc by sa"], "Licensed under CC BY-SA 4.0"),
    ("cc-by-nd", ["cc by nd"], "Licensed under CC BY-ND 4.0"),
    ("cc-by-4.0", ["creative commons attribution 4 0"],
     "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("unlicense", ["free and unencumbered software", "public domain"],
     "This is free and unencumbered software released into the public domain"),
]

#: Words looked up for a text and a template, and how many places a template's words may be off.
RARE_WORDS, DRIFT = 4, 3
_LONGEST = 16  # bytes of a template word

_TABLE = letters({*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)})


def words_in(text: str) -> list[str]:
    """The words of a notice or phrase."""
    return bytes(_TABLE[np.frombuffer(text.encode(), np.uint8)]).decode().split()


def _word_keys(spans: WordSpans) -> np.ndarray:
    """Two 64-bit numbers per word that hold its first 16 bytes; longer words get zeros."""
    short = spans.sizes <= _LONGEST
    return np.stack([np.where(short, spans.eight_bytes(0), 0), np.where(short, spans.eight_bytes(8), 0)])


class Words:
    """The numbered words of a batch of texts: -1 for words that no template holds."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        spans = WordSpans(texts, _TABLE)
        keys, self.first = _word_keys(spans), spans.first
        at = np.minimum(np.searchsorted(vocabulary[0], keys[0]), vocabulary.shape[1] - 1)
        self.numbers = np.full(len(spans.starts), -1, dtype=np.int32)
        # Words that share their first eight bytes stand next to each other.
        for step in range(vocabulary.shape[1]):
            near = np.minimum(at + step, vocabulary.shape[1] - 1)
            same = vocabulary[0][near] == keys[0]
            if not same.any():
                break
            self.numbers[same & (vocabulary[1][near] == keys[1])] = near[same & (vocabulary[1][near] == keys[1])]

    def places(self, phrase: list[int]) -> np.ndarray:
        """Where the phrase's words stand one after the other within a text."""
        count = len(self.numbers) - len(phrase) + 1
        if count <= 0:
            return np.empty(0, np.int64)
        stands = self.numbers[:count] == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            stands &= self.numbers[k : k + count] == word
        found = np.flatnonzero(stands)
        return found[self.text_of(found) == self.text_of(found + len(phrase) - 1)]

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, places, "right") - 1


class LicenceIndex:
    """The templates' words with their places."""

    def __init__(self):
        notices = [words_in(notice) for _, _, notice in TEMPLATES]
        phrases = [words_in(p) for _, keys, _ in TEMPLATES for p in keys] + [words_in(p) for p in BASE_PHRASES]
        words = sorted({word for part in notices + phrases for word in part})
        keys = _word_keys(WordSpans(pa.array(words), _TABLE))
        order = np.lexsort(keys[::-1])
        self.vocabulary = keys[:, order]
        self.words = [words[i] for i in order]
        number = {word: i for i, word in enumerate(self.words)}
        numbered = lambda text: [number[word] for word in words_in(text)]
        self.base = {label: numbered(phrase) for phrase, label in BASE_PHRASES.items()}
        self.templates = [
            (label, [numbered(p) for p in keys], np.array(numbered(notice), dtype=np.int32)) for label, keys, notice in TEMPLATES
        ]

    def matches(self, words: Words, rarity: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """(text, label, score) for every place where a template stands; ``rarity`` is by word number."""
        standing = {}
        for label, keys, notice in self.templates:
            for key in keys:
                if tuple(key) not in standing:
                    standing[tuple(key)] = words.places(key)
            known = [standing[tuple(key)] for key in keys]
            texts = set(words.text_of(known[0]).tolist())
            for places in known[1:]:
                texts &= set(words.text_of(places).tolist())
            for text in sorted(texts):
                start, end = words.first[text], words.first[text + 1]
                held = words.numbers[start:end]
                for begin in self._beginnings(held, notice, rarity):
                    low, high = start + begin - DRIFT, start + begin + len(notice) + DRIFT
                    if all(np.searchsorted(p, max(start, low)) < np.searchsorted(p, min(end, high)) for p in known):
                        yield text, label, self._score(held, notice, begin)

    @staticmethod
    def _beginnings(held: np.ndarray, notice: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        """Where the notice would begin by most of its rarest words in the text."""
        shared = np.intersect1d(notice, held)
        rare = shared[np.argsort(-rarity[shared], kind="stable")][:RARE_WORDS]
        begins = [
            np.unique(np.subtract.outer(np.flatnonzero(held == word), np.flatnonzero(notice == word))) for word in rare
        ]
        every = np.sort(np.concatenate(begins))
        # Each word counts once among beginnings that lie close together.
        agree = sum((np.searchsorted(b, every + DRIFT, "right") > np.searchsorted(b, every)).astype(int) for b in begins)
        good = every[2 * agree > len(rare)]
        return good[np.diff(good, prepend=-len(notice) - DRIFT - 1) > 0]

    @staticmethod
    def _score(held: np.ndarray, notice: np.ndarray, begin: int) -> float:
        """Share of the notice's words that stand about where they should."""
        padded = np.full(len(notice) + 2 * DRIFT, -1, dtype=np.int32)
        low, high = begin - DRIFT, begin + len(notice) + DRIFT
        padded[max(0, -low) : max(0, -low) + max(0, min(high, len(held)) - max(0, low))] = held[max(0, low) : max(0, high)]
        near = np.lib.stride_tricks.sliding_window_view(padded, 2 * DRIFT + 1)
        return float((near == notice[:, None]).any(axis=1).mean())


def _texts_with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: how many texts hold each template word."""
    index = LicenceIndex()
    texts = np.zeros(len(index.words), dtype=np.int64)
    for batch in portions(batches):
        words = Words(batch.column("text"), index.vocabulary)
        known = np.flatnonzero(words.numbers >= 0)
        pairs = np.unique(words.text_of(known) * len(texts) + words.numbers[known])
        texts += np.bincount(pairs % len(texts), minlength=len(texts))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(texts))), pa.array(texts)], ["word", "texts"])


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every template word over all of ``docs``."""
    counts = docs.select("text").mapInArrow(_texts_with_words, "word long, texts long")
    # One row per template word, whatever the size of the corpus.
    totals = {row.word: row.n for row in counts.groupBy("word").agg(F.sum("texts").alias("n")).collect()}
    texts = np.array([totals.get(i, 0) for i in range(len(LicenceIndex().words))], dtype=np.float64)
    return -np.log((texts + 1) / (texts.max(initial=0) + 2))


FOUND = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every row of ``docs`` (``doc_id``, ``text``).

    ``n_base`` counts the places of the base phrases, ``first_word`` and
    ``last_word`` are the first and last of them, in words from 0.  ``labels``
    has the base labels and those of the templates; ``score`` is the share of the
    best template found, 1 for a base phrase and 0 without any label.  NULL and
    empty texts have no words; repeated rows are each reported.
    """
    rarity = word_rarity(docs)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenceIndex()
        for batch in portions(batches):
            words = Words(batch.column("text"), index.vocabulary)
            rows = len(batch)
            count, first, last = np.zeros(rows, np.int64), np.full(rows, 1 << 62), np.full(rows, -1)
            base: list[set[str]] = [set() for _ in range(rows)]
            score = np.zeros(rows)
            for label, phrase in index.base.items():
                places = words.places(phrase)
                texts = words.text_of(places)
                np.add.at(count, texts, 1)
                np.minimum.at(first, texts, places - words.first[texts])
                np.maximum.at(last, texts, places - words.first[texts])
                for text in np.unique(texts).tolist():
                    base[text].add(label)
            more = [set(labels) for labels in base]
            for text, label, found in index.matches(words, rarity):
                more[text].add(label)
                score[text] = max(score[text], found)
            score[(count > 0) & (score == 0)] = 1.0
            none = count == 0
            joined = lambda labels: pa.array([",".join(sorted(each)) for each in labels], pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(count), pa.array(first, mask=none),
                    pa.array(last, mask=none), joined(base), joined(more), pa.array(score),
                ],
                [column.split()[0] for column in FOUND.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, FOUND)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
