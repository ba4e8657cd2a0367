"""Texts and rows that once went wrong.  All of them are made up for the test."""

from __future__ import annotations

import os
import random
import re
import time

import pytest

import corpus_pipeline
from tidewater.llm import decontaminate, pii
from tidewater.llm.vocabulary import tokenizer_file, vocabulary


def test_long_numbers_and_many_addresses():
    assert pii.find_plain("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]
    assert pii.find_plain("9" * 5000 + ".2.3.4") == []
    seconds = []
    for n in (4000, 16000):
        text = "а " + " ".join(f"a{i}@b.org" for i in range(n))  # begins with a Cyrillic letter
        began = time.perf_counter()
        plain, every = pii.find_spans(text)
        seconds.append(time.perf_counter() - began)
        assert len(plain) == len(every) == n
    assert seconds[1] < 10 * seconds[0]


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(12)
    digits = lambda s: re.sub("[^0-9]", "", s)
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and pii.passes_luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    parts = ["4111 1111 1111 1111", "+49 (30) 12345-678", "10.0.0.1", "1.2", "300", ".", "@", "a", "x.org", "-", " ", "+", "0", "(", "\n", "é"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        want = {(kind, *m.span()) for kind, (pattern, good) in patterns.items() for m in re.finditer(pattern, text) if good(m[0])}
        assert set(pii.find_plain(text)) == want, text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_letter_before_and_after_a_mark(name):
    known = vocabulary(tokenizer_file(name))
    letters = [chr(c) for c in range(0x20, 0x3000) if chr(c).isalpha()] + ["য়", "é", "İ"]
    texts = [f"{a}{letter}{mark} b{mark}{letter} {letter}" for letter in letters for a, mark in (("a", "."), ("A", "!"))]
    ids, starts = known.encode(texts)
    for text, start, end in zip(texts, starts[:-1], starts[1:]):
        assert ids[start:end].tolist() == known.encode_whole(text), text


def test_contaminated_rows_go_whatever_their_id(spark):
    rnd = random.Random(13)
    prose = lambda n: " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(n))
    item = prose(30)
    clean = [f"{prose(50)} the {prose(5)}" for _ in range(3)]
    rows = [(None, f"{prose(20)} {item}"), (1, item), (1, clean[0]), (None, clean[1]), (2, clean[2]), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "the"), (3, None)], "item_id long, text string")
    kept = decontaminate.drop_contaminated(docs, benchmark).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in docs.collect() if not item in (r.text or ""))
    assert decontaminate.drop_contaminated(docs, benchmark.where("false")).count() == len(rows)


def test_pipeline_from_raw_documents_to_ids(spark, small_dir):
    done = corpus_pipeline.run(spark, small_dir)
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    assert 0 < done.count() < docs.count()
    assert done.select("doc_id").distinct().count() == done.count()
    assert done.join(docs, "doc_id", "left_anti").isEmpty()
