"""Licence notices against plain regular expressions, and on planted notices."""

from __future__ import annotations

import random
import re

from tidewater.llm import licences

SCHEMA = "doc_id long, text string, label string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_base(text: str | None) -> tuple:
    words = WORD.findall(lowered(text or ""))
    places = [
        (i, label) for phrase, label in licences.BASE_PHRASES.items() for parts in [phrase.split()]
        for i in range(len(words)) if words[i : i + len(parts)] == parts
    ]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in places})))


def test_base_phrases_equal_a_plain_search(spark):
    rng = random.Random(3)
    # Made-up texts of phrase parts, look-alikes and separators.
    parts = ["cc", "BY", "by", "Cc-By", "general", "PUBLIC", "license", "All rights reserved", "rights", "ccby", "é", "ÉCC", "İ", "9",
             "reservedé", "publication", "a" * 40, "ſ", "K"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "-", ".", "", "\x7f", " ", "\x00"]) for _ in range(rng.randrange(60)))
             for _ in range(400)]
    texts += [None, "", " ", "cc", "by cc", "all rights", "reserved", "word " * 300_000 + "cc by", texts[0]]
    rows = [(None if i == 5 else i, text, "x") for i, text in enumerate(texts)]
    found = licences.find_licences(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, *r[1:6]) for r in found)
    assert got == sorted((-1 if i is None else i, *plain_base(text)) for i, text, _ in rows)
    assert all((r.score > 0) == bool(r.labels) and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in found)
    assert licences.find_licences(spark.createDataFrame([], SCHEMA)).collect() == []


def test_notices_are_found_where_they_stand_and_nowhere_else(spark):
    rng = random.Random(4)
    vocabulary = ["the", "of", "license", "version", "software", "use", "tree", "river", "public", "free", "under", "apache", "mit"]
    noise = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)).replace("mit license", "").replace("apache license", "")
    rows, want = [], {}
    for i, (label, _, notice) in enumerate(licences.TEMPLATES):
        rows.append((i, f"{noise(200)}\n# {notice}.\n{noise(200)}", ""))
        want[i] = (label, 1.0)
    rows.append((100, noise(5000), ""))
    rows.append((101, "Distributed under the terms of the MIT License. " + noise(30), ""))
    rows.append((102, "Licensed under the Apache License. " + noise(50) + " version 2.0", ""))  # key phrases too far apart
    found = {r.doc_id: r for r in licences.find_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (label, score) in want.items():
        assert label in found[i].labels.split(",") and found[i].score == score, licences.TEMPLATES[i]
    assert found[100].labels == "" and found[100].score == 0
    assert found[101].labels == "mit" and 0.5 < found[101].score < 1
    assert found[102].labels == ""
