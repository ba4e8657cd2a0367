"""Candidates of the near-duplicate join: none is missed, and unlinked pages do not meet each other."""

from __future__ import annotations

import random

import numpy as np

from tidewater.llm import jaccard


def test_linked_sets_share_a_signature_and_a_rare_shingle():
    rng = np.random.default_rng(7)
    for _ in range(400):
        size = int(rng.integers(1, 400))
        a = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
        changed = int(rng.integers(0, len(a) // 5 + 1))
        added = rng.integers(0, 1 << 64, int(rng.integers(0, len(a) // 8 + 1)), dtype=np.uint64)
        b = np.unique(np.concatenate([rng.permutation(a)[changed:], added]))
        shared = len(np.intersect1d(a, b))
        if not len(b) or 100 * shared < jaccard.SIMILAR * (len(a) + len(b) - shared):
            continue
        for widespread in (0, 255, 0b01010101):  # no shingle, every one, and half of them
            bitmap = np.full(1 << 12, widespread, dtype=np.uint8)
            found, owner = jaccard.signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), bitmap)
            assert len(np.intersect1d(found[owner == 0], found[owner == 1]))
            small, large = sorted((a, b), key=len)
            first, leading = jaccard.rarest(small, bitmap)
            assert len(np.intersect1d(first[:leading], jaccard.rarest(large, bitmap)[0]))


def test_pages_of_one_template_do_not_all_meet(spark):
    rnd = random.Random(9)
    own = lambda n: " ".join(f"w{rnd.randrange(10**7)}" for _ in range(n))
    template = own(160)
    candidates = {}
    for pages in (150, 600):
        docs = spark.createDataFrame([(i, f"{template} {own(40)}") for i in range(pages)], "doc_id long, text string")
        join = jaccard.JaccardJoin(docs)
        shared = join.shared_signatures()
        assert shared.select("node").distinct().count() == pages
        none = spark.createDataFrame([], "a long, b long")
        candidates[pages] = join.remaining_pairs(join.unsettled(shared, none), join.nodes).count()
    assert candidates[600] <= 4 * candidates[150] + 600
