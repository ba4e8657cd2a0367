"""The dataset manifest against a plain Python version."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tidewater.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(hashes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root, and per leaf its siblings from the leaf up."""
    proofs, groups = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + fanout, len(hashes))) for i in range(0, len(hashes), fanout)]
        for run in runs:
            for own in run:
                for leaf in groups[own]:
                    proofs[leaf] += [hashes[i] for i in run if i != own]
        groups = [[leaf for i in run for leaf in groups[i]] for run in runs]
        hashes = [sha(*[hashes[i] for i in run]) for run in runs]
    return hashes[0], proofs


def plain_manifest(rows: list[tuple], fanout: int) -> list[tuple]:
    coded = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees: dict = {}
    for doc_id, text, lang, source, n_chars, _ in rows:
        leaf = sha(*map(coded, (doc_id, source, lang, n_chars, text)))
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = [plain_tree([leaf for *_, leaf in sorted(trees[lang])], fanout) for lang in langs]
    root, upper = plain_tree([subroot for subroot, _ in built], fanout)
    return sorted(
        (doc_id if known else -1, leaf, subroot, root, sha(*proof, *upper[t]))
        for t, (lang, (subroot, proofs)) in enumerate(zip(langs, built))
        for (known, doc_id, leaf), proof in zip(sorted(trees[lang]), proofs)
    )


def test_manifest_equals_the_plain_version_and_finds_changed_rows(spark):
    # Made-up rows: trees of 1 to 40 leaves, NULLs everywhere, a repeated row and a very long text.
    sizes = {None: 3, "": 1, "de": 2, "en": 40, "es": 16, "é": 17}
    rows = [(i * 5 + n, f"text {i} {lang}", lang, None if i % 3 else "s", i, "x")
            for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [rows[5], (None, None, "en", None, None, None), (None, "-", "en", None, None, None), (900, "é" * 300_000, "en", "", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for fanout in (2, 3):
        found = merkle.manifest(docs, fanout).withColumns({
            "digest": merkle.proof_digest(F.col("proof")),
            "folded": merkle.folded_root(F.col("leaf"), F.col("proof")),
            "wrong": merkle.folded_root(F.lit(b"0" * 32), F.col("proof")),
        }).collect()
        got = sorted((-1 if r.doc_id is None else r.doc_id, *(bytes(h).hex() for h in (r.leaf, r.subroot, r.root, r.digest))) for r in found)
        assert got == plain_manifest(rows, fanout)
        assert all(r.folded == r.root != r.wrong for r in found)


def test_empty_table_and_single_row(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1, "x")], SCHEMA)
    assert merkle.manifest(docs.where("false")).collect() == []
    row = merkle.manifest(docs).first()
    assert row.leaf == row.subroot == row.root and row.proof == []
