"""A Merkle manifest of a dataset: one root hash, and a short proof for every row.

Rows are the leaves of one tree per language, in order of ``doc_id``; the trees'
roots are the leaves of a last tree, in order of language.  Every node is the
hash of a run of consecutive nodes below it.

The trees are built by pivoting.  A node's place gives its parent and its slot
there, so conditional aggregates spread the children of each parent into one
column per slot.  Concatenating the columns and hashing them gives the parent;
leaving out a child's own column gives its siblings, which are its part of the
proof.  One shuffle pivots several levels at once, because the levels in between
follow from the columns.  The way down hands every node its parent's proof with
its own siblings put before it.

No level is ever held by one task, and each one is smaller than the level below
by the number of slots.  A leaf's own row travels in its slot, so proofs are never
shuffled once they are as many as the rows.

Hashes are kept as 32 bytes and hashed as 64 hexadecimal digits.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.operators.keys import dense_keys

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Most slots that one shuffle spreads into columns: four levels of two, or two of three or four.
MAX_SLOTS = 16
_PROOF = "array<struct<before:binary,after:binary>>"


def hex_text(hashes: Column) -> Column:
    """One or more hashes as lower-case hexadecimal text."""
    return F.lower(F.hex(hashes))


def digest(hashes: Column) -> Column:
    """The hash of hashes that follow each other, as written in hexadecimal."""
    return F.unhex(F.sha2(hex_text(hashes), 256))


def leaf_hash(**replaced: Column) -> Column:
    """The hash of a row: each value as its length in bytes, a colon and the value, or ``-`` for NULL.

    ``replaced`` gives other values for columns by name.
    """
    values = [replaced.get(name, F.col(name)).cast("string") for name in LEAF_COLUMNS]
    coded = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*coded), 256))


def _joined(hashes: Column) -> Column:
    """The hashes of an array one after the other."""
    return F.aggregate(hashes, F.lit(b""), lambda before, own: F.concat(before, own))


def _levels(fanout: int) -> int:
    """Levels that one shuffle pivots."""
    levels = 1
    while fanout ** (levels + 1) <= MAX_SLOTS:
        levels += 1
    return levels


def _run_hashes(hashes: Column, fanout: int) -> Column:
    """The hash of every ``fanout`` neighbours."""
    starts = F.sequence(F.lit(1), F.size(hashes), F.lit(fanout))
    return F.transform(starts, lambda start: digest(_joined(F.slice(hashes, start, fanout))))


def _pivot(nodes: DataFrame, fanout: int) -> DataFrame:
    """Runs of children in one row each, with the hashes of every level up to their own (``level0``, ...).

    A tree that is down to one node stays as it is from that level on.
    """
    levels = _levels(fanout)
    width = fanout**levels
    content = F.struct(*[c for c in ("hash", "row") if c in nodes.columns])
    slots = [F.max(F.when(F.pmod("node", F.lit(width)) == i, content)).alias(f"slot{i}") for i in range(width)]
    runs = nodes.groupBy("tree", F.floor(F.col("node") / width).alias("node"), "nodes").agg(*slots)
    runs = runs.select("tree", "node", "nodes", F.array_compact(F.array(*[f"slot{i}" for i in range(width)])).alias("slots"))
    runs = runs.withColumn("level0", F.col("slots.hash"))
    for level in range(levels):
        below, size = F.col(f"level{level}"), F.ceil(F.col("nodes") / fanout**level)
        runs = runs.withColumn(f"level{level + 1}", F.when(size > 1, _run_hashes(below, fanout)).otherwise(below))
    return runs.drop("level0")


def _siblings(slot: Column, fanout: int) -> Column:
    """A slot's part of the proof: per level the hashes before and after it in its run."""
    steps = []
    for level in range(_levels(fanout)):
        at = F.floor(slot / fanout**level).cast("int")
        own = F.pmod(at, F.lit(fanout))
        held = F.col(f"level{level}" if level else "slots.hash")
        before, after = F.slice(held, at - own + 1, own), F.slice(held, at + 2, fanout - 1 - own)
        step = F.struct(_joined(before).alias("before"), _joined(after).alias("after"))
        steps.append(F.when(F.ceil(F.col("nodes") / fanout**level) > 1, step))
    return F.array_compact(F.array(*steps))


class MerkleTrees:
    """Any number of trees, built level by level.

    ``leaves`` has ``tree``, ``node`` (places from 0 without gaps), ``nodes`` (the
    tree's number of leaves), ``hash`` and ``row``, a struct to find the leaf by.
    Nodes join in runs of ``fanout``, the last run of a level may be shorter, and a
    tree of one leaf is its own root.  ``largest`` is the highest ``nodes``.
    """

    def __init__(self, leaves: DataFrame, largest: int, fanout: int = 2):
        self.fanout, self.levels = fanout, _levels(fanout)
        self.width = fanout**self.levels
        self.pivots: list[DataFrame] = []
        nodes = leaves
        while largest > 1 or not self.pivots:
            self.pivots.append(stored(_pivot(nodes, fanout), "merkle-level"))
            largest = ceil(largest / self.width)
            nodes = self.pivots[-1].select(
                "tree", "node", F.ceil(F.col("nodes") / self.width).alias("nodes"),
                F.get(f"level{self.levels}", F.lit(0)).alias("hash"),
            )
        #: ``tree`` and ``root``
        self.roots = nodes.select("tree", F.col("hash").alias("root"))

    def proofs(self, tops: DataFrame) -> DataFrame:
        """``row``, ``hash`` and ``proof`` of every leaf, with the columns of ``tops``.

        ``tops`` has a row per ``tree`` with the ``proof`` of its root.  A proof lists,
        from the leaf up, the hashes before and after the own one.
        """
        carried = [c for c in tops.columns if c not in ("tree", "proof")]
        found = tops.withColumn("node", F.lit(0).cast("long"))
        for pivot in reversed(self.pivots):
            children = pivot.join(found, ["tree", "node"]).select("*", F.posexplode("slots").alias("slot", "child"))
            place = (F.col("node") * self.width + F.col("slot")).alias("node")
            proof = F.concat(_siblings(F.col("slot"), self.fanout), "proof").alias("proof")
            found = children.select("tree", place, *carried, proof, "child")
            if pivot is not self.pivots[0]:
                found = found.drop("child")
        return found.select("child.row", "child.hash", "proof", *carried)


def manifest(docs: DataFrame, fanout: int = 2, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for every row of ``docs``.

    NULL values are told from every text, a NULL ``lang`` has a tree of its own, the
    first one, and rows with a NULL ``doc_id`` come first.  Repeated rows are leaves
    each; rows that share a ``doc_id`` are ordered by their hash.  An empty table
    gives an empty manifest.  ``carried`` columns are passed on; others are ignored.
    """
    leaves = docs.select("lang", "doc_id", leaf_hash().alias("leaf"), *carried)
    leaves = dense_keys(leaves, ["lang", "doc_id", "leaf", *carried], "number")
    trees = leaves.groupBy("lang").agg(F.min("number").alias("first"), F.count("*").alias("nodes"))
    trees = stored(dense_keys(trees, ["lang"], "tree").withColumnRenamed("lang", "tree_lang"), "merkle-trees")
    count, largest = trees.agg(F.count("*"), F.coalesce(F.max("nodes"), F.lit(0))).first()
    placed = leaves.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang"))).select(
        "tree", (F.col("number") - F.col("first")).alias("node"), "nodes", F.col("leaf").alias("hash"),
        F.struct("doc_id", *carried).alias("row"),
    )
    low = MerkleTrees(placed, largest, fanout)
    subroots = low.roots.select(
        F.lit(0).alias("tree"), (F.col("tree") - 1).alias("node"), F.lit(count).alias("nodes"), F.col("root").alias("hash"),
        F.struct("tree").alias("row"),
    )
    high = MerkleTrees(subroots, count, fanout)
    tops = high.proofs(high.roots.withColumn("proof", F.array().cast(_PROOF)))
    tops = tops.select("row.tree", F.col("hash").alias("subroot"), "root", "proof")
    return low.proofs(tops).select("row.doc_id", F.col("hash").alias("leaf"), "subroot", "root", "proof",
                                   *[f"row.{c}" for c in carried])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: digest(F.concat(step.before, below, step.after)))


def proof_digest(proof: Column) -> Column:
    """One hash of all siblings in a proof, from the leaf up and left to right."""
    return digest(_joined(F.transform(proof, lambda step: F.concat(step.before, step.after))))
