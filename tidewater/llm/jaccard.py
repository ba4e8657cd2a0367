"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two sets that overlap enough differ in few elements: with a similarity of at
least 0.8, sets of a and b elements differ in at most (a + b) / 9.  So the domain
of all shingles is partitioned into a little more than half as many parts as that,
and each part into ``SMALLER`` smaller ones.  At least one part then holds no more
than one of the differences, and all its smaller parts but one are equal in both
sets.  Each choice of all smaller parts but one is a subset whose elements make a
signature, and linked sets share at least one signature.  Sets are compared within
bands of similar size, which fix the number of parts, and once more across each
border between two bands.

A subset that only holds shingles of some widespread passage says little, and so
does an empty one.  A set leaves such subsets out as long as enough parts remain
of which every subset tells something.  What counts as widespread is estimated from
a sample.  It decides how many candidates there are, never which links are found.

Sharing a signature only makes two sets candidates.  Comparing all pairs behind
a frequent signature would take quadratic work, so a first round compares each
set with one other only: of the smallest sets behind its signatures, the one it
meets most often.  Whatever that connects needs no further pairs.  A second
round does the same for large signatures whose sets are not yet connected, with
several other sets to choose from.  The last round takes all sets of signatures
that are still in different components.  Two of them meet if they also share one of
their rarest shingles, as linked sets must: pages of one template that are too
different to link share the template's shingles, but not those.  That leaves no
link unseen.

Documents with equal shingle sets are one node from the start.  Nodes and
shingles are 64-bit hashes.  Signatures, by far the most rows, keep 48 bits: equal
ones only make candidates, so a chance match costs a comparison and no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.shingles import _mixed, shingle_sets
from tidewater.llm.tables import portions, stored

#: Two sets link when 100 * shared >= SIMILAR * all.
SIMILAR = 80
BAND_GROWTH = 1.5625
#: Smaller parts of each part of the domain.
SMALLER = 3
#: Bytes of text that a worker turns into shingle sets at a time.
PORTION = 2_000_000
SKETCH_WORDS = 8
SIGNATURE_BITS = np.uint64((1 << 48) - 1)
#: Up to so many sets (8 bytes each) are looked up by sending their keys to every task.
MAX_SENT_KEYS = 2_000_000
#: A shingle is widespread if it stands in so many texts of a sample of one in SAMPLE_EVERY.
SAMPLE_EVERY, SAMPLE_TEXTS, MAX_WIDESPREAD, BITMAP_BITS = 16, 3, 500_000, 1 << 25
#: Signatures of more sets than LARGE_GROUP get a second round with HUBS sets to choose from.
LARGE_GROUP, HUBS = 16, 8
#: A set is compared with so many of the sets it was dealt to, those it shares most signatures with.
CHOICES = 3
_EDGES = [1]
while _EDGES[-1] < 1 << 40:
    _EDGES.append(int(np.ceil(_EDGES[-1] * BAND_GROWTH)))
_BANDS = np.array(_EDGES)


def most_differences(size_a, size_b):
    """Most elements in which linked sets of these sizes can differ."""
    return (100 - SIMILAR) * (size_a + size_b) // (100 + SIMILAR)


def comparisons(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The comparisons that sets of these sizes take part in: set, name and differences to allow for."""
    band = np.searchsorted(_BANDS, sizes, "right") - 1
    below, largest = _BANDS[band] - 1, _BANDS[band + 1] - 1
    across = lambda border: most_differences(border, border * 100 // SIMILAR)
    every = np.ones(len(sizes), dtype=bool)
    rows = [
        (every, 2 * band, most_differences(largest, largest)),
        (sizes * 100 // SIMILAR > largest, 2 * band + 1, across(largest)),
        ((band > 0) & (below * 100 >= sizes * SIMILAR), 2 * band - 1, across(below)),
    ]
    parts = [(np.flatnonzero(taken), name[taken], differences[taken]) for taken, name, differences in rows]
    return tuple(np.concatenate(column) for column in zip(*parts))


def _widespread(shingles: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which shingles are in the bitmap."""
    bit = shingles & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def signatures(shingles: np.ndarray, bounds: np.ndarray, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of many sets, and the number of the set that each belongs to.

    ``shingles`` has all sets one after the other, each sorted and none empty, set i
    from ``bounds[i]`` on; ``bitmap`` holds the widespread shingles.
    """
    sizes = np.diff(bounds)
    owner, name, differences = comparisons(sizes)
    enough = differences // 2 + 1  # of so many parts, one has a single difference at most
    parts = enough + enough // 8
    smaller = parts * SMALLER
    base = np.concatenate([[0], np.cumsum(smaller)])
    # Every comparison goes through its set's elements.
    taken = sizes[owner]
    comparison = np.repeat(np.arange(len(owner)), taken)
    at = np.arange(len(comparison)) + np.repeat(bounds[owner] - np.cumsum(taken) + taken, taken)
    each = shingles[at]
    # Parts are equal ranges of the hash, so each is a stretch of the sorted set.
    number = ((each >> np.uint64(32)) * smaller.astype(np.uint64)[comparison]) >> np.uint64(32)
    count = np.bincount(number.astype(np.int64) + base[comparison], minlength=base[-1])
    ends = np.concatenate([[0], np.cumsum(count)])
    total = lambda values: np.diff(np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[ends])
    # One row per part; column k stands for all its smaller parts but the k-th.
    rows = lambda values: values.reshape(-1, SMALLER)
    without = lambda held: rows(held).sum(axis=1, keepdims=True, dtype=held.dtype) - rows(held)
    rare = without(total((~_widespread(each, bitmap)).astype(np.int64))) > 0
    held_any = without(count) > 0
    first_part = base[:-1] // SMALLER
    reached = lambda telling: np.add.reduceat(telling.all(axis=1).astype(np.int64), first_part) >= enough
    level = np.repeat(np.where(reached(rare), 0, np.where(reached(held_any), 1, 2)), parts)[:, None]
    telling = np.where(level == 0, rare, (level == 2) | held_any)
    # The smaller parts' places count too, so that elements cannot change places unseen.
    place = _mixed((np.arange(base[-1]) - np.repeat(base[:-1], smaller) + np.repeat(name << 40, smaller)).astype(np.uint64))
    found = _mixed(without(_mixed(total(_mixed(each)) + place)) + rows(place))
    return (found[telling] & SIGNATURE_BITS).view(np.int64), np.repeat(np.repeat(owner, parts), telling.sum(axis=1))


def rarest(shingles: np.ndarray, bitmap: np.ndarray) -> tuple[np.ndarray, int]:
    """The first shingles of a sorted set, rare ones before widespread ones, and how many count for the smaller set.

    Of two linked sets the larger shares one of these with the first ones of the
    smaller: otherwise too few would be left to share.
    """
    often = _widespread(shingles, bitmap)
    size = len(shingles)
    first = size - -(-SIMILAR * size // 100) + 1
    fewer = size - -(-2 * SIMILAR * size // (100 + SIMILAR)) + 1
    return np.concatenate([shingles[~often], shingles[often]])[:first], fewer


def node_of(shingles: np.ndarray) -> int | None:
    """Signed 64-bit key of a set; None for the empty set."""
    if not len(shingles):
        return None
    key = xxhash.xxh3_64_intdigest(shingles.tobytes())
    return key - (1 << 64) if key >> 63 else key


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of 512 groups of elements: they differ in no more bits than the sets in elements."""
    bits = np.bincount((shingles & np.uint64(SKETCH_WORDS * 64 - 1)).astype(np.int64), minlength=SKETCH_WORDS * 64)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _document_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, PORTION):
        sets = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:2],
                pa.array([node_of(s) for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([sketch(s) for s in sets], pa.list_(pa.int64())),
            ],
            ["doc_id", "text_key", "node", "n_shingles", "sketch"],
        )


def _distinct_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Nodes and sets, a portion at a time; copies within a task come once."""
    seen: set[int] = set()
    for batch in portions(batches, PORTION):
        found = []
        for shingles in shingle_sets(batch.column("text")):
            node = node_of(shingles)
            if node is not None and node not in seen:
                seen.add(node)
                found.append((node, shingles))
        if found:
            yield found


def _signature_rows(widespread: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _distinct_sets(batches):
            bounds = np.concatenate([[0], np.cumsum([len(shingles) for _, shingles in sets])])
            found, owner = signatures(np.concatenate([shingles for _, shingles in sets]), bounds, widespread.value)
            nodes = np.array([node for node, _ in sets], dtype=np.int64)[owner]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(nodes)], ["signature", "node"])

    return run


def _rarest_rows(widespread: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _distinct_sets(batches):
            found = [rarest(shingles, widespread.value) for _, shingles in sets]
            sizes = [len(first) for first, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(np.array([node for node, _ in sets], dtype=np.int64), sizes)),
                    pa.array(np.concatenate([first for first, _ in found]).view(np.int64)),
                    pa.array(np.concatenate([np.arange(len(first)) < fewer for first, fewer in found])),
                ],
                ["node", "shingle", "leading"],
            )

    return run


def _node_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for sets in _distinct_sets(batches):
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([node for node, _ in sets], pa.int64()),
                pa.array([s.view(np.int64) for _, s in sets], pa.list_(pa.int64())),
            ],
            ["node", "shingles"],
        )


def _sketch_distance(a: str, b: str) -> Column:
    """Bits in which two sketches differ: never more than the sets differ in elements."""
    bits = F.zip_with(f"{a}.sketch", f"{b}.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and sketches allow a link; never false for linked sets."""
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    close = (100 * size_a >= SIMILAR * size_b) & (100 * size_b >= SIMILAR * size_a)
    return close & (_sketch_distance(a, b) * (100 + SIMILAR) <= (100 - SIMILAR) * (size_a + size_b))


class JaccardJoin:
    """The steps of one join over ``docs`` (``doc_id``, ``text``)."""

    def __init__(self, docs: DataFrame):
        self.texts = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"
        )
        self.documents = stored(
            self.texts.mapInArrow(
                _document_nodes, "doc_id long, text_key long, node long, n_shingles long, sketch array<long>"
            ),
            "document-nodes",
        )
        self.nodes = self.documents.where("node IS NOT NULL").groupBy("node").agg(
            F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.min("text_key").alias("text_key")
        )
        self.widespread = docs.sparkSession.sparkContext.broadcast(self.widespread_shingles())

    def widespread_shingles(self) -> np.ndarray:
        """A bitmap with the most frequent shingles in a sample of the texts."""
        sample = self.texts.where(F.pmod("text_key", F.lit(SAMPLE_EVERY)) == 0).dropDuplicates(["text_key"]).select("text")
        counts = sample.mapInArrow(_node_sets, "node long, shingles array<long>").select(
            F.explode("shingles").alias("shingle")
        ).groupBy("shingle").agg(F.count("*").alias("texts"))
        often = counts.where(F.col("texts") >= SAMPLE_TEXTS).orderBy(F.desc("texts"), "shingle").limit(MAX_WIDESPREAD)
        bits = often.select("shingle").toPandas().shingle.to_numpy(np.int64).view(np.uint64) & np.uint64(BITMAP_BITS - 1)
        bitmap = np.zeros(BITMAP_BITS, dtype=np.uint8)
        bitmap[bits] = 1
        return np.packbits(bitmap, bitorder="little")

    def shared_signatures(self) -> DataFrame:
        """``signature``, ``hub`` and ``node`` for each set behind a signature of several sets.

        The hub is the signature's smallest node.
        """
        rows = self.texts.select("text").mapInArrow(_signature_rows(self.widespread), "signature long, node long")
        group = Window.partitionBy("signature")
        ends = {"hub": F.min("node").over(group), "last": F.max("node").over(group)}
        return stored(rows.withColumns(ends).where("hub != last").drop("last").distinct(), "shared-signatures")

    def texts_of(self, nodes: DataFrame) -> DataFrame:
        """One text for each node in ``nodes``, possibly more than once."""
        keys = stored(self.nodes.join(nodes, "node", "left_semi").select("text_key").distinct(), "wanted-texts")
        if keys.count() <= MAX_SENT_KEYS:
            keys = F.broadcast(keys)
        return self.texts.join(keys, "text_key", "left_semi").select("text")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The linked ones of ``pairs`` (``a``, ``b``), by their whole sets."""
        pairs = stored(pairs, "candidate-pairs")
        ends = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
        sets = self.texts_of(ends).mapInArrow(_node_sets, "node long, shingles array<long>")
        sets = stored(sets.dropDuplicates(["node"]), "node-sets")
        shared = F.size(F.array_intersect("set_a", "set_b"))
        every = F.size("set_a") + F.size("set_b") - shared
        return stored(
            pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .where(100 * shared >= SIMILAR * every)
            .select("a", "b"),
            "links",
        )

    def unsettled(self, shared: DataFrame, links: DataFrame) -> DataFrame:
        """Rows of the signatures whose sets ``links`` leave in several components.

        Each row gets the ``label`` of its component and the signature's ``members``.
        """
        labelled = shared.join(components(links), "node", "left").select(
            "signature", "node", F.coalesce("component", "node").alias("label")
        )
        groups = labelled.groupBy("signature").agg(
            F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("members")
        )
        rest = labelled.join(groups.where("low != high").select("signature", "members"), "signature")
        return stored(rest, "unsettled-signatures")

    def best_links(self, met: DataFrame, nodes: DataFrame) -> DataFrame:
        """For each ``b`` the link to the most similar ``a`` by size and sketch, if it is one.

        ``met`` has a row for each signature that ``a`` and ``b`` share.  The sets chosen
        from for one ``b`` are no more than its signatures.
        """
        often = F.sort_array(F.collect_list(F.struct("count", "a")), asc=False)
        pairs = met.groupBy("b", "a").count().groupBy("b").agg(F.slice(often, 1, CHOICES).alias("often"))
        pairs = pairs.select("b", F.explode("often.a").alias("a"))
        of = lambda name: nodes.select(F.col("node").alias(name), F.struct("n_shingles", "sketch").alias(f"{name}_set"))
        likely = pairs.join(of("a"), "a").join(of("b"), "b").where(_may_link("a_set", "b_set"))
        nearest = F.min_by("a", F.struct(_sketch_distance("a_set", "b_set"), "a"))
        return self.verified(likely.groupBy("b").agg(nearest.alias("a")).select("a", "b"))

    def links(self) -> DataFrame:
        """Links that connect every pair of similar sets, directly or through others."""
        shared = self.shared_signatures()
        nodes = stored(self.nodes, "nodes")
        first = shared.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
        links = self.best_links(first, nodes)

        large = self.unsettled(shared, links).where(F.col("members") > LARGE_GROUP)
        chosen = [F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(HUBS)]
        hubs = large.groupBy("signature").agg(F.array_distinct(F.array(*chosen)).alias("hubs"))
        met = large.join(hubs, "signature").select(F.explode("hubs").alias("a"), F.col("node").alias("b"))
        links = links.unionByName(self.best_links(met.where("a != b"), nodes))

        return links.unionByName(self.verified(self.remaining_pairs(self.unsettled(shared, links), nodes)))

    def remaining_pairs(self, unsettled: DataFrame, nodes: DataFrame) -> DataFrame:
        """Pairs of sets in different components that share one of their rarest shingles."""
        labels = stored(
            unsettled.select("node", "label").distinct().join(nodes.select("node", F.struct("n_shingles", "sketch").alias("set")), "node"),
            "unsettled-sets",
        )
        rows = self.texts_of(labels).mapInArrow(_rarest_rows(self.widespread), "node long, shingle long, leading boolean")
        rows = stored(rows.distinct(), "rarest-shingles").join(labels, "node")
        a, b = (rows.select("shingle", "leading", *[F.col(c).alias(f"{side}_{c}") for c in ("node", "label", "set")]) for side in "ab")
        smaller = F.struct("a_set.n_shingles", "a_node") < F.struct("b_set.n_shingles", "b_node")
        met = a.where("leading").drop("leading").join(b.drop("leading"), "shingle").where("a_label != b_label")
        return met.where(smaller & _may_link("a_set", "b_set")).select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included.  Documents without words have no shingles and link with nothing.
    Repeated rows belong together and appear each; a NULL ``doc_id`` takes part
    and never names a component unless it stands alone.
    """
    join = JaccardJoin(docs)
    labels = components(join.links())
    groups = join.documents.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    groups = groups.join(labels, "node", "left").where("n > 1 OR component IS NOT NULL").select(
        "node", "first", F.coalesce("component", "node").alias("component")
    )
    groups = stored(groups, "duplicate-nodes")
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "component").select("node", "component_id")
    return join.documents.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest ``doc_id``.

    Rows are told apart by a number of their own, so repeated ids and NULL ids
    are no exception.  A NULL id comes after all others.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    rows = stored(numbered, "numbered-documents", compression="zstd")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(
        F.col("doc_id").alias("row"), F.col("component_id").alias("component")
    )
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    ranked = rows.select("row", order.alias("order")).join(groups, "row")
    first = ranked.groupBy("component").agg(F.min_by("row", "order").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by near-duplication."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
