"""Shards of nearly equal size that keep equal texts together.

Documents with the same text form one group that no cut may divide.  Groups
stand in the order of their text's hash, and each shard takes a contiguous
stretch of them.  The smallest capacity that lets a greedy pass fill all
groups into the given number of shards is found by binary search.  One pass
over the groups tests a whole fan of capacities, so several halvings of the
search interval cost a single job per shard.

Everything runs on DataFrame functions.  The Spark driver only sees sizes and
cut positions: a few hundred numbers for any input.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored, text_or_empty

PROBES = 127
BUCKET_BITS = 12
SLICE_ROWS = 65_536


class GroupEnds:
    """Running byte totals after each group, in group order."""

    def __init__(self, sized: DataFrame):
        groups = sized.groupBy("group").agg(F.sum("size").alias("bytes")).withColumn(
            "bucket", F.shiftright("group", 64 - BUCKET_BITS)
        )
        groups = stored(groups, "shard-groups")
        before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = groups.groupBy("bucket").agg(F.sum("bytes").alias("n")).select(
            "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
        )
        running = F.sum("bytes").over(Window.partitionBy("bucket").orderBy("group"))
        self.ends = stored(
            groups.withColumn("running", running).join(offsets, "bucket").select(
                "group", (F.col("offset") + F.col("running")).alias("end")
            ),
            "shard-ends",
        )
        top = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.max("bytes"), F.lit(0))).first()
        self.total, self.largest = int(top[0]), int(top[1])

    def last_at_most(self, targets: list[int]) -> list[int]:
        """For each target, the last group end that does not pass it; 0 if none."""
        targets = [min(t, self.total) for t in targets]  # beyond the last group there is nothing to find
        marks = sorted(set(targets))
        near = self.ends.where((F.col("end") > marks[0] - self.largest) & (F.col("end") <= marks[-1]))
        slot = F.size(F.filter(F.lit(marks), lambda mark: mark < F.col("end")))
        best = [0] * len(marks)
        for at, end in near.groupBy(slot.alias("slot")).agg(F.max("end")).collect():
            best[at] = end
        for i in range(1, len(best)):
            best[i] = max(best[i], best[i - 1])
        return [best[bisect_left(marks, t)] for t in targets]

    def first_at_least(self, target: int) -> int:
        """The first group end from ``target`` on; 0 where the target is not positive."""
        if target <= 0:
            return 0
        near = F.col("end").between(target, target + self.largest)
        return self.ends.where(near).agg(F.min("end")).first()[0]

    def smallest_capacity(self, shards: int) -> int:
        """The least number of bytes per shard with which all groups fit."""
        low = max(self.largest, -(-self.total // shards)) - 1
        high = -(-self.total // shards) + self.largest
        while high - low > 1:
            step = max(1, (high - low) // (PROBES + 1))
            tried = [c for c in range(low + step, high, step)][:PROBES]
            filled = [0] * len(tried)
            for _ in range(shards):
                filled = self.last_at_most([at + capacity for at, capacity in zip(filled, tried)])
            fits = bisect_left(filled, self.total)
            low, high = (tried[fits - 1] if fits else low), (tried[fits] if fits < len(tried) else high)
        return high

    def cuts(self, shards: int) -> list[int]:
        """Ends of all shards but the last: as even as the capacity allows."""
        capacity = self.smallest_capacity(shards)
        earliest = [self.total]
        for _ in range(shards - 1):
            earliest.append(self.first_at_least(earliest[-1] - capacity))
        cuts, at = [], 0
        for k, least in enumerate(earliest[:0:-1]):
            even = at + -(-(self.total - at) // (shards - k))
            at = max(least, self.last_at_most([min(even, at + capacity)])[0])
            cuts.append(at)
        return cuts


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id`` with its size, text checksum, shard and place in the shard.

    ``size`` is the text's UTF-8 length plus one; a NULL text counts as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps.  Repeated rows
    keep a slot each.  Without rows the result is empty.
    """
    text = text_or_empty()
    sized = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        "shard-sizes",
    )
    ends = GroupEnds(sized)
    cuts = ends.cuts(shards) if ends.total else []
    last = dict(ends.ends.where(F.col("end").isin(cuts)).select("end", "group").collect()) if cuts else {}
    shard: Column = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("group") > last[cut] if cut else F.lit(True)).cast("int")
    slices = sized.count() // SLICE_ROWS + 1
    placed = sized.withColumn("shard", shard).withColumn("slice", F.pmod(F.xxhash64("doc_id", "group"), F.lit(slices)))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "slice").agg(F.count("*").alias("n")).select(
        "shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "group"))
    return placed.withColumn("place", place).join(offsets, ["shard", "slice"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, copies together."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return shard_by_bytes(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
