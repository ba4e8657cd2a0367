"""Token ids of a corpus in compact binary files, in ascending document order.

The files are Parquet with one row per segment of whole documents.  A segment
holds its documents' ids (``doc_ids``), their token counts (``sizes``), the
number of tokens before it in its file (``first``) and all tokens in ``data``,
packed in blocks of 1,024 ids by patched frame of reference::

    uint32  smallest id of the block
    uint8   width w in bits; uint16 number n of exceptions (one pad byte between)
    w * 128 bytes   id minus the smallest, its low w bits, 16 lanes of 64 values
    n * uint16      places of the exceptions
    n * uint32      what they have above w bits

The width covers ``PERCENT`` of the block's values; the rest are exceptions.
``blocks`` lists where each block starts, so that any range of tokens can be
read without unpacking what lies before it.  Numbers are little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import new_folder
from tidewater.llm.vocabulary import portions, tokenizer_file, vocabulary

BLOCK, LANES, SLOTS = 1024, 16, 64
PERCENT = 97
SEGMENT_IDS = 256 * BLOCK
_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("pad", "u1"), ("exceptions", "<u2")])
_FILE = "shard int, first long, doc_ids array<long>, sizes array<int>, blocks array<int>, data binary"

_ARROW_FILE = pa.schema({
    "shard": pa.int32(), "first": pa.int64(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32()),
    "blocks": pa.list_(pa.int32()), "data": pa.binary(),
})


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of (blocks, BLOCK) values as (blocks, width, LANES) words."""
    lanes = (values & np.uint64((1 << width) - 1)).reshape(len(values), SLOTS, LANES)
    words = np.zeros((len(values), width, LANES), dtype="<u8")
    for slot in range(SLOTS):
        word, shift = divmod(slot * width, 64)
        words[:, word] |= lanes[:, slot] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= lanes[:, slot] >> np.uint64(64 - shift)
    return words


def _unpacked(words: np.ndarray, width: int) -> np.ndarray:
    lanes = np.empty((len(words), SLOTS, LANES), dtype=np.uint64)
    for slot in range(SLOTS):
        word, shift = divmod(slot * width, 64)
        lanes[:, slot] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[:, slot] |= words[:, word + 1] << np.uint64(64 - shift)
    return (lanes & np.uint64((1 << width) - 1)).reshape(len(words), BLOCK)


def pack_ids(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Packed blocks and their start positions; the last block is filled up."""
    if not len(ids):
        return b"", np.empty(0, np.int32)
    full = np.pad(ids.astype(np.uint64), (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    least = full.min(axis=1)
    values = full - least[:, None]
    rank = BLOCK * PERCENT // 100 - 1
    common = np.partition(values, rank, axis=1)[:, rank]
    widths = np.maximum(1, np.ceil(np.log2(common.astype(np.float64) + 1))).astype(np.int64)
    pieces: list[bytes] = [b""] * len(full)
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        words = _packed(values[at], width)
        above = values[at] >> np.uint64(width)
        for k, block in enumerate(at.tolist()):
            places = np.flatnonzero(above[k])
            head = np.array([(least[block], width, 0, len(places))], dtype=_HEAD)
            pieces[block] = b"".join((
                head.tobytes(), words[k].tobytes(), places.astype("<u2").tobytes(), above[k][places].astype("<u4").tobytes()
            ))
    starts = np.cumsum([0, *map(len, pieces[:-1])])
    return b"".join(pieces), starts.astype(np.int32)


def unpack_ids(data: bytes, starts: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids of packed blocks."""
    if not count:
        return np.empty(0, np.uint32)
    heads = np.array([np.frombuffer(data, _HEAD, 1, at)[0] for at in starts], dtype=_HEAD)
    out = np.empty((len(starts), BLOCK), dtype=np.uint64)
    body = np.asarray(starts) + _HEAD.itemsize
    for width in np.unique(heads["width"]).tolist():
        at = np.flatnonzero(heads["width"] == width)
        words = np.stack([np.frombuffer(data, "<u8", width * LANES, body[b]) for b in at])
        out[at] = _unpacked(words.reshape(-1, width, LANES), width)
    for block in np.flatnonzero(heads["exceptions"]):
        n, width = int(heads["exceptions"][block]), int(heads["width"][block])
        tail = body[block] + width * LANES * 8
        places = np.frombuffer(data, "<u2", n, tail)
        out[block, places] |= np.frombuffer(data, "<u4", n, tail + 2 * n).astype(np.uint64) << np.uint64(width)
    return (out + heads["least"][:, None]).reshape(-1)[:count].astype(np.uint32)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Write the token ids of ``docs``, each document followed by ``end_id``.

    Documents stand in ascending ``doc_id`` order, NULL first, over the files
    and inside them.  A NULL text has the end id only.  Repeated rows are
    written each.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, first = vocabulary(tokenizer_path), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        sizes: list[int] = []
        held: list[np.ndarray] = []
        waiting = 0

        def segment() -> pa.RecordBatch:
            data, blocks = pack_ids(np.concatenate(held))
            row = {"shard": shard, "first": first, "doc_ids": doc_ids, "sizes": sizes, "blocks": blocks, "data": data}
            return pa.RecordBatch.from_pylist([row], _ARROW_FILE)

        for batch in batches:
            texts, keys = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            for part in portions(texts):
                ids, starts = words.encode(texts[part])
                ids = np.insert(ids, starts[1:], end_id)
                counts = np.diff(starts) + 1
                for key, count, end in zip(keys[part], counts.tolist(), np.cumsum(counts).tolist()):
                    doc_ids.append(key)
                    sizes.append(count)
                    held.append(ids[end - count : end])
                    waiting += count
                    if waiting >= SEGMENT_IDS:
                        yield segment()
                        first += waiting
                        doc_ids, sizes, held, waiting = [], [], [], 0
        if sizes:
            yield segment()

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, _FILE).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` per document.

    ``start`` counts all ids before the document; ``ids`` are little-endian 32-bit numbers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, first, doc_ids, sizes, blocks, data = (column[row] for column in batch.columns)
                ends = np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])
                ids = unpack_ids(data.as_py(), blocks.values.to_numpy(), int(ends[-1]))
                columns = [
                    pa.array(np.full(len(ends) - 1, shard.as_py(), dtype=np.int32)),
                    doc_ids.values,
                    pa.array(first.as_py() + ends[:-1], pa.int64()),
                    pa.Array.from_buffers(
                        pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                    ),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "place", "ids"])

    files = spark.read.schema(_FILE).parquet(folder)
    count = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    # One row per task that wrote files.
    shards = files.groupBy("shard").agg(F.sum(count).alias("n")).select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    found = files.mapInArrow(documents, "shard int, doc_id long, place long, ids binary")
    return found.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "ids")


def token_file_digests(tokens: DataFrame) -> DataFrame:
    """Token count and CRC-32 of the ids for each document."""
    count = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return tokens.select("doc_id", "start", count, F.crc32("ids").alias("ids_crc32"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' tokens to files, read them back and sum them up per document."""
    folder = new_folder(spark, "token-files")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"))
    return token_file_digests(read_token_files(spark, folder))
