"""Byte-pair encoding of whole documents, with long texts encoded as a tree.

Short texts are encoded as they are.  A long text is halved until its parts
are small, and the parts are encoded in parallel by different tasks.  Joining
two encodings then only has to mend the place where they meet: a window of
text around the join is encoded again and grows until its first token agrees
with the left encoding and a later one with the right encoding.  A sequence of
byte-pair tokens is the encoding of its text exactly if each neighbouring pair
is the encoding of its own text, and every pair of the joined sequence stands
in one of the three encodings.  So the result equals the encoding of the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.vocabulary import BATCH_CHARS, Vocabulary, portions, tokenizer_file, vocabulary

PART_CHARS = 32_768
#: Token ids that are decoded and digested at a time.
BATCH_IDS = 1_000_000
#: Bytes next to a cut that a truncated special token or contraction may have changed.
MARGIN = 32


class Encoded:
    """UTF-8 text with its token ids and the byte position of each token."""

    def __init__(self, data: bytes, ids: np.ndarray, lengths: np.ndarray):
        self.data, self.ids = data, ids
        self.starts = np.concatenate([[0], np.cumsum(lengths[ids])])

    def whole_at(self, position: int) -> bool:
        """Whether a character starts at this byte."""
        return position >= len(self.data) or self.data[position] & 0xC0 != 0x80


def token_lengths(words: Vocabulary) -> np.ndarray:
    """UTF-8 bytes of each id: a byte-level vocabulary writes one character per byte."""
    sizes = np.zeros(words.tokenizer.get_vocab_size(), dtype=np.int64)
    for token, i in words.tokenizer.get_vocab().items():
        sizes[i] = len(token)
    return sizes


def joined(left: Encoded, right: Encoded, words: Vocabulary, lengths: np.ndarray) -> Encoded:
    """The encoding of two neighbouring texts, made from their own encodings."""
    data, middle, width = left.data + right.data, len(left.data), 4 * MARGIN
    while True:
        i = int(np.searchsorted(left.starts, max(middle - width, 0), "right")) - 1
        while i > 0 and not left.whole_at(left.starts[i]):
            i -= 1
        j = int(np.searchsorted(right.starts, min(width, len(right.data))))
        while j < len(right.ids) and not right.whole_at(right.starts[j]):
            j += 1
        start, end = int(left.starts[i]), middle + int(right.starts[j])
        found = np.array(words.encode_whole(data[start:end].decode()), dtype=np.uint32)
        if start == 0 and end == len(data):
            return Encoded(data, found, lengths)
        agrees = i == 0 or (
            found[0] == left.ids[i] and left.starts[i + 1] <= middle - MARGIN
        )
        if agrees and end == len(data):
            return Encoded(data, np.concatenate([left.ids[:i], found]), lengths)
        if agrees:
            places = start + np.concatenate([[0], np.cumsum(lengths[found])])
            theirs = middle + right.starts
            _, a, b = np.intersect1d(places[:-1], theirs[:-1], assume_unique=False, return_indices=True)
            same = (found[a] == right.ids[b]) & (places[a] >= middle + MARGIN) & (places[a + 1] <= end - MARGIN)
            if same.any():
                k = int(np.argmax(same))
                return Encoded(data, np.concatenate([left.ids[:i], found[: a[k]], right.ids[b[k] :]]), lengths)
        width *= 2


def joined_tree(parts: list[Encoded], words: Vocabulary, lengths: np.ndarray) -> Encoded:
    """Neighbours joined pairwise, level by level, until one encoding is left."""
    while len(parts) > 1:
        pairs = [joined(a, b, words, lengths) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[2 * len(pairs) :]
    return parts[0]


def _with_ids(path: str):
    """Replace each batch's last column, ``text``, by the texts' token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in portions(texts, BATCH_CHARS // 2):
                ids, starts = words.encode(texts[part])
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view(np.int32)))
                rest = [column.slice(part.start, part.stop - part.start) for column in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*rest, lists], [*batch.schema.names[:-1], "ids"])

    return run


def _join_parts(path: str):
    def run(parts: pa.Table) -> pa.Table:
        words = vocabulary(path)
        lengths = token_lengths(words)
        parts = parts.sort_by("part")
        encoded = [
            Encoded(text.encode(), np.asarray(ids, dtype=np.uint32), lengths)
            for text, ids in zip(parts["whole"].to_pylist(), parts["ids"].to_pylist())
        ]
        ids = joined_tree(encoded, words, lengths).ids.view(np.int32)
        return pa.table({"doc_id": parts["doc_id"].slice(0, 1), "ids": pa.array([ids], pa.list_(pa.int32()))})

    return run


def encode_documents(docs: DataFrame, path: str, part_chars: int = PART_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` for every row of ``docs``; a NULL text has no ids.

    Ids are those of the tokenizers library for the whole text, without added
    special tokens.  Texts over ``part_chars`` characters are encoded in parts
    and joined.  Repeated rows are encoded each.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > part_chars
    short = source.where(~is_long).mapInArrow(_with_ids(path), "doc_id long, ids array<int>")
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(part_chars))
    parts = source.where(is_long).withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", F.posexplode(F.transform(starts, lambda at: F.substring("text", at, F.lit(part_chars)))).alias("part", "text")
    )
    encoded = parts.repartition("row", "part").select("row", "doc_id", "part", F.col("text").alias("whole"), "text").mapInArrow(
        _with_ids(path), "row long, doc_id long, part int, whole string, ids array<int>"
    )
    return short.unionByName(encoded.groupBy("row").applyInArrow(_join_parts(path), "doc_id long, ids array<int>"))


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the ``text`` that each row's ``ids`` stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            for part in portions(batch.column("ids"), BATCH_IDS):
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*rows.columns, words.decode(rows.column("ids"))], [*rows.schema.names, "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def _sha256(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(text.as_buffer() or b"").hexdigest() for text in texts], pa.string())


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode ``docs``: token count and digests of ids and text per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            for part in portions(batch.column("ids"), BATCH_IDS):
                rows = batch.slice(part.start, part.stop - part.start)
                ids = rows.column("ids")
                offsets = pa.array(ids.offsets.to_numpy() - ids.offsets[0].as_py())
                numbers = pa.ListArray.from_arrays(offsets, ids.flatten().cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pc.list_value_length(ids).cast(pa.int64()),
                        _sha256(pc.binary_join(numbers, ",")),
                        _sha256(words.decode(ids)),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return encode_documents(docs, path).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests for every document with the 50K byte-level vocabulary."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_digests(docs, tokenizer_file("byte_bpe_50k.json"))
