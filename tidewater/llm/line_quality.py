"""Quality rules for documents, with lines that recur across a host's pages.

Boilerplate (menus, licence notes, cookie banners) recurs line by line in
documents that otherwise differ.  Every line is normalised and hashed together
with its host, and the documents that hold it are counted.  Copies of one text
also share all their lines, yet they are no boilerplate: finding them is the
job of de-duplication.  So a document counts towards a line only if at least a
tenth of its words are its own.  A copy with a few edits has many lines of its
own but hardly any words: words are therefore no longer its own if they stand in
a short phrase that a frequent line or enough other documents hold as well.
Lines above the limit are removed, and a document that loses more than half of
its words is rejected as depleted.

Line keys are 64 bits wide; two lines that collide add up their counts, which
matters only if their sum passes the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import row_key, stored

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 8
PHRASE = 5
#: Documents with fewer own words than one in OWN_PART are copies.
OWN_PART = 10
#: Up to so many documents (8 bytes each) are picked by sending their keys to every task.
MAX_SENT_KEYS = 2_000_000
_DIGITS = bytes.maketrans(b"123456789", b"000000000")
_FACTS = (
    "row_key long, doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, line_keys array<long>, line_words array<int>"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in some run of ``WINDOW`` words occurring twice or more."""
    if len(words) <= WINDOW:
        return 0
    codes = pd.factorize(np.array(words, dtype=object))[0].astype(np.uint64)
    n = len(words) - WINDOW + 1
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(WINDOW):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n] + np.uint64(1)
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    hits = np.union1d(order[1:][same], order[:-1][same])
    starts[hits] += 1
    starts[hits + WINDOW] -= 1
    return int((np.cumsum(starts)[:-1] > 0).sum())


def line_key(words: list[bytes], host: int) -> int:
    """Signed 64-bit key of a normalised line on one host."""
    key = xxhash.xxh64_intdigest(b" ".join(words), seed=host)
    return key - (1 << 64) if key >> 63 else key


def host_seed(host: str | None) -> int:
    return 0 if host is None else xxhash.xxh64_intdigest(host.encode(), seed=1)


def normalised_lines(text: str) -> list[list[bytes]]:
    """The words of each line, in lower case and with every digit as 0."""
    return [line.split() for line in text.lower().encode().translate(_DIGITS).split(b"\n")]


def _facts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, doc_id, host, text in zip(batch.row_key, batch.doc_id, batch.host, batch.text):
            text = text or ""
            words = text.encode().split()
            lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
            held: dict[int, int] = {}
            seed = host_seed(host)
            for line in normalised_lines(text):
                if line:
                    k = line_key(line, seed)
                    held[k] = held.get(k, 0) + len(line)
            rows.append((
                key,
                doc_id,
                len(words),
                len(text) - sum(map(text.count, WHITE_SPACE)),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated_words(words),
                np.fromiter(held.keys(), np.int64, len(held)),
                np.fromiter(held.values(), np.int32, len(held)),
            ))
        yield pd.DataFrame(rows, columns=[f.split()[0] for f in _FACTS.split(", ")] if rows else None)


def _phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The phrases of each document's own lines with the places of their words.

    Phrases of frequent lines come without a document, once per task.
    """
    seen: set[int] = set()
    for batch in batches:
        rows = []
        for key, host, text, frequent in zip(batch.row_key, batch.host, batch.text, batch.frequent):
            seed, common, at = host_seed(host), set(frequent), 0
            own: dict[int, set[int]] = {}
            # Phrases keep their digits: numbers that differ are own words.
            for line, words in zip(normalised_lines(text), text.lower().encode().split(b"\n")):
                whole = line_key(line, seed)
                if not line or whole in seen:
                    continue
                words, size = words.split(), min(PHRASE, len(line))
                phrases = [line_key(words[i : i + size], seed) for i in range(len(line) - size + 1)]
                if whole in common:
                    seen.add(whole)
                    rows += [(None, phrase, []) for phrase in phrases]
                    continue
                for i, phrase in enumerate(phrases, at):
                    own.setdefault(phrase, set()).update(range(i, i + size))
                at += len(line)
            rows += [(key, phrase, list(places)) for phrase, places in own.items()]
        yield pd.DataFrame({
            "row_key": pd.array([r[0] for r in rows], "Int64"),
            "phrase": np.array([r[1] for r in rows], np.int64),
            "places": pd.Series([r[2] for r in rows], dtype=object),
        })


def _borrowed_words(source: DataFrame, shared: DataFrame, max_documents: int) -> DataFrame:
    """Per ``row_key`` the words outside frequent lines that stand in frequent phrases.

    Only documents with a tenth of their words in frequent lines are looked at:
    the others have enough lines of their own.
    """
    doubtful = stored(
        shared.where(OWN_PART * F.col("shared_words") > F.col("n_words")).select(
            "row_key", F.col("held.line").alias("frequent")
        ).dropDuplicates(["row_key"]),
        "doubtful-documents",
    )
    keys = doubtful.select("row_key")
    if keys.count() <= MAX_SENT_KEYS:  # the other texts then stay where they are
        keys = F.broadcast(keys)
    texts = source.join(keys, "row_key", "left_semi")
    phrases = stored(
        texts.join(doubtful, "row_key").mapInPandas(_phrases, "row_key long, phrase long, places array<int>"), "phrases"
    )
    often = phrases.groupBy("phrase").agg(F.count("row_key").alias("documents"), F.count("*").alias("all")).where(
        (F.col("documents") > max_documents) | (F.col("all") > F.col("documents"))
    )
    return phrases.where("row_key IS NOT NULL").join(often.select("phrase"), "phrase").groupBy("row_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("borrowed_words")
    )


def judge_documents(
    docs: DataFrame, host: str = "source", max_documents: int = 10, min_words: int = 20, max_repeated: int = 30
) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id``, ``text``, host).

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` percent of them in repeated 8-word runs.  ``kept``: not
    base-failed, and at most half of the words stand in lines that more than
    ``max_documents`` documents of the host hold.  ``removed_lines`` has the
    keys of those lines and ``row_key`` identifies the row's content.  A NULL
    text counts as empty and fails; a NULL host is a host of its own; repeated
    rows are judged alike, each counting as a document.
    """
    source = docs.select(
        row_key("doc_id", host, "text").alias("row_key"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(host).cast("string").alias("host"),
        F.col("text"),
    )
    facts = stored(source.mapInPandas(_facts, _FACTS).withColumn("row", F.monotonically_increasing_id()), "line-facts")
    lines = facts.select(
        "row", "row_key", "n_words", F.explode(F.arrays_zip(F.col("line_keys").alias("line"), F.col("line_words").alias("words"))).alias("l")
    ).select("row", "row_key", "n_words", "l.line", "l.words")
    over = F.col("documents") > max_documents
    frequent = lines.groupBy("line").agg(F.count("*").alias("documents")).where(over).select("line")
    shared = stored(
        lines.join(frequent, "line")
        .groupBy("row", "row_key", "n_words")
        .agg(F.sum("words").alias("shared_words"), F.collect_list(F.struct("line", "words")).alias("held")),
        "shared-lines",
    )
    borrowed = _borrowed_words(source, shared, max_documents)
    own_words = F.col("n_words") - F.col("shared_words") - F.coalesce("borrowed_words", F.lit(0))
    held = shared.join(borrowed, "row_key", "left").select(
        "row", (OWN_PART * own_words >= F.col("n_words")).alias("own_text"), F.inline("held")
    )
    common = (
        held.where("own_text").groupBy("line").agg(F.count("*").alias("documents")).where(over).select("line")
    )
    removed = (
        held.join(common, "line")
        .groupBy("row")
        .agg(F.sum("words").alias("removed_words"), F.collect_list("line").alias("removed_lines"))
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    lost = F.coalesce(F.col("removed_words"), F.lit(0))
    return (
        facts.drop("line_keys", "line_words")
        .join(removed, "row", "left")
        .select(
            "row_key", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & (2 * lost <= F.col("n_words"))).alias("kept"),
            lost.alias("removed_words"),
            F.coalesce("removed_lines", F.array().cast("array<long>")).alias("removed_lines"),
        )
    )


def _without_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for text, host, gone in zip(batch.text, batch.host, batch.removed_lines):
            drop, seed = set(gone), host_seed(host)
            pairs = zip(text.split("\n"), normalised_lines(text))
            texts.append("\n".join(raw for raw, line in pairs if not line or line_key(line, seed) not in drop))
        yield batch[["row"]].assign(text=texts)


def clean_documents(docs: DataFrame, host: str = "source", **limits: int) -> DataFrame:
    """The kept rows of ``docs`` with all their columns, less the common lines.

    ``text`` loses the lines above the limit and ``n_chars``, where there is
    one, follows it.  Only texts that lose a line pass through Python again.
    """
    verdicts = (
        judge_documents(docs, host, **limits).where("kept").select("row_key", "removed_lines").dropDuplicates(["row_key"])
    )
    kept = docs.select(row_key("doc_id", host, "text").alias("row_key"), F.struct("*").alias("row")).join(verdicts, "row_key")
    whole = kept.where(F.size("removed_lines") == 0).select("row")
    cut = kept.where(F.size("removed_lines") > 0).select(
        "row", F.col("row.text").alias("text"), F.col(f"row.{host}").cast("string").alias("host"), "removed_lines"
    )
    schema = cut.select("row", "text").schema
    cut = cut.mapInPandas(_without_lines, schema).select(
        F.col("row").withField("text", F.col("text")).alias("row")
    )
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.select(F.col("row").withField("n_chars", F.length("row.text").cast(kind)).alias("row"))
    return whole.unionByName(cut).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the quality verdict for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_documents(docs).drop("row_key", "removed_lines")
