"""Web pages as WARC archives, and archives read in parallel byte ranges.

Writing: a page's record holds its HTTP response.  Of pages with equal, not
tiny payloads only the one with the smallest id is stored; the others become
``revisit`` records that refer to it.

Reading: Spark cuts the archives into ranges at every ``WARC/1.1`` line, also at
those that merely stand inside a payload.  Each piece is only a candidate.  Its
header tells where the next record must begin, which gives a pointer from
candidate to candidate.  Following the pointers from the start of each file,
with steps that double in every round, marks exactly the real records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.tables import new_folder, stored

MAGIC, RECORD_END = "WARC/1.1\r\n", "\r\n\r\n"
#: How the standard names a revisit that found the payload of an earlier record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Smaller payloads are stored each: a revisit record would save nothing.
MIN_SHARED_BYTES = 100
#: Revisits up to this number are sent to every task (40 bytes each); more are joined by shuffling.
MAX_SENT_REVISITS = 500_000


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as uncompressed WARC files.

    A NULL ``html`` is an empty payload and a NULL ``url`` an empty target.  Line
    breaks in a URL become spaces.  Repeated rows of one id are stored each, and
    ids that are NULL never stand for others.  Records are dated by the time of writing.
    """
    html = F.coalesce("html", F.lit(""))
    source = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"))
    digest, size = F.sha2("html", 256), F.octet_length("html")
    digests = stored(source.select("page_id", digest.alias("digest"), size.alias("bytes")), "payload-digests")
    shared = digests.where((F.col("bytes") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull()).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    ).where("refers_to < last").select("digest", "refers_to")
    revisits = stored(
        digests.join(shared, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct(),
        "revisits",
    )
    if revisits.count() <= MAX_SENT_REVISITS:
        revisits = F.broadcast(revisits)
    joined = source.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        size.cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    record = F.concat(
        F.lit(MAGIC), F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")),
        F.lit("\r\nWARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", " "),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "), size.cast("string"),
        F.when(revisit, F.concat(
            F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: "), name(F.col("refers_to"))
        )).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block,
    )
    joined.select(record.alias("value")).write.option("lineSep", RECORD_END).text(folder)


@F.pandas_udf(T.BinaryType())
def record_payload(pieces: pd.Series) -> pd.Series:
    """The payload of each record, given from behind its magic to its end."""
    ends = -len(RECORD_END)
    return pieces.map(lambda piece: payload_of(piece.partition(b"\r\n\r\n")[2][:ends]))


_PIECE = (
    "file string, range long, place long, bytes long, span long, head map<string,string>,"
    " payload_bytes long, payload_sha256 string, piece binary"
)


def payload_of(block: bytes) -> bytes:
    """What follows the HTTP header of a record's block."""
    return block.partition(b"\r\n\r\n")[2]


def _read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each piece lies in its byte range, and the record that it would begin.

    ``span`` is the distance from the piece's magic to the next record's, as
    the header claims it; NULL where there is no proper header.  Size and hash
    of the payload are given if the piece holds the record whole.
    """
    at: tuple[str, int] | None = None
    place = 0
    for batch in batches:
        rows = []
        for file, start, piece in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, start) != at:
                at, place = (file, start), 0
            head, gap, block = piece.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n") if b": " in line)
            length = fields.get(b"Content-Length", b"")
            row = dict.fromkeys(name.split()[0] for name in _PIECE.split(", "))
            row |= {"file": file, "range": start, "place": place, "bytes": len(piece), "piece": piece}
            if gap and length.isdigit() and len(length) < 19:
                row["span"] = len(MAGIC) + len(head) + len(gap) + int(length) + len(RECORD_END)
                row["head"] = [(k.decode("utf-8", "replace"), v.decode("utf-8", "replace")) for k, v in fields.items()]
                if len(block) == int(length) + len(RECORD_END):
                    payload = payload_of(block[: int(length)])
                    row |= {"payload_bytes": len(payload), "payload_sha256": hashlib.sha256(payload).hexdigest()}
            rows.append(row)
            place += len(piece) + len(MAGIC)
        yield pa.RecordBatch.from_pylist(rows, _ARROW_PIECE)


_ARROW_PIECE = pa.schema({
    "file": pa.string(), "range": pa.int64(), "place": pa.int64(), "bytes": pa.int64(), "span": pa.int64(),
    "head": pa.map_(pa.string(), pa.string()), "payload_bytes": pa.int64(), "payload_sha256": pa.string(), "piece": pa.binary(),
})


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """The ``file`` and ``at`` of all rows on the chain that starts at 0 in each file.

    ``pointers`` has ``file``, ``at`` and ``to``.  Each round marks what the marked
    rows point to and then lets every pointer skip as far again, so a chain of
    n records takes about log2(n) rounds.
    """
    chain = pointers.select("file", "at", "to", (F.col("at") == 0).alias("real"))
    marked = -1
    while True:
        chain = stored(chain, "record-chain")
        now = chain.where("real").count()
        if now == marked:
            return chain.where("real").select("file", "at")
        marked = now
        hit = chain.where("real AND to IS NOT NULL").select("file", F.col("to").alias("at"), F.lit(True).alias("hit"))
        skip = chain.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        chain = chain.join(hit, ["file", "at"], "left").join(skip, ["file", "to"], "left").select(
            "file", "at", F.col("beyond").alias("to"), (F.col("real") | F.coalesce("hit", F.lit(False))).alias("real")
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all uncompressed WARC files in ``folder``.

    Columns: ``head``, the record's header fields; ``payload`` with its size
    and SHA-256.  Text that looks like a record inside a payload is no record.
    Reading stops at the first broken record of a file, as nothing after it
    can be reached.
    """
    text = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.col("value").cast("binary").alias("piece"),
    )
    pieces = text.mapInArrow(_read_pieces, _PIECE)
    places = stored(pieces.select("file", "range", "place", "bytes", "span"), "record-candidates")
    before = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = places.groupBy("file", "range").agg(F.sum(F.col("bytes") + len(MAGIC)).alias("n")).select(
        "file", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    # A piece begins behind its magic; the first piece of a file has none.
    at = F.col("base") + F.col("place") - len(MAGIC)
    located = stored(places.join(ranges, ["file", "range"]).withColumn("at", at).where("at >= 0"), "located-candidates")
    real = follow_pointers(located.where("span IS NOT NULL").select("file", "at", (F.col("at") + F.col("span")).alias("to")))
    marked = located.join(real.withColumn("record", F.col("at")), ["file", "at"], "left")
    ordered = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    latest = lambda column: F.last(column, ignorenulls=True).over(ordered)
    owned = marked.withColumns({
        "record": latest("record"), "length": latest(F.when(F.col("record").isNotNull(), F.col("span")))
    }).where("record IS NOT NULL")
    whole = (F.col("record") == F.col("at")) & (F.col("bytes") + len(MAGIC) == F.col("span"))
    owned = stored(owned.select("file", "range", "place", "at", "record", "length", whole.alias("whole")), "record-pieces")
    key = ["file", "range", "place"]
    records = pieces.join(owned.where("whole").select(*key), key).select(
        "head", "payload_bytes", "payload_sha256", record_payload("piece").alias("payload")
    )
    broken = owned.where(~F.col("whole") & (F.col("at") < F.col("record") + F.col("length")))
    if broken.isEmpty():
        return records
    # A payload that quotes the magic was cut there; its pieces are put together again.
    part = F.struct("at", "head", "piece")
    mended = pieces.join(broken.select(*key, "at", "record"), key).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(part), lambda a, b: (a.at - b.at).cast("int")).alias("parts")
    )
    between = lambda whole, piece: F.concat(whole, F.lit(MAGIC.encode()), piece)
    piece = F.aggregate(F.slice("parts.piece", 2, F.size("parts")), F.get("parts.piece", F.lit(0)), between)
    mended = mended.select(F.get("parts.head", F.lit(0)).alias("head"), record_payload(piece).alias("payload"))
    return records.unionByName(mended.select(
        "head", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_sha256"), "payload",
    ))


def page_records(records: DataFrame) -> DataFrame:
    """One row per page from the records of :func:`write_archives`.

    A revisit record has no payload; its size and hash come from its header
    fields, which describe the payload that it refers to.
    """
    number = lambda field: F.regexp_extract(F.col("head")[field], "<urn:page:(-?[0-9]+)>", 1)
    page = lambda field: F.when(number(field) != "", number(field).cast("long"))
    revisit = F.col("head")["WARC-Type"] == "revisit"
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, F.col("head")["WARC-Payload-Length"].cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(F.col("head")["WARC-Payload-Digest"], ":", -1))
        .otherwise(F.col("payload_sha256")).alias("payload_digest"),
        F.col("head")["WARC-Type"].alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read the archives back and list their records."""
    folder = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return page_records(read_archives(spark, folder))
