"""Write web pages as dictionary-compressed WARC archives, and read archives back.

Each file starts with a skippable Zstandard frame that holds a dictionary built from records of
the file. Every record follows as a frame of its own, compressed with that dictionary, so one
record can be read without the others although records are small. A payload that was archived
before becomes a revisit record, which names the first one and has no body.

Spark writes the files itself, so they can lie in any store it knows. Its text writer puts a
separator after each row; an empty skippable frame serves as one, which readers pass over.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The magic numbers of a skippable frame with a dictionary, and of an ordinary one.
DICTIONARY_MAGIC = bytes.fromhex("5d2a4d18")
EMPTY_FRAME = bytes.fromhex("502a4d18") + bytes(4)
SMALLEST_REVISITED = 100
FIELDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, payload binary")


def record(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None,
           payload: bytes, date: str) -> bytes:
    """One WARC/1.1 record. ``refers_to`` makes it a revisit, whose payload is left out."""
    target = " ".join((url or "").split())
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target}').urn}>"),
        ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Page-Id", page_id), ("Payload-Length", size), ("Refers-To-Page-Id", refers_to),
        ("WARC-Profile", None if refers_to is None else
         "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("Content-Type", "text/html"), ("Content-Length", len(payload) if refers_to is None else 0),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None and value != "")
    return f"WARC/1.1\r\n{head}\r\n".encode() + (payload if refers_to is None else b"") + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """The fields of one record; the payload's digest and size are those of its full content."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body, number = rest[:int(fields["Content-Length"])], lambda name: int(fields[name]) if name in fields else None
    digest, size, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), number("Payload-Length"), fields["WARC-Type"]
    if kind == "response" and (hashlib.sha256(body).hexdigest() != digest or len(body) != size):
        raise ValueError(f"damaged payload of page {fields.get('Page-Id')}")
    return (number("Page-Id"), fields.get("WARC-Target-URI"), size, digest, kind, number("Refers-To-Page-Id"),
            body if kind == "response" else None)


def build_dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on ``records``; too few of them serve as its raw content instead."""
    try:
        return zstandard.train_dictionary(size, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-size:].rjust(8, b"\0"), zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, path: str, dictionary_bytes: int = 65536, sample_bytes: int = 4 << 20) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of records with equal payloads of at least 100 bytes, the one with the smallest id is the
    response and the others revisit it; smaller payloads are always written. A null ``html`` is
    empty. Rows without an id are always written. Rows that repeat the smallest id are all
    responses. The dictionary of a file comes from its first ``sample_bytes`` of records, which
    is also all that a task holds. Other columns are ignored; ``path`` must not exist.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("payload"))
    sized = own.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
    large = sized.where((F.col("size") >= SMALLEST_REVISITED) & F.col("page_id").isNotNull())
    # Only digests and ids are grouped; each page's content moves once at most, to meet its reference.
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = (large.join(firsts.where("refers_to < last"), "digest").where("page_id > refers_to")
                     .select("page_id", "digest", "refers_to").distinct())
    joined = (own.withColumn("digest", F.sha2("payload", 256)).join(revisits, ["page_id", "digest"], "left")
                 .withColumn("size", F.octet_length("payload"))
                 .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[bytes] = []
        held, writer = 0, None

        def frames(records: list[bytes]) -> pa.RecordBatch:
            nonlocal writer
            start = []
            if writer is None:
                dictionary = build_dictionary(records, dictionary_bytes)
                content = dictionary.as_bytes()
                start = [DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content]
                writer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
            return pa.RecordBatch.from_arrays([pa.array(start + [writer.compress(r) for r in records], pa.binary())], ["value"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "size", "refers_to", "payload")]
            for page_id, url, digest, size, refers_to, payload in zip(*columns):
                waiting.append(record(page_id, url, digest, size, refers_to, payload, date))
                held += len(waiting[-1])
                if held >= sample_bytes:
                    yield frames(waiting)
                    waiting, held = [], 0
        if waiting:
            yield frames(waiting)

    frames = joined.mapInArrow(compress, "value binary").select(F.col("value").cast("string"))
    frames.write.option("lineSep", EMPTY_FRAME.decode()).option("compression", "none").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``; revisits have no ``payload``.

    Damaged payloads raise an error. A folder without records gives no rows.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                          ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                          ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for data in records_of(memoryview(content.as_buffer())):
                    rows.append(parse(data))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(split, FIELDS)


def records_of(content: memoryview) -> Iterator[bytes]:
    """The records of one archive, decompressed one at a time."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(content):
        if content[at + 1:at + 4] == EMPTY_FRAME[1:4] and content[at] >> 4 == 5:  # a skippable frame
            size = int.from_bytes(content[at + 4:at + 8], "little")
            if content[at:at + 4] == DICTIONARY_MAGIC:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(content[at + 8:at + 8 + size])))
            at += 8 + size
        else:
            frame = reader.decompressobj()
            parts, start = [], at
            while not frame.eof:
                parts.append(frame.decompress(content[at:at + 65536]))
                at += 65536
            at = min(at, len(content)) - len(frame.unused_data)
            if at <= start:
                raise ValueError("damaged archive")
            yield b"".join(parts)
