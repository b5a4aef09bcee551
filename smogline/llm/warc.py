"""Web pages in WARC archives, compressed record by record with a shared dictionary.

Pages resemble each other, but a record that is compressed alone can't refer to
another. So each archive begins with a Zstandard dictionary built from its own
records, in a frame that readers without use for it skip. Every record follows
as a frame of its own and can be read without the others.

A page whose content was archived before becomes a revisit record, which names
the record that holds the content.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of pages in an archive, about; of its dictionary; of the records that the dictionary is built from, and of each of them.
ARCHIVE_BYTES, DICTIONARY_BYTES, SAMPLE_BYTES, SAMPLE_PART = 32 << 20, 32 << 10, 4 << 20, 64 << 10
#: Magic numbers of the skippable frames that hold the dictionary and the separator that Spark's text writer appends.
DICTIONARY_FRAME, SEPARATOR_FRAME = 0x184D2A5D, 0x184D2A50
#: A content that more than one page in so many share is looked up apart from the others.
HOT_SHARE = 1000
ID = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def originals(pages: DataFrame) -> DataFrame:
    """For each page whose content a page with a smaller id has too: page_id, ``sha1`` of the content, and that smallest id.

    Contents that very many pages share are few; they are joined by broadcast, so
    that no task gets all pages of one content. All others are joined by digest.
    """
    digests = pages.select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1"))
    first = digests.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    most = digests.count() // HOT_SHARE
    hot, rest = first.where(F.col("n") > most), first.where(F.col("n") <= most)
    usual = digests.join(F.broadcast(hot), "sha1", "left_anti")
    found = digests.join(F.broadcast(hot), "sha1").unionByName(usual.join(rest, "sha1"))
    return found.where("page_id > refers_to").select("page_id", "sha1", "refers_to").distinct()


def record(page_id: int | None, url: str | None, html: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a WARC record: a response with the page, or a revisit with its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + html
    name = lambda x: f"<{ID}{'' if x is None else x}>"
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date}
    if url is not None:
        # Control characters and spaces would end the field or the address.
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url)
    fields["WARC-Payload-Digest"] = f"sha1:{base64.b32encode(hashlib.sha1(html).digest()).decode()}"
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": REVISIT}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def dictionary(records: list[bytes]) -> bytes:
    """A dictionary from records spread evenly over the archive; too few records serve as they are."""
    step = max(1, sum(min(len(x), SAMPLE_PART) for x in records) // SAMPLE_BYTES)
    sample = [x[:SAMPLE_PART] for x in records[::step]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(sample)[-DICTIONARY_BYTES:]


def archive(records: list[bytes]) -> bytes:
    """The records as one file: the dictionary, a frame for each record, and a frame that takes in the separator."""
    shared = dictionary(records)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared))
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(shared)), shared, *map(compressor.compress, records), struct.pack("<II", SEPARATOR_FRAME, 1)])


def write_archives(pages: DataFrame, path: str, date: datetime.datetime | None = None) -> None:
    """Write ``page_id``, ``url`` and ``html`` of all pages as archives under ``path``.

    Of pages with equal content the one with the smallest page_id holds it, and
    the others refer to it. A null html is empty. Pages without an id always hold
    their content. Repeated rows are archived each. ``date`` is the records' date,
    by default the present. Other columns are not read.

    Spark's text writer stores each archive as a file, so archives are committed
    as a whole on any file system that Spark can write to.
    """
    date = (date or datetime.datetime.now(datetime.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").cast("string"), content.alias("html"), F.sha1(content).alias("sha1"))
    rows = rows.join(originals(pages), ["page_id", "sha1"], "left").select(F.col("page_id").cast("long"), "url", "html", F.col("refers_to").cast("long"))

    def archives(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([archive(held)])], ["value"])

        for part in parts:
            for row in zip(*(part[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                held.append(record(*(x.as_py() for x in row), date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield file()
                    held, size = [], 0
        if held:
            yield file()

    files = rows.mapInArrow(archives, "value binary").select(F.col("value").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive."""
    if not content:
        return
    _, size = struct.unpack_from("<II", content)
    shared = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(memoryview(content)[8 + size :], read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, value = line.decode().rstrip("\r\n").split(": ", 1)
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def _page(fields: dict[str, str], block: bytes, payload: bool) -> tuple:
    http, _, html = block.partition(b"\r\n\r\n")
    number = lambda x: int(x) if (x := fields.get(x, "").removeprefix(f"<{ID}").removesuffix(">")) else None
    new = fields["WARC-Type"] == "response"
    size = len(html) if new else int(re.search(rb"Content-Length: (\d+)", http)[1])
    sha1 = base64.b32encode(hashlib.sha1(html).digest()).decode() if new else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), html if new and payload else None, size, sha1, fields["WARC-Type"], number("WARC-Refers-To")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Every record of the archives under ``path``.

    Columns: page_id, url, ``payload`` (null for revisits, and everywhere
    without ``payload``), payload_bytes and payload_digest of the full content,
    record_type, and ``refers_to``, the page that holds a revisit's content.
    """

    def pages(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (x.as_py() for part in parts for x in part["content"]):
            held, size = [], 0
            for fields, block in records(content):
                held.append(_page(fields, block, payload))
                size += len(block)
                if size >= 8 << 20:
                    yield _batch(held)
                    held, size = [], 0
            yield _batch(held)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(pages, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in PAGE]
    return pa.RecordBatch.from_arrays([pa.array(x, kind.type) for x, kind in zip(columns, PAGE, strict=True)], schema=PAGE)
