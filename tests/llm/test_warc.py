"""Archives against the pages written to them, and their files against the format."""

from __future__ import annotations

import base64
import hashlib
import os
import struct

import pytest
import zstandard

from smogline.llm.warc import DICTIONARY_FRAME, archive, read_archives, records, write_archives

SCHEMA = "page_id long, url string, html string, sha1 string, refers_to long"


def _pages() -> list[tuple]:
    """Pages made up for the test; many share their content."""
    html = [None, "", "<p>é\r\n\r\nWARC/1.1\r\n</p>", "<html>shared</html>", "y" * 300_000]
    rows = [(100 - i, f"http://example.org/ {i}\r\nX: y", html[i % 5], "x", 1) for i in range(60)]
    return [*rows, (7, None, "own", "x", 1), (None, "u", "<html>shared</html>", "x", 1), (50, "u", html[2], "x", 1), (50, "v", "other", "x", 1)]


def test_pages_come_back_from_their_archives(spark, scratch_dir):
    pages, path = _pages(), os.path.join(scratch_dir, "a")
    write_archives(spark.createDataFrame(pages, SCHEMA).repartition(4), path)
    found = read_archives(spark, path).collect()
    first = {}
    for page_id, _, html, *_ in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    expected = []
    for page_id, _, html, *_ in pages:
        data = (html or "").encode()
        refers_to = None if page_id is None or first[html or ""] == page_id else first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page_id, len(data), digest, "response" if refers_to is None else "revisit", refers_to, data if refers_to is None else None))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    key = lambda row: repr(row)
    assert sorted((tuple(bytes(r[c]) if isinstance(r[c], bytearray) else r[c] for c in columns) for r in found), key=key) == sorted(expected, key=key)
    assert {r["url"] for r in found if r["page_id"] == 100} == {"http://example.org/%200%0D%0AX:%20y"}


def test_every_record_is_a_frame_of_its_own(spark, scratch_dir):
    path = os.path.join(scratch_dir, "a")
    write_archives(spark.createDataFrame(_pages(), SCHEMA).coalesce(1), path)
    (name,) = [x for x in os.listdir(path) if x.startswith("part-")]
    with open(os.path.join(path, name), "rb") as file:
        data = file.read()
    magic, size = struct.unpack_from("<II", data)
    assert magic == DICTIONARY_FRAME
    shared, rest, n = zstandard.ZstdCompressionDict(data[8 : 8 + size]), data[8 + size :], 0
    while rest[:4] == zstandard.FRAME_HEADER:
        one = zstandard.ZstdDecompressor(dict_data=shared).decompressobj()
        text = one.decompress(rest)
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")
        rest, n = one.unused_data, n + 1
    assert n == len(_pages()) and len(rest) == 9  # the separator frame


@pytest.mark.parametrize("n", [1, 3, 2000])
def test_few_or_many_records_make_a_dictionary(n):
    blocks = [b"WARC/1.1\r\nContent-Length: 4\r\n\r\n%04d\r\n\r\n" % i for i in range(n)]
    assert [block for _, block in records(archive(blocks) + b"\n")] == [b"%04d" % i for i in range(n)]


def test_no_pages(spark, scratch_dir):
    path = os.path.join(scratch_dir, "a")
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert not read_archives(spark, path).collect()
