"""Removal of repeated byte strings by sorting suffixes only as deep as the threshold.

A most-significant-digit radix sort compares suffixes digit by digit and leaves
a group as soon as it has one member. Here the first digit is the anchor of a
window: the one of its 32-byte grams with the smallest hash. Equal windows have
equal anchors, at the same distance from their start, so neighbouring windows
with one anchor travel together as a segment. The second digit is the segment,
and only where one anchor begins different segments do the windows themselves
become the last digit, at the full depth. Groups that are equal to that depth
are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.llm import exchange as ex
from smogline.llm.text import BYTE_VALUES, joined, mixed, text_bytes, window_hashes

GRAM = 32
BLOCK_BYTES = 8 << 20
STRETCH = 1 << 17
SEGMENTS, WINDOWS = 1, 2
EARLIER, DIVERSE = 1, 2
RESULT = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbouring values."""
    n, size = len(values) - width + 1, 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])


def _from_grams(grams: np.ndarray, gram: int, length: int) -> np.ndarray:
    """Hash of every window from those of the grams that cover it, the last one overlapping."""
    n, out = max(0, len(grams) - (length - gram)), grams
    for at in [*range(gram, length - gram, gram), length - gram] if length > gram else []:
        out = joined(out[:n], grams[at : at + n])
    return out[:n]


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows that lie within one text, as (start, size, anchor hash, content hash) of their segments.

    Long inputs are cut into stretches of starts; a cut only splits a segment.
    """
    gram = min(GRAM, length)
    text_end = offsets[1:]
    for first in range(0, max(0, len(data) - length + 1), STRETCH):
        part = BYTE_VALUES[data[first : first + STRETCH + length - 1]]
        n = len(part) - length + 1
        grams = mixed(window_hashes(part, gram))
        windows = _from_grams(grams, gram, length)
        place = np.arange(len(grams), dtype=np.uint64)
        low = np.uint64((1 << 21) - 1)
        best = _smallest((grams & ~low) | place, length - gram + 1) & low
        valid = np.zeros(n + 1, np.int8)
        a, b = np.searchsorted(offsets, [first, first + n], "right")
        inner = np.arange(a - 1, min(b, len(text_end)))
        begin, end = np.maximum(offsets[inner], first) - first, np.minimum(text_end[inner] - length + 1, first + n) - first
        real = end > begin
        np.add.at(valid, begin[real], 1)
        np.add.at(valid, end[real], -1)
        valid = np.cumsum(valid[:-1]) > 0
        new = np.ones(n, bool)
        new[1:] = (best[1:] != best[:-1]) | ~valid[:-1]
        new[begin[real]] = True
        start = np.flatnonzero(new & valid)
        if not len(start):
            continue
        stop = np.ones(n, bool)
        stop[:-1] = new[1:] | ~valid[1:]
        size = np.flatnonzero(stop & valid) - start + 1
        content = joined(windows[start], windows[start + size - 1]) + size.astype(np.uint64)
        yield start + first, size, mixed(grams[best[start].astype(np.int64)]), content  # mixed: the smallest hashes would crowd the first buckets


class _Block:
    """The segments of a block's texts in order of (doc_id, start)."""

    def __init__(self, block: pa.Table, length: int):
        self.block, self.length = ex.in_order(block), length
        self.data, self.offsets = text_bytes(self.block["text"])
        parts = list(zip(*_segments(self.data, self.offsets, length), strict=True)) or [[np.empty(0, np.int64)]] * 2 + [[np.empty(0, np.uint64)]] * 2
        self.start, self.size, self.anchor, self.content = (np.concatenate(x) for x in parts)
        self.order, self.new = ex.first_rows(self.anchor, self.content)
        self.firsts = self.order[self.new]

    def _doc(self, start: np.ndarray) -> np.ndarray:
        return ex.ids_of(self.block)[np.searchsorted(self.offsets, start, "right") - 1]

    def segments_sent(self, number: int, buckets: int) -> pa.Table:
        return ex.questions(number, buckets, self.anchor[self.firsts], self.content[self.firsts], self._doc(self.start[self.firsts]))

    def open_windows(self, received: pa.Table) -> None:
        """Spread the first segment of each kind into windows where its anchor begins other kinds too."""
        self.answer = ex.answer_of(received, SEGMENTS)
        chosen = np.sort(self.firsts[self.answer == DIVERSE])
        sizes = self.size[chosen]
        self.window = np.repeat(self.start[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        anchor = np.repeat(self.anchor[chosen], sizes)
        key = np.empty(len(self.window), np.uint64)
        for first in range(0, len(self.data), STRETCH):
            i, j = np.searchsorted(self.window, [first, first + STRETCH])
            if i < j:
                gram = min(GRAM, self.length)
                hashes = _from_grams(mixed(window_hashes(BYTE_VALUES[self.data[first : first + STRETCH + self.length - 1]], gram)), gram, self.length)
                key[i:j] = hashes[self.window[i:j] - first]
        self.window_key, self.window_second = mixed(key), anchor
        self.window_order, self.window_new = ex.first_rows(self.window_key, self.window_second)

    def windows_sent(self, number: int, buckets: int) -> pa.Table:
        firsts = self.window_order[self.window_new]
        return ex.questions(number, buckets, self.window_key[firsts], self.window_second[firsts], self._doc(self.window[firsts]))

    def without_repeats(self, received: pa.Table) -> pa.Table:
        repeated = np.ones(len(self.start), bool)
        repeated[self.firsts] = (self.answer & EARLIER) > 0
        earlier = ~self.window_new
        earlier[self.window_new] = ex.answer_of(received, WINDOWS) > 0
        window = self.window[self.window_order[earlier]]
        begin = np.concatenate([self.start[repeated], window])
        end = np.concatenate([(self.start + self.size)[repeated], window + 1]) + self.length - 1
        cover = np.bincount(begin, minlength=len(self.data) + 1) - np.bincount(end, minlength=len(self.data) + 1)
        removed = np.cumsum(cover[:-1]) > 0
        edge = np.zeros(len(removed) + 1, bool)
        edge[1:-1] = removed[1:] != removed[:-1]
        edge[self.offsets] = True
        starts, ends = np.flatnonzero(edge[:-1] & removed), np.flatnonzero(edge[1:] & removed) + 1
        spans_at = np.searchsorted(starts, self.offsets)
        text_start = np.repeat(self.offsets[:-1], np.diff(spans_at))
        spans = pa.StructArray.from_arrays([pa.array(starts - text_start), pa.array(ends - text_start)], ["start", "end"])
        left = np.concatenate([[0], np.cumsum(~removed)])[self.offsets]
        kept = pa.Array.from_buffers(pa.binary(), len(self.block), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(self.data[~removed])])
        return pa.table(
            [self.block["doc_id"].combine_chunks(), np.diff(self.offsets), pa.ListArray.from_arrays(pa.array(spans_at, pa.int32()), spans), kept],
            names=["doc_id", "n_bytes", "spans", "kept"],
        )


def _compare_segments(sent: dict[str, np.ndarray]) -> np.ndarray:
    """EARLIER where a smaller document has the segment, DIVERSE where only other segments share its anchor."""
    order = np.lexsort((sent["doc"], sent["second"], sent["key"]))
    key, content = sent["key"][order], sent["second"][order]
    other_key = np.concatenate([[True], key[1:] != key[:-1], [True]])
    first = other_key[:-1] | np.concatenate([[True], content[1:] != content[:-1]])[: len(key)]
    group = np.cumsum(other_key[:-1]) - 1
    kinds = np.bincount(group, weights=first)[group]
    out = np.zeros(len(order), np.uint8)
    out[order] = np.where(first, np.where(kinds > 1, DIVERSE, 0), EARLIER)
    return out


def drop_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each document without the bytes of strings of ``length`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or before it in the same one;
    strings never span documents. Returns doc_id, n_bytes, the removed ``spans``
    as byte offsets, and the ``kept`` bytes. A null text is empty. Of repeated
    rows only the first keeps its text; null ids come first. Other columns of
    ``docs`` are not read.
    """
    n = ex.block_count(docs, BLOCK_BYTES)
    blocks = ex.in_blocks(docs, n)

    def segments(key: tuple, block: pa.Table) -> pa.Table:
        return _Block(block, length).segments_sent(key[0].as_py(), n)

    def windows(key: tuple, block: pa.Table, received: pa.Table) -> pa.Table:
        found = _Block(block, length)
        found.open_windows(received)
        return found.windows_sent(key[0].as_py(), n)

    def remove(block: pa.Table, received: pa.Table) -> pa.Table:
        found = _Block(block, length)
        found.open_windows(received)
        return found.without_repeats(received)

    first = blocks.groupBy("block").applyInArrow(segments, ex.QUESTION).groupBy("bucket").applyInArrow(lambda sent: ex.answers(sent, SEGMENTS, _compare_segments), ex.ANSWER)
    second = blocks.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(windows, ex.QUESTION).groupBy("bucket").applyInArrow(lambda sent: ex.answers(sent, WINDOWS, ex.seen_earlier), ex.ANSWER)
    return blocks.groupBy("block").cogroup(first.unionByName(second).groupBy("block")).applyInArrow(remove, RESULT)
