"""Removal of repeated runs of words, found with a count-min sketch of all windows.

Every run of ``window`` words is counted in a sketch first. Its single row of
2**``SKETCH_BITS`` counters is kept sparse: each block of documents lists the
counters that its windows raise, and merging the lists adds the counters up. A
counter is never below a window's true count, so windows whose counter stays at
one are unique; all others are grouped exactly in a second pass.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.llm import exchange as ex
from smogline.llm.text import SPACED_WORDS, joined, stretches, text_bytes, window_hashes, word_bounds, word_hashes

#: Counters of the sketch as a power of two: far more than windows, as unused ones take no space.
SKETCH_BITS = 40
BLOCK_BYTES = 8 << 20
SKETCH, EXACT = 1, 2
RESULT = "doc_id long, n_words long, n_removed long, kept string"
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


class _Windows:
    """All windows of a block in order of (doc_id, start), and what the corpus says about them."""

    def __init__(self, block: pa.Table, window: int):
        self.block, self.window = ex.in_order(block), window
        data, offsets = text_bytes(self.block["text"])
        hashes, counts = [], []
        for first, last in stretches(offsets):
            part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            starts, ends, words_at = word_bounds(part, at, SPACED_WORDS)
            hashes.append(word_hashes(part, starts, ends))
            counts.append(np.diff(words_at))
        self.words = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        self.n_words = np.concatenate(counts) if counts else np.empty(0, np.int64)
        text_end = np.repeat(np.cumsum(self.n_words), self.n_words)
        keys = window_hashes(self.words, window)
        self.start = np.flatnonzero(np.arange(len(keys)) + window <= text_end[: len(keys)])
        self.key = keys[self.start]
        self.counters, self.counter_of, raised = np.unique(self.key >> np.uint64(64 - SKETCH_BITS), return_inverse=True, return_counts=True)
        self.counters <<= np.uint64(64 - SKETCH_BITS)
        self.repeated_here = raised > 1

    def keep_repeated(self, received: pa.Table) -> None:
        """Leave only windows whose counter is above one, and sort out the first of each here."""
        chosen = (self.repeated_here | (ex.answer_of(received, SKETCH) > 0))[self.counter_of]
        self.start, self.key = self.start[chosen], self.key[chosen]
        self.second = window_hashes(joined(self.words, self.words), self.window)[self.start]
        self.order, self.new = ex.first_rows(self.key, self.second)

    def sent(self, number: int, buckets: int) -> pa.Table:
        firsts = self.order[self.new]
        doc = np.repeat(ex.ids_of(self.block), self.n_words)[self.start[firsts]]
        return ex.questions(number, buckets, self.key[firsts], self.second[firsts], doc)

    def without_repeats(self, received: pa.Table) -> pa.Table:
        earlier = ~self.new
        earlier[self.new] = ex.answer_of(received, EXACT) > 0
        begin = self.start[self.order[earlier]]
        cover = np.zeros(len(self.words) + 1, np.int32)  # no two windows of a block share a start
        cover[begin] += 1
        cover[begin + self.window] -= 1
        removed = np.cumsum(cover[:-1]) > 0
        ends = np.cumsum(self.n_words)
        n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[np.concatenate([[0], ends])])
        kept = []
        for text, end, n, gone in zip(self.block["text"].to_pylist(), ends, self.n_words, n_removed, strict=True):
            words = (text or "").encode().split()
            kept.append(b" ".join(itertools.compress(words, ~removed[end - n : end]) if gone else words).decode())
        return pa.table([self.block["doc_id"].combine_chunks(), self.n_words, n_removed, kept], schema=_RESULT)


def drop_repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Each document without the words that repeat an earlier run of ``window`` words.

    A word goes if a window covering it also starts earlier: in a document with
    a smaller id, or before it in the same one. Returns doc_id, n_words,
    n_removed and ``kept``, the other words joined by one space. A null or empty
    text has no words. Of repeated rows only the first keeps its words; null ids
    come first. Other columns of ``docs`` are not read.
    """
    n = ex.block_count(docs, BLOCK_BYTES)
    blocks = ex.in_blocks(docs, n)

    def sketch(key: tuple, block: pa.Table) -> pa.Table:
        return ex.questions(key[0].as_py(), n, _Windows(block, window).counters)

    def ask(key: tuple, block: pa.Table, received: pa.Table) -> pa.Table:
        found = _Windows(block, window)
        found.keep_repeated(received)
        return found.sent(key[0].as_py(), n)

    def remove(block: pa.Table, received: pa.Table) -> pa.Table:
        found = _Windows(block, window)
        found.keep_repeated(received)
        return found.without_repeats(received)

    merged = blocks.groupBy("block").applyInArrow(sketch, ex.QUESTION).groupBy("bucket").applyInArrow(lambda sent: ex.answers(sent, SKETCH, ex.seen_elsewhere), ex.ANSWER)
    exact = blocks.groupBy("block").cogroup(merged.groupBy("block")).applyInArrow(ask, ex.QUESTION).groupBy("bucket").applyInArrow(lambda sent: ex.answers(sent, EXACT, ex.seen_earlier), ex.ANSWER)
    return blocks.groupBy("block").cogroup(merged.unionByName(exact).groupBy("block")).applyInArrow(remove, RESULT)
