"""Benchmark passages in training documents, searched in an FM-index of each shard.

A shard is a run of documents of a few megabytes. Only words that occur in the
benchmark can be part of a passage, so the index covers the runs of such words
that are long enough, and nothing else. Its Burrows-Wheeler transform lies in a
wavelet matrix; all passages are searched backwards at once, and occurrences are
located from sampled suffix positions.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.llm.batches import map_texts
from smogline.llm.text import LOWER, PLAIN_WORDS, stretches, text_bytes, word_bounds, word_hashes
from smogline.llm.wavelet import WaveletMatrix

SHARD_BYTES = 8 << 20
#: Benchmark text that one pass over the documents looks for.
PHRASE_BYTES = 16 << 20
SAMPLED = 8
SPANS = "array<struct<start:int,end:int>>"


class FMIndex:
    """Backward search over symbols from 1 up; 0 separates runs and also ends the sequence."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        order = self._suffix_order(sequence)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=symbols + 1))])
        self.last_column = WaveletMatrix.of(sequence[order - 1], int(symbols).bit_length())
        sampled = (order % SAMPLED == 0) | (sequence[order - 1] == 0)  # no walk crosses a separator
        self.position = np.where(sampled, order, -1)

    @staticmethod
    def _suffix_order(sequence: np.ndarray) -> np.ndarray:
        """Suffixes in order, by ranks of prefixes of doubling length."""
        rank, size, n = sequence.astype(np.int64), 1, len(sequence)
        while True:
            ahead = np.zeros(n, np.int64)
            ahead[: max(0, n - size)] = rank[size:] + 1
            key = rank * (max(n, int(rank.max(initial=0))) + 2) + ahead
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                return order
            size *= 2

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; phrases are rows, filled up with 0 in front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.last_column.length)
        for symbol in phrases.T[::-1]:
            live = np.flatnonzero((symbol > 0) & (low < high))
            symbol = symbol[live]
            low[live] = self.first[symbol] + self.last_column.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.last_column.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows begin, by stepping back to a sampled one."""
        out, steps, open_ = np.empty(len(row), np.int64), 0, np.arange(len(row))
        while len(open_):
            at = self.position[row]
            done = at >= 0
            out[open_[done]] = at[done] + steps
            open_, row, steps = open_[~done], row[~done], steps + 1
            symbol = self.last_column.access(row)
            row = self.first[symbol] + self.last_column.rank(symbol, row)
        return out


class Phrases:
    """The windows of benchmark items, as rows of word numbers."""

    def __init__(self, items: pa.Table, window: int):
        data, offsets = text_bytes(items["text"])
        data = LOWER[data]
        starts, ends, words_at = word_bounds(data, offsets, PLAIN_WORDS)
        self.words, number = np.unique(word_hashes(data, starts, ends), return_inverse=True)
        rows, item = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
        for i, (a, b) in enumerate(zip(words_at[:-1], words_at[1:], strict=True)):
            own = number[a:b] + 1
            if b - a >= window:
                rows.append(np.lib.stride_tricks.sliding_window_view(own, window))
            elif b > a:
                rows.append(np.pad(own, (window - len(own), 0))[None])
            item.append(np.full(len(rows[-1]) if b > a else 0, i))
        self.rows, self.item = np.concatenate(rows), np.concatenate(item)
        self.sizes = (self.rows > 0).sum(axis=1)
        self.ids = items["item_id"].cast(pa.string()).to_pylist()
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.words >> np.uint64(48)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, 0 for words that no item has."""
        out = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.likely[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
        out[maybe] = np.where(self.words[at] == hashes[maybe], at + 1, 0)
        return out

    def occurrences(self, number: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and phrase of every occurrence in a shard's words."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.rows) or not len(number):
            return none
        edge = np.ones(len(number) + 1, bool)
        edge[1:-1] = ((number[1:] > 0) != (number[:-1] > 0)) | (text[1:] != text[:-1])
        at = np.flatnonzero(edge)
        start, size = at[:-1], np.diff(at)
        long = (number[start] > 0) & (size >= self.sizes.min())
        start, size = start[long], size[long]
        if not len(start):
            return none
        place = np.cumsum(size + 1) - size - 1
        word = np.full(int((size + 1).sum()), -1)
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        word[np.repeat(place, size) + inner] = np.repeat(start, size) + inner
        index = FMIndex(np.where(word < 0, 0, number[word]), len(self.words))
        low, high = index.search(self.rows)
        count = high - low
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return word[index.locate(row)], np.repeat(np.arange(len(count)), count)

    def find(self, texts: pa.Array) -> dict[str, pa.Array]:
        data, offsets = text_bytes(texts)
        n_words, items, spans, words = [], [], [], []
        for first, last in stretches(offsets, SHARD_BYTES):
            part, at = LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
            starts, ends, words_at = word_bounds(part, at, PLAIN_WORDS)
            text = np.repeat(np.arange(last - first), np.diff(words_at))
            word, phrase = self.occurrences(self.numbers(word_hashes(part, starts, ends)), text)
            cover = np.bincount(word, minlength=len(starts) + 1) - np.bincount(word + self.sizes[phrase], minlength=len(starts) + 1)
            hit = np.cumsum(cover[:-1]) > 0
            found = np.unique(np.stack([text[word], self.item[phrase]]), axis=1)
            begins = np.flatnonzero(hit & np.concatenate([[True], ~hit[:-1] | (text[1:] != text[:-1])])[: len(hit)])
            stops = np.flatnonzero(hit & np.concatenate([~hit[1:] | (text[1:] != text[:-1]), [True]])[: len(hit)])
            n_words.append(np.diff(words_at))
            own_items, own_spans, own_words = ([[] for _ in range(last - first)] for _ in range(3))
            for i, item in found.T.tolist():
                own_items[i].append(self.ids[item])
            for i, a, b in zip(text[begins].tolist(), (starts[begins] - at[text[begins]]).tolist(), (ends[stops] - at[text[stops]]).tolist(), strict=True):
                own_spans[i].append({"start": a, "end": b})
            for i, a, b in zip(text[begins].tolist(), (begins - words_at[text[begins]]).tolist(), (stops + 1 - words_at[text[begins]]).tolist(), strict=True):
                own_words[i].append({"start": a, "end": b})
            items += own_items
            spans += own_spans
            words += own_words
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        n_words = pa.array(np.concatenate([np.empty(0, np.int64), *n_words]), pa.int64())
        return {"n_words": n_words, "items": pa.array(items, pa.list_(pa.string())), "spans": pa.array(spans, kind), "words": pa.array(words, kind)}


def _covered(spans: Column) -> Column:
    """How much the spans cover together; they may overlap."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("total"))
    grow = lambda s, x: F.struct(F.greatest(s["reach"], x["end"]).alias("reach"), (s["total"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["reach"], x["start"]))).alias("total"))
    return F.aggregate(F.array_sort(spans), start, grow, lambda s: s["total"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text without these byte spans, which may overlap."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    start = F.struct(F.lit(0).alias("reach"), F.lit("").cast("binary").alias("kept"))
    part = lambda s, x: F.concat(s["kept"], F.substring(data, s["reach"] + 1, F.greatest(F.lit(0), x["start"] - s["reach"])))
    cut = F.aggregate(F.array_sort(spans), start, lambda s, x: F.struct(F.greatest(s["reach"], x["end"]).alias("reach"), part(s, x).alias("kept")), lambda s: F.concat(s["kept"], F.substring(data, s["reach"] + 1, F.length(data))))
    return F.when(F.size(spans) > 0, cut.cast("string")).otherwise(text)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, carry: Iterable[str] = ()) -> DataFrame:
    """Where documents contain ``window`` consecutive words of a benchmark item, or a whole shorter one.

    Returns doc_id, text, n_words, n_hit (words inside an occurrence), the ids
    of the ``items`` found, as strings in order, and the ``spans`` to remove, as
    byte offsets. Words are lower-cased runs of letters and digits; a null or
    empty text has none. Items without a text or an id are left out. Columns
    named in ``carry`` come back in the struct ``row``. The benchmark is the
    query set: each pass over the documents looks for ``PHRASE_BYTES`` of it.
    """
    benchmark = benchmark.select("item_id", F.col("text").cast("string")).dropna().distinct()
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // PHRASE_BYTES) or 1
    lists = {"items": "array<string>", "spans": SPANS, "words": SPANS}
    row = [F.struct(*carry).alias("row")] if carry else []
    found = docs.select("doc_id", "text", *row, *(F.array().cast(kind).alias(name) for name, kind in lists.items()))
    for k in range(blocks):
        phrases = Phrases(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow(), window)
        result = ", ".join(f"{name} {kind}" for name, kind in {"n_words": "long", **lists}.items())
        found = map_texts(found, phrases.find, result, ["text", *lists, *(["row"] if carry else [])])
        found = found.select("doc_id", "n_words", "row.text", *(["row.row"] if carry else []), *(F.concat(f"row.{name}", name).alias(name) for name in lists))
    return found.select("doc_id", "text", "n_words", _covered(F.col("words")).alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"), "spans", *(["row"] if carry else []))
