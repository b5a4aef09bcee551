"""Byte-level BPE: texts to token ids by ranked merges, and back by joining byte pieces.

Texts fall apart into words by the vocabulary's split pattern. All distinct
words that a worker has not met are merged together: their bytes lie in one
array, and each round joins the lowest-ranked, leftmost pair of every word that
still has one.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.batches import map_texts
from smogline.llm.word_cache import WordCache

#: How a text splits into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Words of about so many characters are looked up together.
STRETCH = 1 << 19
#: Distinct words that a worker remembers, and how many are merged together.
REMEMBERED, LOT = 150_000, 20_000
#: Words of more bytes are merged one by one: they would need a round for every merge.
LONG = 300


class Merges:
    """A rank file's pieces, and the rank of every pair of pieces that joins into another."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.size = max(ranks.values()) + 1
        self.byte = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = {
            ranks[piece[:cut]] * self.size + ranks[piece[cut:]]: rank
            for piece, rank in ranks.items()
            for cut in range(1, len(piece))
            if piece[:cut] in ranks and piece[cut:] in ranks
        }
        self.pair = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[x] for x in self.pair.tolist()], np.int64)
        self.keys = self.pair.tolist()
        self.cache = WordCache(self.merge, REMEMBERED, LOT)
        self.split = regex.compile(SPLIT)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.joined[at], self.size)

    def merge_long(self, data: bytes) -> np.ndarray:
        """Ids of one word, taking the lowest-ranked, leftmost pair from a heap each time."""
        n, none = len(data), self.size
        piece = self.byte[np.frombuffer(data, np.uint8)]
        rank = np.append(self._ranks(piece[:-1], piece[1:]), none)
        heap = (rank * n + np.arange(n))[rank < none].tolist()
        heapq.heapify(heap)
        piece, rank, before, after = piece.tolist(), rank.tolist(), list(range(-1, n - 1)), list(range(1, n + 1))
        while heap:
            found, at = divmod(heapq.heappop(heap), n)
            if rank[at] != found:
                continue
            gone = after[at]
            piece[at], piece[gone], rank[gone], after[at] = found, -1, none, after[gone]
            if after[at] < n:
                before[after[at]] = at
            for left, right in ((before[at], at), (at, after[at])):
                if left < 0:
                    continue
                rank[left] = none
                if right < n:
                    key = piece[left] * self.size + piece[right]
                    place = bisect_left(self.keys, key)
                    if place < len(self.keys) and self.keys[place] == key:
                        rank[left] = int(self.joined[place])
                        heapq.heappush(heap, rank[left] * n + left)
        return np.array([x for x in piece if x >= 0], np.int64)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words end to end, and how many each has."""
        data = [word.encode("utf-8", "replace") for word in words]
        done = []
        for number in [i for i, x in enumerate(data) if len(x) > LONG]:
            found = self.merge_long(data[number])
            done.append((np.full(len(found), number), found))
            data[number] = b""
        sizes = np.array([len(x) for x in data], np.int64)
        piece, word = self.byte[np.frombuffer(b"".join(data), np.uint8)], np.repeat(np.arange(len(data)), sizes)
        rank = np.full(len(piece), self.size)
        rank[:-1] = np.where(word[1:] == word[:-1], self._ranks(piece[:-1], piece[1:]), self.size)
        while len(piece):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            place = np.arange(len(piece))
            best = np.minimum.reduceat(rank * len(piece) + place, first)
            live = best < self.size * len(piece)
            over = np.repeat(~live, np.diff(np.append(first, len(piece))))
            done.append((word[over], piece[over]))
            at = best[live] % len(piece)
            piece[at] = rank[at]
            keep = ~over
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            changed = moved[at]
            piece, word = piece[keep], word[keep]
            rank = rank[keep]
            for here in (changed, changed[changed > 0] - 1):
                there = np.minimum(here + 1, len(piece) - 1)
                rank[here] = np.where((there > here) & (word[there] == word[here]), self._ranks(piece[here], piece[there]), self.size)
        word = np.concatenate([np.empty(0, np.int64), *(x[0] for x in done)])
        piece = np.concatenate([np.empty(0, np.int64), *(x[1] for x in done)])
        return piece[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(data))

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        ids, ends, words, texts_at = [np.empty(0, np.int32)], [0], [], []

        def look_up() -> None:
            found, counts = self.cache(words)
            total = np.concatenate([[0], np.cumsum(counts)])
            ends.extend((total[texts_at] + ends[-1]).tolist())
            ids.append(found)
            words.clear()
            texts_at.clear()

        size = 0
        for text in texts:
            text = text.as_py() or ""
            words += self.split.findall(text)
            texts_at.append(len(words))
            size += len(text)
            if size > STRETCH:
                look_up()
                size = 0
        if texts_at:
            look_up()
        return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))}


@functools.lru_cache(maxsize=2)
def _merges(path: str) -> Merges:
    with open(path, "rb") as file:
        return Merges(file.read())


def _path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(docs: DataFrame, tokenizer_dir: str | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each row's doc_id and its text's token ``ids``; a null or empty text has none.

    ``tokenizer_dir`` holds the vocabulary on every machine and defaults to
    TOKENIZER_DIR. No text is read as a special token. Columns named in
    ``carry`` come back in the struct ``row``.
    """
    path = _path(tokenizer_dir)
    return map_texts(docs, lambda texts: _merges(path).encode(texts), "ids array<int>", carry)


def decode(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, ids and the ``data`` that the ids stand for, as bytes; null ids stand for none.

    The vocabulary is one literal, from which Spark takes each id's piece by its place.
    """
    with open(_path(tokenizer_dir), "rb") as file:
        ranks = sorted((int(rank), base64.b64decode(piece).hex()) for piece, rank in map(bytes.split, file))
    places = dict(ranks)
    pieces = F.split(F.lit(",".join(places.get(i, "") for i in range(ranks[-1][0] + 1))), ",")
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    # Texts of any bytes: Spark joins texts, not binary values, and neither way changes a byte.
    data = F.array_join(F.transform(ids, lambda i: F.unhex(F.get(pieces, i)).cast("string")), "").cast("binary")
    return encoded.select("doc_id", ids.alias("ids"), data.alias("data"))
