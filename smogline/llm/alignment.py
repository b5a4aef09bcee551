"""Which tokens of one vocabulary stand for which tokens of another.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
a group ends; tokens of one group are linked. Most groups hold one token of each
side, so from the number of tokens by which one side is ahead, whole stretches of
ends are compared at once, twice as long after each success. Only at the group
that breaks a stretch are ends looked at one by one, and the lead changes.

How many documents of the whole corpus hold a pair linked then tells usual links
from chance ones. A block of documents sends each of its pairs once, however
often its texts hold it.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import os
import posixpath
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from smogline.llm.bpe import SPLIT
from smogline.llm.word_cache import WordCache
from smogline.session import work_dir
from smogline.sources.files import materialize

BYTE_RANKS, BYTE_TOKENIZER, PIECES = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text that are aligned together, and whose pairs are sent together.
STRETCH_BYTES, BLOCK_BYTES = 1 << 20, 16 << 20
#: The rank file's library can't split longer runs of white space.
LONG_SPACE = re.compile(r"\s{50000}")
#: The word pieces' vocabulary never joins a space to what stands before it, but for other spaces.
SPACED = re.compile(" +[^ ]*")
REMEMBERED, LOT = 150_000, 20_000
FOUND = pa.schema([
    *((c, pa.int64()) for c in ("block", "doc_id", "n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()),
    ("links", pa.binary()), ("times", pa.binary()), ("pair", pa.int64()), ("docs", pa.int64()),
])
FOUND_DDL = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, times binary, pair long, docs long"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def inner_tokens(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """The tokens of each side that don't end a group, from both sides' ends, which share the last one."""
    inner_a, inner_b = [], []
    i, j, n = 0, 0, len(a)
    while i < n:
        if a[i] == b[j]:
            i, j, width = i + 1, j + 1, 2
            while i < n and a[i : i + width] == b[j : j + width]:
                i, j, width = i + width, j + width, 2 * width
            while width > 1 and i < n:
                width //= 2
                if a[i : i + width] == b[j : j + width]:
                    i, j = i + width, j + width
            if i >= n:
                break
        while (x := a[i]) != (y := b[j]):
            if x < y:
                inner_a.append(i)
                i += 1
            else:
                inner_b.append(j)
                j += 1
        i, j = i + 1, j + 1
    return inner_a, inner_b


@dataclass
class Side:
    """Ids of some texts end to end, and how many each text has."""

    ids: np.ndarray
    counts: np.ndarray

    def only(self, texts: np.ndarray) -> Side:
        return Side(self.ids[np.repeat(texts, self.counts)], self.counts[texts])


class Pieces:
    """The bytes of every token of a vocabulary."""

    def __init__(self, pieces: list[bytes]):
        self.lengths = np.array([len(x) for x in pieces], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        digits = [str(i).encode() for i in range(len(pieces))]
        self.width = len(digits[-1])
        self.digits = np.frombuffer(b"".join(x.ljust(self.width, b"\0") for x in digits), np.uint8).reshape(-1, self.width)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        before = np.cumsum(lengths) - lengths
        return self.data[np.repeat(self.starts[ids] - before, lengths) + np.arange(lengths.sum())]


class Tokenizers:
    """Both tokenizers. The first reads a space before each text, which the second adds itself."""

    def __init__(self, folder: str):
        self.folder = folder
        with open(os.path.join(folder, BYTE_RANKS), "rb") as file:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        names = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        byte = lambda i, name: bytes([int(name[1:-1], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
        self.pieces_a = Pieces(sorted(ranks, key=ranks.get))
        self.pieces_b = Pieces([byte(i, name) for i, name in enumerate(names)])
        self.space = self.b.piece_to_id("▁")
        self.words = WordCache(self._word_ids, REMEMBERED, LOT)

    @functools.cached_property
    def patient(self) -> Tokenizer:
        """The first tokenizer again, in a library that is slower and can split any text."""
        found = Tokenizer.from_file(os.path.join(self.folder, BYTE_TOKENIZER))
        found.encode_special_tokens = True
        return found

    def _ids(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.a.encode_to_numpy(text, disallowed_special=())

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words with the spaces before them; the library adds the first of these again."""
        ids = [x or [self.space] for x in self.b.encode([word[1:] for word in words], num_threads=1)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(itertools.chain.from_iterable(ids), np.int32, counts.sum()), counts

    def __call__(self, texts: list[str]) -> tuple[Side, Side]:
        texts = [f" {x}" for x in texts]
        words = [SPACED.findall(x) for x in texts]
        ids, counts = self.words(list(itertools.chain.from_iterable(words)))
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, words)])]
        own = [self._ids(x) for x in texts]
        return Side(np.concatenate(own).astype(np.int64), np.array([len(x) for x in own], np.int64)), Side(ids.astype(np.int64), np.diff(ends))


@functools.lru_cache(maxsize=1)
def _tokenizers(folder: str) -> Tokenizers:
    return Tokenizers(folder)


def _cut(data: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
    ends = np.cumsum(sizes)
    data = data.tobytes()
    yield from (data[i:j] for i, j in zip((ends - sizes).tolist(), ends.tolist(), strict=True))


def _grouped(group: np.ndarray, ids: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's distinct ids with their number of tokens, and how many distinct ids each group has."""
    key, times = np.unique(group << 32 | ids, return_counts=True)
    return key & 0xFFFFFFFF, times, np.bincount(key >> 32, minlength=groups)


def _links(a: tuple, b: tuple, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, place in a and place in b of every pair of distinct ids of one group."""
    size_a, size_b = a[2], b[2]
    n = size_a * size_b
    group = np.repeat(groups, n)
    at = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
    place = lambda size, x: np.repeat(np.cumsum(size) - size, n) + x
    return group, place(size_a, at // size_b[group]), place(size_b, at % size_b[group])


def aligned(texts: list[str], tokenizers: Tokenizers) -> tuple[dict[str, list], np.ndarray]:
    """Counts, digest and links of every text, and the linked pairs of each text."""
    a, b = tokenizers(texts)
    data = [f" {x}".encode() for x in texts]
    sizes = lambda side, pieces: np.diff(np.concatenate([[0], np.cumsum(pieces.lengths[side.ids])])[np.concatenate([[0], np.cumsum(side.counts)])])
    both = [_cut(pieces.joined(side.ids), sizes(side, pieces)) for side, pieces in ((a, tokenizers.pieces_a), (b, tokenizers.pieces_b))]
    good = np.array([bool(text) and x == one == two for text, x, one, two in zip(texts, data, *both, strict=True)], bool)
    a, b = a.only(good), b.only(good)
    ends = [np.cumsum(pieces.lengths[side.ids]) for side, pieces in ((a, tokenizers.pieces_a), (b, tokenizers.pieces_b))]
    last_a, last_b = np.ones(len(a.ids), bool), np.ones(len(b.ids), bool)
    for last, inner in zip((last_a, last_b), inner_tokens(*(x.tolist() for x in ends)), strict=True):
        last[inner] = False
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    groups = int(last_a.sum())
    # Text of each group: a text's groups begin where its first token does.
    doc = np.repeat(np.arange(len(a.counts)), a.counts)[last_a]

    one, two = _grouped(group_a, a.ids, groups), _grouped(group_b, b.ids, groups)
    group, at_a, at_b = _links(one, two, np.arange(groups))
    pairs = len(tokenizers.pieces_a.lengths) * len(tokenizers.pieces_b.lengths)
    key = doc[group] * pairs + one[0][at_a] * len(tokenizers.pieces_b.lengths) + two[0][at_b]
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
    times = np.add.reduceat((one[1][at_a] * two[1][at_b])[order], first) if len(key) else np.empty(0, np.int64)
    key = key[first]
    distinct = np.bincount(key // pairs, minlength=len(a.counts))
    key %= pairs

    # Ids of both sides stand in the order of their groups, the first side's before the second's.
    place_a = np.arange(len(a.ids)) + np.concatenate([[0], np.cumsum(np.bincount(group_b, minlength=groups))])[group_a]
    place_b = np.arange(len(b.ids)) + np.cumsum(np.bincount(group_a, minlength=groups))[group_b]
    wide = max(tokenizers.pieces_a.width, tokenizers.pieces_b.width)
    shown = np.zeros((len(a.ids) + len(b.ids), wide + 1), np.uint8)
    for place, side, pieces, last, mark in ((place_a, a, tokenizers.pieces_a, last_a, b"|"), (place_b, b, tokenizers.pieces_b, last_b, b";")):
        shown[place, : pieces.width] = pieces.digits[side.ids]
        shown[place, wide] = np.where(last, ord(mark), ord(","))
    letters = np.count_nonzero(shown, axis=1)
    per_doc = np.add.reduceat(letters, np.cumsum(a.counts + b.counts) - a.counts - b.counts) if len(a.counts) else letters
    shown = _cut(shown[shown != 0], per_doc)

    weights = lambda side, numbers: np.bincount(np.repeat(np.arange(len(side.counts)), side.counts), numbers, len(side.counts)).astype(np.int64)
    out = {c: np.zeros(len(texts), np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")}
    for name, values in (("n_a", a.counts), ("n_b", b.counts), ("n_groups", np.bincount(doc, minlength=len(a.counts))), ("n_links", weights(a, np.bincount(group_b, minlength=groups)[group_a]))):
        out[name][good] = values
    texts_of = lambda found, none: [next(found) if x else none for x in good]
    out["groups_sha256"] = texts_of((hashlib.sha256(x[:-1]).hexdigest() for x in shown), "")
    out["links"] = texts_of(_cut(key.astype("<u4" if pairs <= 1 << 32 else "<u8"), distinct * (4 if pairs <= 1 << 32 else 8)), b"")
    out["times"] = texts_of(_cut(times.astype("<u4"), distinct * 4), b"")
    return out, key


def _batch(columns: dict, rows: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[x.name], x.type) if x.name in columns else pa.nulls(rows, x.type) for x in FOUND], schema=FOUND)


def _merged(seen: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, with their numbers of documents added up."""
    pair, place = np.unique(np.concatenate([x for x, _ in seen]), return_inverse=True)
    return pair, np.bincount(place, np.concatenate([x for _, x in seen]), len(pair)).astype(np.int64)


def _scored(key: tuple, docs: pa.Table, counts: pa.Table) -> pa.Table:
    """A block's documents with the corpus-wide counts of their links."""
    counts = counts.sort_by("pair")
    pair, n, best = (counts[c].to_numpy() for c in ("pair", "n", "best"))
    sums, bests = [], []
    for links, times in zip(docs["links"], docs["times"], strict=True):
        times = np.frombuffer(times.as_py(), "<u4").astype(np.int64)
        at = np.searchsorted(pair, np.frombuffer(links.as_py(), "<u4" if len(links.as_py()) == 4 * len(times) else "<u8"))
        sums.append(int((n[at] * times).sum()))
        bests.append(int(times[best[at]].sum()))
    columns = {c: docs[c] for c in docs.column_names} | {"n_best": pa.array(bests, pa.int64()), "count_sum": pa.array(sums, pa.int64())}
    return pa.table({c.split()[0]: columns[c.split()[0]] for c in RESULT.split(", ")})


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of each text's tokens in a byte-level and in a word-piece vocabulary.

    Returns doc_id, the numbers of tokens (``n_a``, ``n_b``), of groups and of
    linked pairs of tokens. A pair of ids counts as often as documents hold it
    linked. ``n_best`` is how many links have the highest count of all links of
    their first id, ``count_sum`` the sum of all links' counts. ``groups_sha256``
    digests the ids of all groups.

    Null and empty texts, and texts that a tokenizer doesn't give back byte by
    byte, have no tokens and an empty digest. Repeated rows count each. Other
    columns are not read. ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def blocks(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, seen = TaskContext.get().partitionId() << 32, 0, []

        def sent() -> pa.RecordBatch:
            pair, docs = _merged(seen)
            return _batch({"block": np.full(len(pair), block), "pair": pair, "docs": docs}, len(pair))

        for ids, texts in _stretches(parts):
            found, key = aligned(texts, _tokenizers(folder))
            yield _batch(found | {"block": np.full(len(ids), block), "doc_id": ids}, len(ids))
            seen.append(np.unique(key, return_counts=True))
            size += sum(map(len, texts))
            if size >= BLOCK_BYTES:
                yield sent()
                block, size, seen = block + 1, 0, []
        if seen:
            yield sent()

    path = posixpath.join(work_dir(docs.sparkSession, "alignment"), "links")
    found = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(blocks, FOUND_DDL), path)
    pairs = found.where(F.col("pair").isNotNull()).select("block", "pair", "docs")
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, PIECES)).get_piece_size()
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("a", F.expr(f"pair div {pieces}"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = pairs.select("block", "pair").join(counts, "pair")
    texts = docs.sparkSession.read.parquet(path).where(F.col("pair").isNull()).drop("pair", "docs")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scored, RESULT)


def _stretches(parts: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of neighbouring rows, with about STRETCH_BYTES characters together."""
    ids, texts, size = [], [], 0
    for part in parts:
        for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= STRETCH_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts
