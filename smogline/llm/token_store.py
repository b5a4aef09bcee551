"""A corpus as token ids in shard files that answer queries without being unpacked.

A shard holds the ids of some neighbouring documents, each closed by an end id.
Its distinct ids are numbered, and the numbers lie in a wavelet matrix, so the
id at a position, the count of an id before it, and the places of an id can all
be read from the bit planes. Shards are rows of a Parquet table, which Spark
commits, retries and reads on any file system.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smogline.llm.text import LOWER, SPACED_WORDS, stretches, text_bytes, word_bounds, word_hashes
from smogline.llm.wavelet import WaveletMatrix
from smogline.llm.word_cache import WordCache, repeated

VOCABULARY = "word_bpe_49k.json"
SHARD_TOKENS, TEXT_BYTES = 4 << 20, 4 << 20
#: part and number give the order of shards; ends are the documents' ends within the shard.
SHARD = "part int, number int, length long, doc_id array<long>, ends array<long>, symbols array<int>, planes binary"


class TokenShard:
    """One shard, read in place. Positions count from the shard's start."""

    def __init__(self, length: int, symbols: np.ndarray, planes: bytes):
        self.symbols = symbols
        self.matrix = WaveletMatrix.from_bytes(planes, depth(len(symbols)), length)

    def access(self, at: np.ndarray) -> np.ndarray:
        return self.symbols[self.matrix.access(at)]

    def _number(self, token: int) -> int | None:
        at = int(np.searchsorted(self.symbols, token))
        return at if at < len(self.symbols) and self.symbols[at] == token else None

    def count(self, token: int, before: int | None = None) -> int:
        """How often the token occurs, before a position if one is given."""
        number, end = self._number(token), self.matrix.length if before is None else before
        return 0 if number is None else int(self.matrix.rank(np.array([number]), np.array([end]))[0])

    def occurrences(self, token: int) -> np.ndarray:
        """All positions of the token."""
        number = self._number(token)
        return np.empty(0, np.int64) if number is None else self.matrix.select(number, np.arange(self.count(token)))

    def tokens(self) -> np.ndarray:
        return self.symbols[self.matrix.values()]


def depth(symbols: int) -> int:
    return max(1, (symbols - 1).bit_length())


@functools.lru_cache(maxsize=2)
def _cache(path: str) -> WordCache:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        return np.fromiter(itertools.chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    return WordCache(encode)


#: Letters or digits and a run of these marks behind them are tokens of their own.
MARKS = np.isin(np.arange(256), list(b".,;:!?%&*$#"))
ALPHANUMERIC = np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyz"))


def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of words, with marks at their ends apart: far fewer words are distinct then."""
    starts, stops, _ = word_bounds(data, offsets, SPACED_WORDS)
    cut = np.maximum.accumulate(np.where(MARKS[data], 0, np.arange(1, len(data) + 1)))[stops - 1] if len(stops) else stops
    cut = cut[(cut > starts) & (cut < stops) & ALPHANUMERIC[data[cut - 1]]]
    starts, stops = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([stops, cut]))
    return starts, stops, np.searchsorted(starts, offsets)


def _encoded(parts: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids with end ids, the documents' ends and their ids, a stretch of texts at a time."""
    for part in parts:
        data, offsets = text_bytes(part["text"])
        for first, last in stretches(offsets, TEXT_BYTES):
            # The vocabulary's words never span white space, so texts can be looked up word by word.
            text = LOWER[data[offsets[first] : offsets[last]]]
            starts, stops, words_at = _parts(text, offsets[first : last + 1] - offsets[first])
            _, one, word = np.unique(word_hashes(text, starts, stops), return_index=True, return_inverse=True)
            text = text.tobytes()
            ids, counts = _cache(path)([text[i:j] for i, j in zip(starts[one].tolist(), stops[one].tolist(), strict=True)])
            ids, counts = repeated(ids, np.cumsum(counts) - counts, counts, word)
            sizes = np.diff(np.concatenate([[0], np.cumsum(counts)])[words_at])
            ends = np.cumsum(sizes + 1)
            out = np.full(ends[-1], end_id, np.int32)
            own = np.ones(len(out), bool)
            own[ends - 1] = False
            out[own] = ids
            yield out, ends, part["doc_id"][first:last]


def write_tokens(docs: DataFrame, path: str, end_id: int, tokenizer_dir: str | None = None) -> None:
    """Write the ids of all texts in ascending order of doc_id, null ids first, as shards under ``path``.

    A null or empty text has only its end id. ``tokenizer_dir`` defaults to
    TOKENIZER_DIR. Other columns of ``docs`` are not read.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)

    def shards(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number, part = [], 0, TaskContext.get().partitionId()

        def shard() -> pa.RecordBatch:
            tokens = np.concatenate([x[0] for x in held])
            before = np.cumsum([0, *(len(x[0]) for x in held)])
            ends = np.concatenate([x[1] + b for x, b in zip(held, before, strict=False)])
            used = np.flatnonzero(np.bincount(tokens))
            place = np.zeros(used[-1] + 1, np.uint16 if len(used) <= 1 << 16 else np.uint32)
            place[used] = np.arange(len(used))
            planes = WaveletMatrix.of(place[tokens], depth(len(used))).to_bytes()
            ids = pa.concat_arrays([x[2] for x in held]).to_pylist()
            return pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "length": len(tokens), "doc_id": ids, "ends": ends.tolist(), "symbols": used.tolist(), "planes": planes}],
                pa.schema([("part", pa.int32()), ("number", pa.int32()), ("length", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("symbols", pa.list_(pa.int32())), ("planes", pa.binary())]),
            )

        for piece in _encoded(parts, vocabulary, end_id):
            held.append(piece)
            if sum(len(x[0]) for x in held) >= SHARD_TOKENS:
                yield shard()
                held, number = [], number + 1
        if held:
            yield shard()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(shards, SHARD).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids as little-endian 32-bit integers in ``tokens``, with its shard and its place ``at`` in it."""

    def documents(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for part in parts for i in range(len(part)) for row in part.slice(i, 1).to_pylist()):
            tokens = TokenShard(row["length"], np.array(row["symbols"], np.int32), row["planes"]).tokens()
            ends = np.array([0, *row["ends"]], np.int64)
            body = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(tokens.astype("<u4"))])
            same = lambda x: pa.array(np.full(len(ends) - 1, x, np.int32))
            yield pa.RecordBatch.from_arrays([same(row["part"]), same(row["number"]), pa.array(row["doc_id"], pa.int64()), pa.array(ends[:-1]), body], ["part", "number", "doc_id", "at", "tokens"])

    return spark.read.schema(SHARD).parquet(path).mapInArrow(documents, "part int, number int, doc_id long, at long, tokens binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids lie before each shard. Shards hold millions of ids, so their list is short."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(SHARD).parquet(path).select("part", "number", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("before"))
