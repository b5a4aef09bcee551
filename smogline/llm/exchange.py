"""Questions that blocks of documents ask about hashes seen anywhere in the corpus.

A block is a few megabytes of documents, chosen by a hash of the document id.
Each block sends the sorted, locally distinct hashes of its windows to buckets,
one packed row per bucket; a bucket compares what all blocks have sent and
returns one bit per hash. A window that a third of all documents share reaches
its bucket once per block, so no bucket is hotter than another, and texts
cross the network once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUESTION = "bucket int, block int, key binary, second binary, doc binary"
ANSWER = "block int, round int, bucket int, body binary"
_QUESTION = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), *((c, pa.binary()) for c in ("key", "second", "doc"))])
_ANSWER = pa.schema([("block", pa.int32()), ("round", pa.int32()), ("bucket", pa.int32()), ("body", pa.binary())])
NO_ID = np.iinfo(np.int64).min


def block_count(docs: DataFrame, block_bytes: int) -> int:
    """Blocks of about ``block_bytes`` of text, and enough of them to keep all tasks busy."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(-(-size // block_bytes), tasks)


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """The documents' ids and texts with the block that each belongs to."""
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), F.col("doc_id").cast("long"), F.col("text").cast("string"))


def in_order(block: pa.Table) -> pa.Table:
    """A block's documents by id, null ids first; equal ids by text."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")]) if block["doc_id"].null_count == 0 else pa.concat_tables(
        [block.filter(pa.compute.is_null(block["doc_id"])).sort_by("text"), in_order(block.filter(pa.compute.is_valid(block["doc_id"])))]
    )


def ids_of(block: pa.Table) -> np.ndarray:
    return block["doc_id"].combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False)


def packed(values: np.ndarray) -> bytes:
    """The values' bytes, all first bytes first: sorted and small values then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpacked(body: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(body, np.uint8).reshape(size, -1).T).view(kind).ravel()


def bucket_edges(key: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of the sorted keys begins; the ranges of keys are equal."""
    inner = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(key, inner), [len(key)]])


def questions(block: int, buckets: int, key: np.ndarray, second: np.ndarray | None = None, doc: np.ndarray | None = None) -> pa.Table:
    """One row per bucket that gets a share of the sorted keys and of what goes with them."""
    edges = bucket_edges(key, buckets)
    rows = [(b, i, j) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if i < j]
    part = lambda values: [None if values is None else packed(values[i:j]) for _, i, j in rows]
    return pa.table([[b for b, _, _ in rows], [block] * len(rows), part(key), part(second), part(doc)], schema=_QUESTION)


def answers(sent: pa.Table, number: int, decide: Callable[[dict[str, np.ndarray]], np.ndarray]) -> pa.Table:
    """Decide on all hashes of one bucket together; each block gets its own back, in its order."""
    rows = sent.sort_by("block").to_pydict()
    kinds = {"key": np.uint64, "second": np.uint64, "doc": np.int64}
    columns = {c: [unpacked(x, kind) for x in rows[c]] for c, kind in kinds.items() if rows[c][0] is not None}
    sizes = [len(x) for x in columns["key"]]
    columns = {c: np.concatenate(parts) for c, parts in columns.items()}
    columns["block"] = np.repeat(rows["block"], sizes)
    out = np.split(decide(columns).astype(np.uint8), np.cumsum(sizes)[:-1])
    body = [x.tobytes() for x in out]
    return pa.table([rows["block"], [number] * len(body), rows["bucket"], body], schema=_ANSWER)


def answer_of(received: pa.Table, number: int) -> np.ndarray:
    """A block's answers of one round, in the order of the keys it sent."""
    rows = received.filter(pa.compute.equal(received["round"], number)).sort_by("bucket")
    return np.frombuffer(b"".join(rows["body"].to_pylist()), np.uint8)


def seen_elsewhere(sent: dict[str, np.ndarray]) -> np.ndarray:
    """1 for each key that another block has sent too."""
    order = np.argsort(sent["key"])
    key = sent["key"][order]
    same = key[1:] == key[:-1]
    out = np.zeros(len(key), np.uint8)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def first_rows(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order by the keys, the first most significant, and where a new combination begins."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    return order, new


def seen_earlier(sent: dict[str, np.ndarray]) -> np.ndarray:
    """1 for each window that a document with a smaller id has too."""
    order = np.lexsort((sent["doc"], sent["second"], sent["key"]))
    key, second = sent["key"][order], sent["second"][order]
    out = np.zeros(len(order), np.uint8)
    out[order[1:]] = (key[1:] == key[:-1]) & (second[1:] == second[:-1])
    return out
