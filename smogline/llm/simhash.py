"""Near-duplicate documents by SimHash, found in a space of per-segment bit counts.

A fingerprint's 32 two-bit segments are mapped to their numbers of set bits. The
Manhattan distance between two such vectors never exceeds the number of bits in
which the fingerprints differ, so it can rule pairs out before the exact test.
The vectors are laid on a grid: their coordinates form four groups, and two
vectors at a distance of two or less agree fully on at least two of them.
"""

from __future__ import annotations

import itertools
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.llm.components import connected_components
from smogline.llm.text import LOWER, text_bytes
from smogline.session import work_dir

#: Fingerprints link if they differ in this many bits or fewer.
MAX_BITS = 2
#: Cells with more fingerprints than this are linked through shared neighbours, not pair by pair.
PAIRWISE = 32
LOW_BITS = 0x5555555555555555
GROUPS = [0xFFFF << shift for shift in (0, 16, 32, 48)]


def _fingerprint(words: list[bytes], shingle: int) -> int:
    if not words:
        return 0
    text = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
    n = max(1, len(words) - shingle + 1)
    ends = starts[min(shingle, len(words)) :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[i : j - 1], 42) for i, j in zip(starts, ends, strict=False)), np.uint64, n)
    total = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):
        total += np.unpackbits(hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Per row, doc_id and the 64-bit SimHash of its lower-cased word shingles as a long.

    A null or blank text has fingerprint zero; one with fewer words than a
    shingle is hashed whole. Shingles count as often as they occur.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            data, offsets = text_bytes(part["text"])
            text = LOWER[data].tobytes()
            out = [_fingerprint(text[i:j].split(), shingle) for i, j in itertools.pairwise(offsets.tolist())]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(out, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(batches, "doc_id long, fingerprint long")


def _bit_counts(x: Column) -> Column:
    """Bits set in each two-bit segment, in unary: differing bits then add up to the Manhattan distance."""
    half = F.shiftrightunsigned(x, 1)
    some, both = x.bitwiseOR(half).bitwiseAND(F.lit(LOW_BITS)), x.bitwiseAND(half).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _signed(x: int) -> Column:
    return F.lit(x - (1 << 64) if x >> 63 else x)


def links(distinct: DataFrame) -> DataFrame:
    """Links that join all ``fingerprint`` values differing in at most two bits, directly or by a chain of such links.

    Fingerprints in crowded grid cells are not compared pair by pair: two that
    differ in at most two bits share a value that is one bit or less away from
    either, and the converse holds, so all around such a value are linked to
    the smallest of them.
    """
    masks = [F.struct(F.lit(i).alias("side"), F.col("counts").bitwiseAND(_signed(x | y)).alias("at")) for i, (x, y) in enumerate(itertools.combinations(GROUPS, 2))]
    cells = distinct.withColumn("counts", _bit_counts(F.col("fingerprint"))).select("fingerprint", "counts", F.explode(F.array(*masks)).alias("cell"))
    sizes = cells.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    shared = cells.join(sizes, "cell")
    one, two = shared.where(F.col("size") <= PAIRWISE).alias("one"), shared.where(F.col("size") <= PAIRWISE).alias("two")
    apart = lambda c: F.bit_count(F.col(f"one.{c}").bitwiseXOR(F.col(f"two.{c}")))
    near = (F.col("one.cell") == F.col("two.cell")) & (F.col("one.fingerprint") < F.col("two.fingerprint")) & (apart("counts") <= MAX_BITS)
    pairs = one.join(two, near).where(apart("fingerprint") <= MAX_BITS).select(F.col("one.fingerprint").alias("a"), F.col("two.fingerprint").alias("b"))
    around = F.array(F.lit(0).cast("long"), *(_signed(1 << bit) for bit in range(64)))
    crowded = shared.where(F.col("size") > PAIRWISE).select("fingerprint").distinct()
    spokes = crowded.select("fingerprint", F.explode(F.transform(around, lambda bit: F.col("fingerprint").bitwiseXOR(bit))).alias("hub"))
    hubs = spokes.groupBy("hub").agg(F.min("fingerprint").alias("least"), F.count("*").alias("size")).where("size > 1")
    return pairs.union(spokes.join(hubs, "hub").where("fingerprint > least").select("fingerprint", "least")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Each row's doc_id, ``fingerprint`` and ``component_id``, the smallest doc_id reachable over near copies.

    Equal fingerprints link too, so repeated rows and all blank texts share a
    component. A null doc_id gets a component id only from other rows. Other
    columns of ``docs`` are not read.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "simhash")
    prints = posixpath.join(folder, "fingerprints")
    fingerprints(docs, shingle).write.parquet(prints)
    prints = spark.read.parquet(prints)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    component = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(component, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
