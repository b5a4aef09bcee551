"""Labelled documents for fitting classifiers, without those held out for judging them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in five is held out.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the documents whose labels no classifier may learn from; a null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, most_bytes: int) -> DataFrame:
    """``text`` and ``label`` of at most ``size`` labelled documents of at most ``most_bytes`` each.

    Documents are chosen by a hash of their id. Both bounds together limit what
    a fit has to hold. Rows with a null label, id or text are left out; of a
    repeated id one labelled row counts.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    texts = docs.where(F.octet_length("text") <= most_bytes).select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int")).limit(2 * size)
