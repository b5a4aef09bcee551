"""Prepares a document table for training: toxic and repeated documents go, leaked benchmark
passages and personal data are taken out of the rest, and the texts become token ids.

Every stage takes (spark, docs, data_dir). All but the last return the columns
of ``docs``; between stages the documents are written and read again, so that a
lost executor never costs more than one stage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.bpe import encode
from smogline.llm.decontaminate import benchmark_passages, without_spans
from smogline.llm.pii import masked, personal_data
from smogline.llm.simhash import near_duplicates
from smogline.llm.toxicity import toxicity_scores
from smogline.session import work_dir

TOXIC = 0.5


def _with_text(docs: DataFrame, found: DataFrame, text: Column) -> DataFrame:
    """The carried rows with a new text, and n_chars brought up to date."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*(new.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns))


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that don't count as toxic."""
    labels = spark.read.parquet(posixpath.join(data_dir, "labels.parquet"))
    return toxicity_scores(docs, labels, docs.columns).where(F.col("score") < TOXIC).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Of rows that repeat an id the greatest stays. Rows without an id can't be
    told apart and all stay.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    kept = near_duplicates(known, shingle=3).where("doc_id = component_id").select("doc_id").distinct()
    rest = [c for c in docs.columns if c != "doc_id"]
    one = known.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(F.struct(*rest)).alias("row"))
    return one.select(*(F.col(c if c == "doc_id" else f"row.{c}") for c in docs.columns)).union(docs.where(F.col("doc_id").isNull()))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    benchmark = spark.read.parquet(posixpath.join(data_dir, "benchmark.parquet"))
    found = benchmark_passages(docs, benchmark, window=10, carry=docs.columns)
    return _with_text(docs, found, without_spans(F.col("text"), F.col("spans")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of each identifier in its place."""
    found = personal_data(docs, docs.columns)
    return _with_text(docs, found, masked(F.col("row.text"), F.col("spans")))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text."""
    return encode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns doc_id and token ids of what is kept."""
    docs = spark.read.parquet(posixpath.join(data_dir, "documents.parquet"))
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
