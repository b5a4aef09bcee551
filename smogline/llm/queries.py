"""Queries that run the corpus operators over whole tables.

Each takes (spark, data_dir), reads ``documents`` and the tables it needs there,
and returns one row per document with counts and digests of the operator's
output.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.alignment import align_tokens
from smogline.llm.bpe import decode, encode
from smogline.llm.decontaminate import benchmark_passages
from smogline.llm.labels import held_out
from smogline.llm.pii import KINDS, personal_data
from smogline.llm.quality import quality_scores
from smogline.llm.simhash import near_duplicates
from smogline.llm.suffix_dedup import drop_repeated_strings
from smogline.llm.token_store import read_tokens, shard_starts, write_tokens
from smogline.llm.toxicity import toxicity_scores
from smogline.llm.warc import read_archives, write_archives
from smogline.llm.window_dedup import drop_repeated_windows
from smogline.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that strings of 100 bytes repeat from earlier text, per document."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    out = drop_repeated_strings(_table(spark, data_dir, "documents"), length=100)
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that runs of 20 words repeat from earlier text, per document."""
    out = drop_repeated_windows(_table(spark, data_dir, "documents"), window=20)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: fingerprints of three-word shingles within two bits."""
    out = near_duplicates(_table(spark, data_dir, "documents"), shingle=3)
    return out.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    return _judged(quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")), 0.3)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    return _judged(toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")), 0.5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    out = benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    out = decode(encode(_table(spark, data_dir, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary")
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def token_store_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, size and checksum of every document's ids, read back from the shard files."""
    path = posixpath.join(work_dir(spark, "tokens"), "shards")
    write_tokens(_table(spark, data_dir, "documents"), path, end_id=1)
    found = read_tokens(spark, path).select("part", "number", "doc_id", "at", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
    return found.join(shard_starts(spark, path), ["part", "number"]).select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of plain identifiers, and the places of all, disguised ones too."""
    out = personal_data(_table(spark, data_dir, "documents")).withColumn("base", F.filter("spans", lambda x: x["plain"]))
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")
    return out.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS), F.sha2(places(F.col("base")).cast("binary"), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each page is kept in compressed web archives, read back from them."""
    path = posixpath.join(work_dir(spark, "archives"), "pages")
    write_archives(_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary line up in every document."""
    return align_tokens(_table(spark, data_dir, "documents"))
