"""Text quality by a vote of the most similar labelled documents.

Documents are described by the shapes of their words: capitals, digits, marks
at either end, length, repetition. A singular value decomposition of the
weighted shape counts gives short latent-semantic vectors, and every document
is compared with all labelled vectors by exact cosine products, block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.llm.batches import map_texts
from smogline.llm.labels import labelled_sample
from smogline.llm.text import LOWER, SPACED_WORDS, mixed, stretches, text_bytes, word_bounds, word_hashes

SHAPES, DIMENSIONS, NEIGHBOURS, BLOCK_DOCS = 2048, 48, 25, 256
SAMPLE_DOCS, SAMPLE_BYTES = 6000, 20_000

#: Letters and digits count by kind, all other ASCII characters as themselves.
KIND = np.arange(256, dtype=np.uint64)
KIND[0x30:0x3A], KIND[0x41:0x5B], KIND[0x61:0x7B], KIND[0x80:] = 1, 2, 3, 3


def shape_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped counts of hashed word shapes, one row per text."""
    starts, ends, words_at = word_bounds(data, offsets, SPACED_WORDS)
    word = word_hashes(LOWER[data], starts, ends)
    again = np.zeros(len(word), np.uint64)
    again[1:] = word[1:] == word[:-1]
    size = np.minimum(ends - starts, 24).astype(np.uint64) // np.uint64(4)
    last = KIND[data[ends - 1]]
    ending = last | KIND[data[np.maximum(ends - 2, starts)]] << np.uint64(8)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words_at))
    out = np.zeros((len(offsets) - 1, SHAPES), np.float32)
    for kind, shape in enumerate((ending | KIND[data[starts]] << np.uint64(16), again | last << np.uint64(1), size)):
        feature = mixed(shape << np.uint64(2) | np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(53)
        out += np.bincount(text * SHAPES + feature.astype(np.int64), minlength=out.size).reshape(out.shape)
    share = out / np.maximum(np.diff(words_at), 1)[:, None]
    return np.sqrt(share)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


class NeighbourVote:
    """Latent vectors of labelled texts, and the projection that leads to them."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        data, offsets = text_bytes(texts)
        counts = np.concatenate([shape_counts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]) for i, j in stretches(offsets)] or [np.zeros((0, SHAPES), np.float32)])
        self.rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = _unit(counts * self.rarity)
        _, axes = np.linalg.eigh(weighted.T @ weighted)
        self.axes = np.ascontiguousarray(axes[:, : -DIMENSIONS - 1 : -1]).astype(np.float32)
        self.known, self.labels = _unit(weighted @ self.axes), labels.astype(np.float32)
        blank = ~counts.any(axis=1)
        self.blank_share = float(labels[blank if blank.any() else slice(None)].mean()) if len(labels) else 0.5

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among each text's nearest labelled texts, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        close = _unit(_unit(counts * self.rarity) @ self.axes) @ self.known.T
        k = min(NEIGHBOURS, close.shape[1])
        nearest = np.argpartition(close, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(close, nearest, axis=1), 1e-6).astype(np.float64) ** 4
        # A text without words is as near to one labelled text as to any other.
        return np.where(counts.any(axis=1), (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1), self.blank_share)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row's doc_id and quality ``score`` from 0 to 1, higher for likelier label 1.

    Learns from ``labels`` (doc_id, quality) of at most ``SAMPLE_DOCS``
    documents that are not held out; all documents are compared with all of
    them. A null or blank text gets the share of label 1 among labelled blank
    texts, or among all labelled texts if none is blank. Without usable labels every score is 0.5.
    Other columns of ``docs`` are not read.
    """
    sample = labelled_sample(docs, labels, "quality", SAMPLE_DOCS, SAMPLE_BYTES).toArrow()
    vote = NeighbourVote(sample["text"], sample["label"].to_numpy())

    def scores(texts: pa.Array) -> dict[str, pa.Array]:
        data, offsets = text_bytes(texts)
        out = [np.empty(0)]
        for first in range(0, len(texts), BLOCK_DOCS):
            at = offsets[first : first + BLOCK_DOCS + 1]
            out.append(vote(shape_counts(data[at[0] : at[-1]], at - at[0])))
        return {"score": pa.array(np.concatenate(out))}

    return map_texts(docs, scores, "score double")
