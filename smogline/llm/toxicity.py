"""Toxicity by multiple-instance learning: documents carry the labels, sentences get the scores.

A sentence's probability is logistic in its telling words. A document is toxic
unless all its sentences are harmless, so its probability is their noisy-or.
Fitting it to document labels teaches the weights which sentences are to blame.
Sentences add only what their words raise above the probability of a sentence
without telling words, so that a clean text may be of any length.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.llm.batches import map_texts
from smogline.llm.labels import labelled_sample
from smogline.llm.text import LOWER, PLAIN_WORDS, ByteSums, stretches, text_bytes, word_bounds

FEATURE_BITS = 20
#: Besides whole words, stems of so many bytes count, with the length of what follows them.
STEMS = (4, 5, 6, 7, 8)
LONGEST_ENDING = 7
#: Features take part if they raise the odds so many times and so many standard deviations above chance.
COMMONER, DEVIATIONS = 3.0, 7.0
SAMPLE_DOCS, SAMPLE_BYTES = 8000, 20_000
STEPS, RATE, DECAY = 150, 0.15, 1e-4
PRIOR = -9.0
#: A sentence ends behind any of these bytes.
SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
RESULT = "score double, sentences array<struct<start:int,end:int,score:double>>"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features (a row per kind) and sentence of each word, each sentence's text, and where sentences start (with an end)."""
    data = LOWER[data]
    starts, ends, _ = word_bounds(data, offsets, PLAIN_WORDS)
    sums = ByteSums(data)
    hashes = [sums.hashes(starts, ends)]
    for size in STEMS:
        stem = np.minimum(starts + size, ends)
        hashes.append(sums.hashes(starts, stem) * np.uint64(2 * LONGEST_ENDING + 3) + np.minimum(ends - stem, LONGEST_ENDING).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    new = np.zeros(len(data) + 1, bool)
    new[1:] = SENTENCE_END[data]
    new[offsets] = True
    begin = np.flatnonzero(new[:-1])
    feature = (np.stack(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return feature, np.searchsorted(begin, starts, "right") - 1, np.searchsorted(offsets, begin, "right") - 1, np.append(begin, len(data))


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def _telling(feature: np.ndarray, text: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which features occur clearly more often in toxic documents than in others."""
    pair = np.unique(text << FEATURE_BITS | feature)
    label, feature = labels[pair >> FEATURE_BITS] > 0, pair & ((1 << FEATURE_BITS) - 1)
    toxic, all_ = np.bincount(feature[label], minlength=1 << FEATURE_BITS), np.bincount(feature, minlength=1 << FEATURE_BITS)
    share = np.mean(labels > 0)
    return (toxic * (1 - share) > COMMONER * share * (all_ - toxic)) & (toxic - share * all_ > DEVIATIONS * np.sqrt(share * (1 - share) * all_))


def fit(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights of all word features, by gradient steps on the documents' likelihood."""
    data, offsets = text_bytes(texts)
    parts, before = [], 0
    for first, last in stretches(offsets):
        feature, sentence, text, _ = _words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        parts.append((feature, sentence + before, text + first))
        before += len(text)
    weights, momentum, scale = np.zeros(1 << FEATURE_BITS), 0.0, 0.0
    if not parts:
        return weights.astype(np.float32)
    text = np.concatenate([x[2] for x in parts])
    telling = np.logical_or.reduce([_telling(np.concatenate([x[0][k] for x in parts]), text[np.concatenate([x[1] for x in parts])], labels) for k in range(len(STEMS) + 1)])
    chosen = [telling[x[0]] for x in parts]
    sentence = np.concatenate([np.broadcast_to(x[1], x[0].shape)[c] for x, c in zip(parts, chosen, strict=True)])
    told, sentence = np.unique(sentence, return_inverse=True)
    text = text[told]
    names, feature = np.unique(np.concatenate([x[0][c] for x, c in zip(parts, chosen, strict=True)]), return_inverse=True)
    weight, toxic = np.zeros(len(names)), labels[text] > 0
    for step in range(1, STEPS + 1):
        z = PRIOR + np.bincount(sentence, weight[feature], len(text))
        harmless = np.exp(-np.bincount(text, _softplus(z), len(labels)))
        odds = harmless / np.maximum(1 - harmless, 1e-9)
        slope = np.where(toxic, -np.minimum(odds[text], 1e6), 1.0) * np.exp(-_softplus(-z))
        gradient = np.bincount(feature, slope[sentence], len(names)) / len(labels) + DECAY * weight
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        weight -= RATE * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
    weights[names] = weight
    return weights.astype(np.float32)


def score_texts(texts: pa.Array, weights: np.ndarray) -> dict[str, pa.Array]:
    """Each text's noisy-or score, and its sentences that are at least as likely toxic as not."""
    data, offsets = text_bytes(texts)
    scores, counts, spans = [np.empty(0)], [np.zeros(1, np.int64)], []
    for first, last in stretches(offsets):
        at = offsets[first : last + 1] - offsets[first]
        feature, sentence, text, begin = _words(data[offsets[first] : offsets[last]], at)
        z = np.maximum(_softplus(PRIOR + np.bincount(sentence, weights[feature].sum(axis=0), len(text))) - _softplus(PRIOR), 0.0)
        scores.append(-np.expm1(-np.bincount(text, z, last - first)))
        told = np.flatnonzero(z >= np.log(2))
        counts.append(np.bincount(text[told], minlength=last - first))
        spans.append((begin[told] - at[text[told]], begin[told + 1] - at[text[told]], -np.expm1(-z[told])))
    start, end, score = (np.concatenate(x) for x in zip(*spans, strict=True)) if spans else [np.empty(0)] * 3
    blamed = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(score)], ["start", "end", "score"])
    where = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
    return {"score": pa.array(np.concatenate(scores)), "sentences": pa.ListArray.from_arrays(where, blamed)}


def toxicity_scores(docs: DataFrame, labels: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """Each row's doc_id, toxicity ``score`` from 0 to 1, and the sentences to blame as byte spans.

    Learns from ``labels`` (doc_id, toxic) of at most ``SAMPLE_DOCS`` documents
    that are not held out. A null or empty text scores near 0; without usable
    labels every document does. Columns
    named in ``carry`` come back in the struct ``row``.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_DOCS, SAMPLE_BYTES).toArrow()
    weights = fit(sample["text"], sample["label"].to_numpy())

    return map_texts(docs, lambda texts: score_texts(texts, weights), RESULT, carry)
