"""Token alignment against a plain one that walks over both tokenizers' ends."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from smogline.llm.alignment import Tokenizers, align_tokens, inner_tokens

COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _groups(text: str, a: Tokenizer, b: SentencePieceProcessor, letters: dict[str, int]) -> list[tuple[list[int], list[int]]]:
    one = a.encode(f" {text}", add_special_tokens=False).ids
    data_a = [bytes(letters[c] for c in a.id_to_token(x)) for x in one]
    two = b.encode(text)
    data_b = [bytes([int(p[3:-1], 16)]) if b.is_byte(x) else p.replace("▁", " ").encode() for x, p in zip(two, map(b.id_to_piece, two))]
    if not text or not b"".join(data_a) == b"".join(data_b) == f" {text}".encode():
        return []
    cuts = set.intersection(*({sum(map(len, data[: i + 1])) for i in range(len(data))} for data in (data_a, data_b)))
    groups, start = [], 0
    for end in sorted(cuts):
        inside = lambda ids, data: [x for i, x in enumerate(ids) if start < sum(map(len, data[: i + 1])) <= end]
        groups.append((inside(one, data_a), inside(two, data_b)))
        start = end
    return groups


@pytest.fixture(scope="module")
def plain():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    # The byte-level vocabulary shows a byte as itself if it is printable, else as a letter from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    return a, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model")), letters


def test_alignment_equals_a_plain_one(spark, plain):
    rng = random.Random(3)
    words = ["The", "straße", "unbelievably", "日本語", "12345", "<|endoftext|>", "<s>", "👩‍🔬", "  ", "\n", "don't", "ﬁ", "zzzzz"]
    texts = [None, "", " ", "a", "a", "a ▁ b", "a \x00 b", *(" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(60))]
    groups = {i: _groups(text or "", *plain) for i, text in enumerate(texts)}
    links = {i: [(x, y) for one, two in found for x in one for y in two] for i, found in groups.items()}
    counts, best = Counter(pair for found in links.values() for pair in set(found)), defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    expected = {}
    for i, found in groups.items():
        shown = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, two)) for one, two in found)
        sums = [sum(len(side[k]) for side in found) for k in (0, 1)]
        tops = sum(counts[x] == best[x[0]] for x in links[i])
        expected[i] = (*sums, len(found), len(links[i]), tops, sum(counts[x] for x in links[i]), hashlib.sha256(shown.encode()).hexdigest() if found else "")
    frame = spark.createDataFrame([(i, text, 1, "p") for i, text in enumerate(texts)], "doc_id long, text string, block int, pair string")
    assert {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in align_tokens(frame.repartition(3)).collect()} == expected
    assert sum(n[0] > 0 for n in expected.values()) > 40


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_stretches_skip_no_common_end(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    inner_a, inner_b = inner_tokens(a, b)
    assert inner_a == [i for i, x in enumerate(a) if x not in b] and inner_b == [i for i, x in enumerate(b) if x not in a]


def test_very_long_words_and_runs_of_space():
    tokenizers = Tokenizers(os.environ["TOKENIZER_DIR"])
    a, b = tokenizers([" " * 300_000 + "x", "abcdefg" * 40_000])
    for side, pieces in ((a, tokenizers.pieces_a), (b, tokenizers.pieces_b)):
        assert pieces.joined(side.ids).tobytes() == b" " + b" " * 300_000 + b"x" + b" " + b"abcdefg" * 40_000


def test_odd_rows_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    found = align_tokens(spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None)], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["count_sum"]) for r in found) == [(0, 4), (0, 4), (3, 0)]
    assert not align_tokens(spark.createDataFrame([], schema)).collect()
