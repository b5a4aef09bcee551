"""Corpus operators against plain definitions, on small texts made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smogline.llm import bpe, token_store
from smogline.llm.components import connected_components
from smogline.llm.decontaminate import benchmark_passages, without_spans
from smogline.llm.pii import find_personal_data, masked, personal_data
from smogline.llm.quality import quality_scores
from smogline.llm.simhash import links, near_duplicates
from smogline.llm.suffix_dedup import drop_repeated_strings
from smogline.llm.toxicity import toxicity_scores
from smogline.llm.wavelet import WaveletMatrix
from smogline.llm.window_dedup import drop_repeated_windows
from smogline.session import work_dir

SCHEMA = "doc_id long, text string, block int, row string"


def _sentences(rng: random.Random, n: int) -> str:
    words = ["alpha", "Beta", "gamma", "délta", "to", "of", "zeta", "Ωmega", "12", "x"]
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", ". ", "\n", ", "]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    shared = _sentences(rng, 60)
    own = [_sentences(rng, rng.randint(1, 90)) for _ in range(20)]
    odd = [None, "", " ", "x", "na " * 400, shared, shared, shared + own[0], own[1] + shared, own[2][:50] + shared[7:], "y" * 30_000]
    return list(enumerate(own + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, 7, "r") for i, text in texts], SCHEMA).repartition(3)


def _without_repeats(texts, split, size):
    seen, out = set(), {}
    for i, text in texts:
        parts = split((text or "").encode())
        gone = [False] * len(parts)
        for at in range(len(parts) - size + 1):
            window = tuple(parts[at : at + size])
            if window in seen:
                gone[at : at + size] = [True] * size
            seen.add(window)
        out[i] = [part for part, g in zip(parts, gone, strict=True) if not g], len(parts)
    return out


def test_repeated_word_windows(docs, texts):
    expected = _without_repeats(texts, bytes.split, 20)
    for row in drop_repeated_windows(docs).collect():
        kept, n = expected[row.doc_id]
        assert (row.n_words, row.n_removed, row.kept.encode()) == (n, n - len(kept), b" ".join(kept))


def test_repeated_strings(docs, texts):
    expected = _without_repeats(texts, list, 100)
    for row in drop_repeated_strings(docs).collect():
        kept, n = expected[row.doc_id]
        assert (row.n_bytes, bytes(row.kept)) == (n, bytes(kept))
        assert sum(span.end - span.start for span in row.spans) == n - len(kept)


def test_repeated_rows_lose_all_but_the_first(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = drop_repeated_windows(spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in rows) == [(0, 0), (1, 40), (1, 40)]


def test_near_duplicates(docs, texts):
    found = {row.doc_id: row for row in near_duplicates(docs).collect()}
    prints = {i: row.fingerprint & (1 << 64) - 1 for i, row in found.items()}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: row.component_id for i, row in found.items()} == root
    assert prints[20] == prints[21] == prints[22] == 0


def test_crowded_fingerprints_link_like_scattered_ones(spark):
    rng = random.Random(3)
    base = rng.getrandbits(62)
    values = {base} | {base ^ 1 << rng.randrange(62) ^ 1 << rng.randrange(62) ^ 1 << rng.randrange(62) for _ in range(150)} | {rng.getrandbits(62) for _ in range(50)}
    found = links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    pairs = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2]
    graph = spark.createDataFrame(pairs, "a long, b long")
    assert {tuple(r) for r in connected_components(found).collect()} == {tuple(r) for r in connected_components(graph).collect()}


def test_wavelet_matrix_answers_queries():
    values = np.random.default_rng(1).integers(0, 20, 777)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(values, 5).to_bytes(), 5, len(values))
    places = np.flatnonzero(values == 7)
    assert (matrix.values() == values).all() and (matrix.access(places) == 7).all()
    assert (matrix.select(7, np.arange(len(places))) == places).all()
    assert (matrix.rank(np.array([7, 7]), np.array([0, 777])) == [0, len(places)]).all()


def test_byte_bpe_equals_the_library(docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("same", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    text = dict(texts)
    for row in bpe.decode(bpe.encode(docs)).collect():
        assert row.ids == library.encode_ordinary(text[row.doc_id] or "")
        assert bytes(row.data).decode() == (text[row.doc_id] or "")


def test_long_words_merge_as_the_library_does():
    path = bpe._path(None)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("same", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    words = ["".join(rng.choices("aethoüисэ你", k=rng.randint(290, 900))) for _ in range(40)] + ["abcdefghij" * 10_000, "z" * 50_001]
    found = bpe._merges(path).encode(pa.array(words))["ids"].to_pylist()
    assert found == [library.encode_ordinary(word) for word in words]


def test_token_store_equals_the_library(spark, docs, texts):
    path = work_dir(spark, "tokens-test") + "/shards"
    token_store.write_tokens(docs, path, end_id=1)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.VOCABULARY))
    expected = {i: [*library.encode(text or "", add_special_tokens=False).ids, 1] for i, text in texts}
    found = {row.doc_id: np.frombuffer(row.tokens, "<u4").tolist() for row in token_store.read_tokens(spark, path).collect()}
    assert found == expected
    row = spark.read.parquet(path).orderBy("part", "number").first()
    shard = token_store.TokenShard(row["length"], np.array(row.symbols), bytes(row.planes))
    assert shard.occurrences(1).tolist() == [end - 1 for end in row.ends] and shard.count(10**6) == 0


def test_classifiers_learn_from_labels(spark):
    rng = random.Random(2)
    rows = [(i, _sentences(rng, 60) + ("You utter blargh. " if i % 3 == 0 else "") + ("word word!!! " * 40 if i % 2 else ""), int(i % 3 == 0), 1 - i % 2) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None, None), (901, "", 1, 1)], "doc_id long, text string, toxic int, quality int")
    labels = table.drop("text")
    for scores, column in ((toxicity_scores(table, labels), 2), (quality_scores(table, labels), 3)):
        score = {row.doc_id: row.score for row in scores.collect()}
        assert all(0 <= x <= 1 for x in score.values()) and len(score) == 402
        assert np.mean([(score[row[0]] >= 0.5) == row[column] for row in rows]) > 0.97
    blamed = toxicity_scores(table, labels).where("doc_id = 3").first().sentences
    assert "blargh" in rows[3][1].encode()[blamed[0].start : blamed[0].end].decode()
    assert toxicity_scores(table, labels.limit(0)).agg(F.max("score")).first()[0] < 0.5
    clean = spark.createDataFrame([(1000, _sentences(rng, 50_000)), (1001, "Alpha beta. " * 10_000), (1002, "\n" * 10_000)], "doc_id long, text string")
    scores = toxicity_scores(table.select("doc_id", "text").union(clean), labels).where("doc_id >= 1000").collect()
    assert len(scores) == 3 and max(row.score for row in scores) < 0.01


def test_benchmark_passages(spark, docs, texts):
    items = [(1, texts[3][1]), (2, texts[25][1][40:200]), (3, "X"), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows: dict = {}
    for item, text in items:
        words = split(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(str(item))
    text = dict(texts)
    for row in benchmark_passages(docs, benchmark).withColumn("kept", without_spans(F.col("text"), F.col("spans"))).collect():
        words, hit, found = split(text[row.doc_id]), set(), set()
        for window, ids in windows.items():
            for at in range(len(words)):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= ids
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
        assert split(row.kept) == [word for i, word in enumerate(words) if i not in hit]


# The identifiers below are made up for the test.
@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("a joe.doe@example.org b", [("email", "joe.doe@example.org", True)]),
        ("joe (at) example [dot] com", [("email", "joe (at) example [dot] com", False)]),
        ("joe at example dot com", [("email", "joe at example dot com", False)]),
        ("joe (at) firma (dot) nl", [("email", "joe (at) firma (dot) nl", False)]),
        ("joe[at]firma.museum or joe@firma[.]dev", [("email", "joe[at]firma.museum", False), ("email", "joe@firma[.]dev", False)]),
        ("joe at firma dot com dot br", [("email", "joe at firma dot com dot br", False)]),
        ("look at the dot in the middle", []),
        ("look at example.com, at the dot of it", []),
        ("jоe@example.org", [("email", "jоe@example.org", False), ("email", "e@example.org", True)]),
        ("joe@mail.example.оrg.uk", [("email", "joe@mail.example", True), ("email", "joe@mail.example.оrg.uk", False)]),
        ("1.2.3.4 and 1.2.3.400", [("ip", "1.2.3.4", True)]),
        ("4111 1111 1111 1111, 4111 1111 1111 1112", [("card", "4111 1111 1111 1111", True)]),
        ("at 192[.]168[.]1[.]20 now", [("ip", "192[.]168[.]1[.]20", False)]),
        ("192 dot 168 dot 1 dot 20", [("ip", "192 dot 168 dot 1 dot 20", False)]),
        ("One nine two dot one 6 eight dot one dot two zero", [("ip", "One nine two dot one 6 eight dot one dot two zero", False)]),
        ("+1 202 555 one two three four", [("phone", "+1 202 555 one two three four", False)]),
        ("+1 202 five 55 1234", [("phone", "+1 202 five 55 1234", False)]),
        ("4111 1111 one one one one 1111", [("card", "4111 1111 one one one one 1111", False)]),
        ("1.2.3.4 un, +1 (202) 555-1234 un ami. Six", [("ip", "1.2.3.4", True), ("phone", "+1 (202) 555-1234", True)]),
        ("un 4111111111111111, 1 dot 2 dot 3 dot 4 one", [("card", "4111111111111111", True), ("ip", "1 dot 2 dot 3 dot 4", False)]),
        ("plus three four six one two three four five six seven", [("phone", "plus three four six one two three four five six seven", False)]),
    ],
)
def test_personal_data(text, found):
    assert [(kind, text[a:b], plain) for kind, a, b, plain in find_personal_data(text)] == found


def test_masked_text(spark):
    rows = spark.createDataFrame([(1, "é joe@example.org!", "a"), (2, None, "b"), (3, "to jоe@example.org, joe@mail.example.оrg.uk.", "c")], "doc_id long, text string, spans string")
    out = personal_data(rows, ["text", "spans"]).select("doc_id", masked(F.col("row.text"), F.col("spans")).alias("text"))
    assert {tuple(row) for row in out.collect()} == {(1, "é <email>!"), (2, None), (3, "to <email>, <email>.")}


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [drop_repeated_windows(none), drop_repeated_strings(none), near_duplicates(none), bpe.encode(none), personal_data(none)]
    results += [toxicity_scores(none, labels), quality_scores(none, labels), benchmark_passages(none, benchmark)]
    assert [frame.count() for frame in results] == [0] * len(results)


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    import corpus_pipeline

    frame = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, frame, small_dir)
        assert out.columns == frame.columns and 0 < out.count() <= frame.count()
    assert corpus_pipeline.run(spark, small_dir).columns == ["doc_id", "ids"]
