"""The manifest against a plain recursive one, and single rows against their proofs."""

from __future__ import annotations

import hashlib

import pytest

from smogline.llm import manifest as M
from smogline.llm.manifest import BLOCK, RUN, folded, manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, tree string, at long"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: dict) -> str:
    return _hash(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS))


def _root(nodes: list[str]) -> str:
    return nodes[0] if len(nodes) == 1 else _root([_hash(*nodes[i : i + RUN]) for i in range(0, len(nodes), RUN)])


def _rows(sizes: dict[str | None, int]) -> list[dict]:
    texts = [None, "", "a", "Ünï", "x" * 5000, "a"]
    rows = [(lang, i) for lang, n in sizes.items() for i in range(n)]
    return [{"doc_id": 7 * i + 1, "text": texts[i % 6], "lang": lang, "source": None if i % 5 == 0 else "s", "n_chars": i % 3, "received": texts[(i + (i % 4 == 0)) % 6]} for i, (lang, _) in enumerate(rows)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 70, None: 1, "é": 9, "z": 8}, {"en": BLOCK + 1, "de": 3}])
def test_manifest_equals_a_recursive_one(spark, sizes):
    rows = _rows(sizes)
    frame = spark.createDataFrame([tuple(row.values()) + ("t", 0) for row in rows], "doc_id long, text string, lang string, source string, n_chars long, received string, tree string, at long")
    found = {r["doc_id"]: r for r in manifest(frame.repartition(3), "doc_id", "lang", FIELDS, {"text": "received"}, proofs=True).collect()}
    assert len(found) == len(rows)
    subroots = {lang: _root([_leaf(r) for r in rows if r["lang"] == lang]) for lang in sizes}
    root = _root([subroots[x] for x in sorted(subroots, key=lambda x: (x is not None, (x or "").encode()))])
    for row in rows:
        got = found[row["doc_id"]]
        assert (got["leaf"], got["subroot"], got["root"]) == (_leaf(row), subroots[row["lang"]], root)
        assert folded(got["leaf"], got["left"], got["right"]) == root
        assert got["proof_sha256"] == _hash(*(x + y for x, y in zip(got["left"], got["right"])))
        assert (got["folded_root"] == root) == (row["text"] == row["received"])


def test_blocks_of_any_size_give_one_root(spark, monkeypatch):
    rows = [tuple(row.values()) + ("t", 0) for row in _rows({"en": 70, "de": 9, "fr": 1})]
    frame = spark.createDataFrame(rows, SCHEMA)
    usual = {r["root"] for r in manifest(frame, "doc_id", "lang", FIELDS).collect()}
    # One level to a block, so that ways of several stages are joined; functions in the tasks get these values with the module.
    from pyspark import cloudpickle

    monkeypatch.setattr(M, "LEVELS", 1)
    monkeypatch.setattr(M, "BLOCK", RUN)
    cloudpickle.register_pickle_by_value(M)
    try:
        small = manifest(frame, "doc_id", "lang", FIELDS).collect()
    finally:
        cloudpickle.unregister_pickle_by_value(M)
    assert {r["root"] for r in small} == {r["folded_root"] for r in small} == usual


def test_odd_rows_and_an_empty_table(spark):
    rows = [(None, None, None, None, None, None, "t", 0)] * 2 + [(1, "a", "en", "s", 1, "a", "t", 0), (1, "a", "en", "s", 1, "a", "t", 0), (1, "b", "en", "s", 1, "a", "t", 0)]
    found = manifest(spark.createDataFrame(rows, SCHEMA), "doc_id", "lang", FIELDS).collect()
    assert len(found) == 5 and all(r["folded_root"] == r["root"] for r in found)
    assert not manifest(spark.createDataFrame([], SCHEMA), "doc_id", "lang", FIELDS).collect()
