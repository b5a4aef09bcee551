"""Fingerprints of small texts made up for the tests, compared by a plain reading of their text form."""

from __future__ import annotations

import random
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from smogline.llm.fingerprint import CELLS, SHIFTS, as_text, fingerprint, likeness

LOW = (1 << 24) - 1


def _tables(text: str) -> tuple[int, list[dict[int, tuple[int, int]]]]:
    level, *tables = text.split("/")
    cells = [[(int(c.split(".")[0]), int(c.split(".")[1], 16)) if c else (0, 0) for c in table.split("-")] for table in tables]
    assert all(len(c) == CELLS * len(SHIFTS) for c in cells)
    return int(level), cells


def _valid(digest: int) -> bool:
    upper = digest & ~LOW
    return xxhash.xxh64_intdigest(struct.pack("<Q", upper), 42) & LOW == digest & LOW


def _shared(one, two) -> float | None:
    """Likeness by taking one passage at a time out of the difference of two tables."""
    cells = [(n - m, x ^ y) for (n, x), (m, y) in zip(one, two, strict=True)]
    found = 0
    while alone := next(((n, x) for n, x in cells if abs(n) == 1 and _valid(x)), None):
        found += 1
        for part, shift in enumerate(SHIFTS):
            at = part * CELLS + (alone[1] >> shift) % CELLS
            cells[at] = (cells[at][0] - alone[0], cells[at][1] ^ alone[1])
    both = sum(n for n, _ in one + two) / len(SHIFTS)
    return None if any(c != (0, 0) for c in cells) else (both - found) / (both + found) if both else 1.0


def _like(one: str, two: str) -> float:
    (a, (a1, a2)), (b, (b1, b2)) = _tables(one), _tables(two)
    tries = {0: [(a1, b1), (a2, b2)], 1: [(a1, b2)], -1: [(a2, b1)]}.get(a - b, [])
    return next((x for x in (_shared(*t) for t in tries) if x is not None), 0.0)


def _text(rng: random.Random, words: int) -> str:
    return "".join("".join(rng.choices("abcdefghij klmnopqrsté", k=6)) + rng.choice([" ", " ", ". ", "\n"]) for _ in range(words))


def _compared(spark, pairs):
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, one string, two string")
    rows = rows.withColumns({"first": fingerprint(F.col("one")), "second": fingerprint(F.col("two"))})
    return rows.select("i", as_text(F.col("first")).alias("a"), as_text(F.col("second")).alias("b"), likeness(F.col("first"), F.col("second")).alias("like")).orderBy("i").collect()


def test_likeness_follows_from_two_fingerprints_alone(spark):
    rng = random.Random(3)
    texts = [_text(rng, n) for n in (1, 5, 20, 60, 90, 300, 300, 2000, 9000)]
    pairs = [(x, x[: len(x) * share // 10] + _text(rng, 20)) for x in texts for share in (9, 5, 1)] + list(zip(texts[1:], texts, strict=False))
    rows = _compared(spark, pairs)
    assert [r.like for r in rows] == pytest.approx([_like(r.a, r.b) for r in rows])
    assert len({r.like for r in rows}) > 12


def test_long_texts_have_no_longer_fingerprints(spark):
    rng = random.Random(8)
    text = _text(rng, 60_000)
    edited = text[:200_000] + "a changed line\n" + text[200_000:]
    (row,) = _compared(spark, [(text, edited)])
    assert len(row.a) < 2200 and 0.7 < row.like < 1


def test_texts_without_sentence_ends_are_like_their_edited_versions(spark):
    rng = random.Random(4)
    latin = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(60)) for _ in range(2)]
    han = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(300)) for _ in range(2)]
    rows = _compared(spark, [(x, x[: len(x) * 2 // 3] + y[: len(x) // 3]) for x, y in (latin, han)] + [latin, han])
    assert all(0.3 < r.like < 0.75 for r in rows[:2]) and all(r.like < 0.2 for r in rows[2:])


def test_equal_and_empty_texts(spark):
    rows = _compared(spark, [("one two. three", "one two. three"), ("", None), ("", "x"), (None, None), ("na " * 5000, "na " * 5000), ("Ā ā", "ā Ā")])
    assert [r.like for r in rows] == [1, 1, 0, 1, 1, 0]
    assert all((r.a == r.b) == (r.like == 1) for r in rows)
