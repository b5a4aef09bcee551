"""Votes of labelled texts on blank ones; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from smogline.llm.quality import NeighbourVote, shape_counts
from smogline.llm.text import text_bytes

TEXTS = [f"Plain words, number {i}." for i in range(60)] + [f"BUY!! {i} NOW!!" for i in range(40)]
LABELS = [1] * 60 + [0] * 40


def _scores(known: list[tuple[str | None, int]], texts: list[str | None]) -> np.ndarray:
    vote = NeighbourVote(pa.array([t for t, _ in known], pa.string()), np.array([label for _, label in known]))
    return vote(shape_counts(*text_bytes(pa.array(texts, pa.string()))))


@pytest.mark.parametrize("step", [1, 7, 33, 99])
def test_blank_texts_score_alike_in_any_order_of_labelled_texts(step):
    known = list(zip(TEXTS, LABELS, strict=True))
    order = [known[i * step % 100] for i in range(100)]  # each step has no factor in common with 100
    plain, shouted, *blank = _scores(order, ["Plain words, number 7.", "BUY!! 7 NOW!!", "", " \n", None])
    assert plain > 0.9 and shouted < 0.1
    assert blank == pytest.approx([0.6] * 3)


def test_labelled_blank_texts_decide_on_blank_ones():
    known = [*zip(TEXTS, LABELS, strict=True), ("", 0), (" ", 0), (None, 0), ("\t", 1)]
    assert _scores(known, ["", None]) == pytest.approx([0.25] * 2)
    assert _scores([], ["", "x"]) == pytest.approx([0.5] * 2)
