"""Token ids of words that were encoded before, kept by each Python worker."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

Encode = Callable[[list], tuple[np.ndarray, np.ndarray]]


def repeated(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a sequence of words end to end, and how many each has, from the ids of the distinct words."""
    counts = counts[words]
    return ids[np.repeat(starts[words] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())], counts


class WordCache:
    """Encodes each distinct word once; forgets all words when it holds more than ``most``.

    ``encode`` takes distinct words, at most ``lot`` at once, and returns their
    ids end to end and how many ids each word has.
    """

    def __init__(self, encode: Encode, most: int = 1_500_000, lot: int | None = None):
        self.encode, self.most, self.lot = encode, most, lot or most
        self._forget()

    def _forget(self) -> None:
        self.number: dict = {}
        self.ids, self.starts, self.counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def __call__(self, words: Sequence) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each word has."""
        missing = set(words).difference(self.number)
        if len(self.number) + len(missing) > self.most:
            self._forget()
            missing = set(words)
        missing = list(missing)
        for first in range(0, len(missing), self.lot):
            part = missing[first : first + self.lot]
            ids, counts = self.encode(part)
            self.number.update(zip(part, range(len(self.number), len(self.number) + len(part)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        return repeated(self.ids, self.starts, self.counts, at)
