"""Scoring of many word sequences at once.

Sequences of different length are laid out step by step: first the first words
of all sequences, then the second words, and so on, longest sequence first. A
recursion over time is then one numpy operation per step for all sequences.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class Steps:
    """The layout of sequences with the given lengths (all at least 1).

    ``order`` sorts the sequences by falling length, and ``rows(t)`` are the
    places of step ``t`` of the first ``active[t]`` of them.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self.order = np.argsort(-lengths, kind="stable")
        longest = int(lengths.max(initial=0))
        finished = np.bincount(lengths, minlength=longest + 1)
        self.active = len(lengths) - np.cumsum(finished)[:longest]
        self.offsets = np.concatenate([[0], np.cumsum(self.active)])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])[self.order] if len(lengths) else lengths
        #: For each place of the layout, the index of its word in the concatenated sequences.
        self.words = np.empty(int(self.offsets[-1]), dtype=np.int64)
        for t in range(longest):
            self.words[self.rows(t)] = starts[: self.active[t]] + t

    def rows(self, t: int) -> slice:
        return slice(self.offsets[t], self.offsets[t + 1])

    def __len__(self) -> int:
        return len(self.active)


class WordTable:
    """Looks up a row of numbers for each word, computing each distinct word once.

    Holds at most ``limit`` words; then it starts anew.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 500_000) -> None:
        self.compute, self.limit = compute, limit
        self.places: dict[str, int] = {}
        self.rows: np.ndarray | None = None

    def __call__(self, words: list[str]) -> np.ndarray:
        if len(self.places) > self.limit:
            self.places, self.rows = {}, None
        new = list(set(words).difference(self.places))
        if new or self.rows is None:
            first = len(self.places)
            self.places.update(zip(new, range(first, first + len(new)), strict=True))
            rows = self.compute(new)
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
        return self.rows[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]


def batches_of_words(counts: list[int], limit: int = 1_000_000) -> list[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``limit`` words each; a text is never split."""
    ranges, start, size = [], 0, 0
    for i, n in enumerate(counts):
        if size and size + n > limit:
            ranges.append((start, i))
            start, size = i, 0
        size += n
    return [*ranges, (start, len(counts))] if len(counts) > start else ranges
