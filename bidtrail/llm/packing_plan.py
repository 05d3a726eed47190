"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

The plan is a list of patterns, each with a repeat count. Its size and cost depend only on the capacity, not on the
number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of pieces used to fill a sequence's remaining capacity exactly.
_MAX_FILLERS = 3


class PackingPattern(NamedTuple):
    """A layout shared by `copies` sequences, each containing `pieces[length]` pieces of each length."""

    pieces: Counter[int]
    copies: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack all `counts[length]` pieces of each length from 1 to `capacity`.

    In decreasing length order, pieces are combined with others that fill the sequence exactly, while inventory lasts.
    The first pass uses one filler, the next two, and the last three. Remaining pieces are packed by best fit. A later
    pass is discarded if it needs more sequences, because it consumed short pieces that best fit had room for.
    """
    inventory = _PieceInventory(counts, capacity)
    exact_patterns = []
    plans = []
    for n_fillers in range(1, _MAX_FILLERS + 1):
        for longest in sorted(counts, reverse=True):
            while pieces := inventory.take_sequence(longest, n_fillers):
                extra_copies = min(
                    int(inventory.counts[length]) // needed
                    for length, needed in pieces.items()
                )
                for length, needed in pieces.items():
                    inventory.change(length, -extra_copies * needed)
                exact_patterns.append(PackingPattern(pieces, 1 + extra_copies))
        plans.append(
            exact_patterns
            + best_fit_decreasing(
                {length: int(inventory.counts[length]) for length in counts}, capacity
            )
        )
    return min(
        reversed(plans), key=lambda plan: sum(pattern.copies for pattern in plan)
    )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces, longest first, into the fullest sequence with room. Identical sequences are filled in bulk."""
    by_gap: dict[int, list[PackingPattern]] = {
        capacity: [PackingPattern(Counter(), sum(counts.values()))]
    }
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            gap = min(gap for gap in by_gap if gap >= length)
            pieces, copies = by_gap[gap].pop()
            per_sequence = min(gap // length, remaining)
            n_filled = min(copies, remaining // per_sequence)
            if n_filled < copies:
                by_gap[gap].append(PackingPattern(pieces, copies - n_filled))
            elif not by_gap[gap]:
                del by_gap[gap]
            by_gap.setdefault(gap - per_sequence * length, []).append(
                PackingPattern(pieces + Counter({length: per_sequence}), n_filled)
            )
            remaining -= per_sequence * n_filled
    return [
        pattern for gap in sorted(by_gap) for pattern in by_gap[gap] if pattern.pieces
    ]


class _PieceInventory:
    """Counts of available pieces, with a subset-sum table for combinations of up to three pieces.

    `_ways[n, total]` counts the n-piece combinations that sum to `total`, using at most three pieces of each length.
    The table is indexed directly by sum, so adding or removing a piece takes one pass.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_FILLERS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        before = min(self.counts[length], _MAX_FILLERS)
        self.counts[length] += delta
        after = min(self.counts[length], _MAX_FILLERS)
        for _ in range(before, after):
            self._ways[1:, length:] += self._ways[:-1, :-length].copy()
        for _ in range(after, before):
            for n_pieces in range(1, _MAX_FILLERS + 1):
                self._ways[n_pieces, length:] -= self._ways[n_pieces - 1, :-length]

    def take_sequence(self, length: int, n_fillers: int) -> Counter[int] | None:
        """Remove and return a piece of `length` plus `n_fillers` others that fill a sequence exactly, or return None."""
        if not self.counts[length]:
            return None
        gap = len(self.counts) - 1 - length
        self.change(length, -1)
        if self._ways[n_fillers, gap]:
            return Counter([length, *self._take(gap, n_fillers)])
        self.change(length, 1)
        return None

    def _take(self, total: int, n_pieces: int) -> list[int]:
        """Remove `n_pieces` pieces summing to `total`, preferring an even split to save short pieces for small gaps."""
        if n_pieces == 0:
            return []
        lengths = np.flatnonzero(
            (self.counts[: total + 1] > 0) & (self._ways[n_pieces - 1, total::-1] > 0)
        )
        for length in lengths[
            np.argsort(abs(lengths * n_pieces - total), kind="stable")
        ].tolist():
            self.change(length, -1)
            if self._ways[n_pieces - 1, total - length]:
                return [length, *self._take(total - length, n_pieces - 1)]
            self.change(length, 1)
        raise AssertionError("the index lists a sum that the stock cannot make")
