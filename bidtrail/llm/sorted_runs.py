"""Sorted runs of byte strings: front coding for the shuffle, and an LCP-aware k-way merge.

Strings are fixed-width and stored as the rows of a byte matrix. "LCP" is the length of a string's longest common prefix
with the previous string. See Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Sentinel LCP for an exhausted run, so that it loses every comparison.
_EXHAUSTED = -1


def argsort_rows(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows in ascending order."""
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(),
        kind="stable",
    )


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return each row's LCP with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_encode(strings: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Concatenate the rows, omitting the prefix that each shares with the previous row."""
    return strings[np.arange(strings.shape[1]) >= lcps[:, None]]


def front_decode(
    tails: bytes, lcps: Sequence[int], width: int
) -> Iterator[tuple[bytes, int]]:
    """Decode a front-coded run, yielding each string with its LCP."""
    string, start = b"", 0
    for lcp in lcps:
        stop = start + width - lcp
        string = string[:lcp] + tails[start:stop]
        start = stop
        yield string, lcp


def merge_runs(
    runs: Sequence[Iterator[tuple[bytes, int]]],
) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs, yielding (run index, string, LCP in the merged order) for each string.

    Each node of the loser tree stores the losing run and its LCP with the winner. Along the path of the last emitted
    string, all LCPs are relative to that string, as is the LCP of its successor in the run. The longer LCP therefore
    wins without a string comparison. Bytes are compared only on a tie, starting after the known common prefix.
    """
    n_runs = len(runs)
    heads = [b""] * n_runs
    losers: list[int | None] = [None] * n_runs
    loser_lcps = [0] * n_runs

    def advance(run: int) -> tuple[int, int]:
        """Propagate a run's next string up the tree. During initialization, stop at the first empty node."""
        heads[run], lcp = next(runs[run], (b"", _EXHAUSTED))
        node = (n_runs + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if lcp < other_lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif lcp == other_lcp != _EXHAUSTED:
                loser_lcps[node], other_is_smaller = _compare_from(
                    lcp, heads[other_run], heads[run]
                )
                if other_is_smaller:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner, lcp = 0, _EXHAUSTED
    for run in range(n_runs):
        winner, lcp = advance(run)
    while lcp != _EXHAUSTED:
        yield winner, heads[winner], lcp
        winner, lcp = advance(winner)


def _compare_from(known: int, one: bytes, other: bytes) -> tuple[int, bool]:
    """Return the LCP of two strings that share their first `known` bytes, and whether `one` sorts before `other`."""
    if known < len(one) and one[known] != other[known]:
        return known, one[known] < other[known]
    suffix = int.from_bytes(one[known:])
    other_suffix = int.from_bytes(other[known:])
    return (
        len(one) - ((suffix ^ other_suffix).bit_length() + 7) // 8,
        suffix < other_suffix,
    )
