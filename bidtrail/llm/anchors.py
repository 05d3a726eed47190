"""Minimizers: a sparse sample of positions that two identical windows are guaranteed to share.

A window's anchor is its n-gram with the smallest hash, the leftmost on a tie. This depends only on the window's
content, so identical windows have the same anchor at the same offset (Roberts et al. 2004; Schleimer et al. 2003).
A window with a unique anchor cannot be a duplicate, which filters out most text before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bidtrail.llm.arrays import to_list_array, run_offsets
from bidtrail.llm.blocks import Block, Blocks

# Sentinel anchor context that is treated as different from every context, including itself.
ANY_CONTEXT = 0
_WINDOW_BATCH_SIZE = 1 << 15
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Anchors(NamedTuple):
    """Each anchor's n-gram hash and position, and the start of the first and last window that selected it."""

    key: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Anchors:
        return Anchors(*(column[selection] for column in self))


def gram_length(window: int) -> int:
    """Return an n-gram length long enough for n-grams to be rare and short enough for many windows to share one."""
    return max(window // 3, 1)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed


def gram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of `length` symbols along the first axis, computed by doubling the width."""
    hashes = mix_hashes(symbols.astype(np.uint64))
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = mix_hashes(hashes[:-step]) + hashes[step:]
        width = width + step
    return hashes


def find_anchors(symbols: np.ndarray, window: int) -> Anchors:
    """Return the anchors of all sliding windows of `window` symbols, ordered by position."""
    ngram_length = gram_length(window)
    n_windows = len(symbols) - window + 1
    anchor_batches = [np.empty((3, 0), np.int64)]
    previous_position = -1
    for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        hashes = gram_hashes(
            symbols[start : start + _WINDOW_BATCH_SIZE + window - 1], ngram_length
        )
        # Pack the position into the low 32 bits so that the sliding minimum also gives the argmin.
        minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width <= window - ngram_length:
            step = min(width, window - ngram_length + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        positions = (minima & _LOW_32_BITS_MASK).view(np.int64)
        first_windows = np.flatnonzero(
            np.diff(positions, prepend=previous_position - start)
        )
        anchor_batches.append(
            np.stack(
                (
                    hashes.view(np.int64)[positions[first_windows]],
                    start + positions[first_windows],
                    start + first_windows,
                )
            )
        )
        previous_position = start + positions[-1]
    keys, positions, first_windows = np.hstack(anchor_batches)
    return Anchors(
        keys, positions, first_windows, np.append(first_windows, n_windows)[1:] - 1
    )


def find_shared_anchors(
    blocks: Blocks, extract_anchors: Callable[[Block], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Return each block's anchors that occur in more than one context across the corpus, with their counts.

    `extract_anchors` returns the key and context of each anchor in a block. Keys are pre-aggregated within each
    block, so a hot key adds at most one entry per block to its bucket.
    """
    n_buckets = blocks.count

    def map_block(block: Block) -> pa.Table:
        keys, contexts = extract_anchors(block)
        keys, contexts, counts, _ = _aggregate_by_key(
            keys, contexts, np.ones(len(keys), np.int64)
        )
        partials = _group_by_destination(
            "bucket",
            keys % n_buckets,
            keys=keys,
            contexts=contexts,
            counts=counts.astype(np.int32),
        )
        return partials.append_column(
            "block", pa.array(np.full(len(partials), block.number))
        )

    def reduce_bucket(partials: pa.Table) -> pa.Table:
        flat_columns = (
            _flatten_to_numpy(partials[name]) for name in ("keys", "contexts", "counts")
        )
        keys, contexts, counts, inverse = _aggregate_by_key(*flat_columns)
        source_blocks = np.repeat(
            partials["block"].to_numpy(),
            pc.list_value_length(partials["keys"]).to_numpy(),
        )
        is_shared = ((counts > 1) & (contexts == ANY_CONTEXT))[inverse]
        return _group_by_destination(
            "block",
            source_blocks[is_shared],
            keys=keys[inverse[is_shared]],
            counts=counts[inverse[is_shared]],
        )

    partial_counts = blocks.visit(
        map_block,
        "bucket long, keys array<long>, contexts array<long>, counts array<int>, block long",
    )
    return blocks.exchange(
        partial_counts,
        reduce_bucket,
        "block long, keys array<long>, counts array<long>",
    )


def lookup_shared_counts(keys: np.ndarray, shared_anchors: pa.Table) -> np.ndarray:
    """Look up each key's count in a block's results from `find_shared_anchors`, or 0 if the key is not shared."""
    indices = pc.index_in(
        keys, value_set=pa.array(_flatten_to_numpy(shared_anchors["keys"]))
    )
    return (
        pa.array(_flatten_to_numpy(shared_anchors["counts"]))
        .take(indices)
        .fill_null(0)
        .to_numpy()
    )


def _aggregate_by_key(
    keys: np.ndarray, contexts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the unique keys, each key's context (`ANY_CONTEXT` if several), summed counts, and inverse indices."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    key_contexts = np.empty(len(unique_keys), np.int64)
    key_contexts[inverse] = contexts
    key_contexts[inverse[key_contexts[inverse] != contexts]] = ANY_CONTEXT
    return (
        unique_keys,
        key_contexts,
        np.bincount(inverse, counts, len(unique_keys)).astype(np.int64),
        inverse,
    )


def _group_by_destination(
    key_column: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per destination, with each column's values collected into a list."""
    order = np.argsort(destinations)
    offsets = run_offsets(destinations[order])
    list_columns = {
        column: to_list_array(values[order], offsets)
        for column, values in columns.items()
    }
    return pa.table({key_column: destinations[order[offsets[:-1]]], **list_columns})


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy()
