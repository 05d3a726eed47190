"""Near-duplicate document detection using SimHash and a bit-sliced Hamming distance search."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
)
from xxhash import xxh64_intdigest

from bidtrail.llm.arrays import lengths_to_offsets, ranges, row_slices, run_offsets
from bidtrail.llm.components import union_edges, with_component_leaders
from bidtrail.llm.frames import pack_row, let, string_or_empty, unpack_row
from bidtrail.llm.workers import prepare_workers
from bidtrail.operators.relational import semi_join, lookup, anti_join, union_by_name

BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_COMPARISON_BATCH_SIZE = 1 << 15
_PLANES_BETWEEN_CHECKS = 8
_ALL_LANES = np.uint64(2**BITS - 1)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add `fingerprint`, the 64-bit SimHash of the full `text` as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 hash of more than
    half the shingles, including duplicates. Text shorter than a shingle is treated as one shingle; null or blank
    text has fingerprint 0.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return docs.withColumn(
        "fingerprint", compute_fingerprints(string_or_empty("text").cast("binary"))
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += _unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.int32
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def group_near_duplicates(
    fingerprinted: DataFrame, max_distance: int = 2, max_bucket: int = 8192
) -> DataFrame:
    """Add `component_id` and `kept` to rows with a `doc_id` and a `fingerprint`.

    Fingerprints within Hamming distance `max_distance` are linked, with no false negatives. `component_id` is the
    minimum id in the connected component (null only if all ids are null). Exactly one row per component is kept, and it
    has that id. Identical fingerprints are searched once, and no task compares a bucket larger than `max_bucket`.
    """
    if not 0 <= max_distance < BITS or max_bucket < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and max_bucket at least 2 ** max_distance"
        )
    prepare_workers(fingerprinted.sparkSession)
    node = coalesce("fingerprint", lit(0))
    rank = struct(isnull("doc_id"), "doc_id", node, monotonically_increasing_id())
    docs = fingerprinted.select(
        pack_row(), node.alias("node"), rank.alias("rank")
    ).checkpoint()
    nodes = docs.groupBy("node").agg(F.min("rank").alias("first")).checkpoint()

    edges = (
        _assign_buckets(nodes, max_distance, max_bucket)
        .repartition("mask", "shared")
        .sortWithinPartitions("mask", "shared")
        .mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance),
            "node long, neighbour long",
        )
    )
    leaders = with_component_leaders(nodes, edges).select("node", "leader")
    return unpack_row(
        lookup(docs, leaders, ["node"]),
        component_id="leader.doc_id",
        kept="rank <=> leader",
    )


def _assign_buckets(nodes: DataFrame, max_distance: int, max_bucket: int) -> DataFrame:
    """Return (`node`, `mask`, `shared`) rows such that near-duplicate fingerprints share at least one bucket.

    By the pigeonhole principle, near duplicates agree on at least one of `max_distance` + 1 disjoint sets of bits.
    Oversized buckets are split the same way on their unmasked bits until none exceeds `max_bucket`.
    """
    assignments = []
    pending = nodes.select("node", lit(0).cast("long").alias("mask"))
    while True:
        members = pending.select(
            "node", explode(_extend_mask(col("mask"), max_distance + 1)).alias("mask")
        )
        members = members.withColumn("shared", expr("node & mask"))
        oversized = (
            members.groupBy("mask", "shared")
            .count()
            .filter(col("count") > max_bucket)
            .checkpoint()
        )
        if oversized.isEmpty():
            return union_by_name(*assignments, members)
        assignments.append(anti_join(members, oversized, ["mask", "shared"]))
        pending = semi_join(members, oversized, ["mask", "shared"]).checkpoint()


def _extend_mask(mask: Column, n_parts: int) -> Column:
    """Return `n_parts` extensions of `mask`, with its unset bits distributed round-robin among them."""
    single_bits = array(
        *(shiftleft(lit(1).cast("long"), position) for position in range(BITS))
    )

    def build_mask(bits: Column, part: int) -> Column:
        return aggregate(
            F.filter(bits, lambda _, idx: idx % n_parts == part),
            mask,
            lambda acc, bit: acc.bitwiseOR(bit),
        )

    unset_bits = F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) == 0)
    return let(
        unset_bits,
        lambda bits: array(*(build_mask(bits, part) for part in range(n_parts))),
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per bucket member, giving the same connected components as all matching pairs."""
    for nodes, offsets in _iter_complete_buckets(batches):
        roots = np.arange(len(nodes))
        for left, right in find_hamming_pairs(
            nodes.view(np.uint64), offsets, max_distance
        ):
            union_edges(roots, left, right)
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "neighbour": nodes[roots[is_non_root]]}
        )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket offsets, buffering each batch's last bucket since it may continue in the next."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            (buffered, [batch[name].to_numpy() for name in ("node", "mask", "shared")])
        )
        offsets = run_offsets(rows[1], rows[2])[:-1]
        yield rows[0, : offsets[-1]], offsets
        buffered = rows[:, offsets[-1] :]
    yield buffered[0], np.array([0, buffered.shape[1]])


def find_hamming_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j in the same bucket whose fingerprints differ in at most `radius` bits.

    Fingerprints are bit-sliced: `planes[bit, block]` holds that bit of 64 fingerprints, one per lane. Each word
    operation therefore updates the distances from one query to a whole block.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    planes = np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")
    starts = np.arange(1, len(fingerprints) + 1)
    stops = np.repeat(offsets[1:], np.diff(offsets))
    block_counts = np.where(starts < stops, (stops - 1) // BITS - starts // BITS + 1, 0)
    for low, high in row_slices(
        lengths_to_offsets(block_counts), _COMPARISON_BATCH_SIZE
    ):
        queries = np.repeat(np.arange(low, high), block_counts[low:high])
        blocks = ranges(starts[low:high] // BITS, block_counts[low:high])
        lanes = _lane_mask_from(starts[queries] - blocks * BITS) & ~_lane_mask_from(
            stops[queries] - blocks * BITS
        )
        matches, lanes = _find_lanes_within_radius(
            planes, fingerprints[queries], blocks, lanes, radius
        )
        match_idx, lane = np.nonzero(_unpack_bits(lanes))
        yield queries[matches[match_idx]], blocks[matches[match_idx]] * BITS + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of (query, block) comparisons with a match within `radius`, and their matching lane masks.

    Each lane has a bit-sliced counter, initialized to overflow as soon as the distance exceeds `radius`. A carry-save
    adder processes two planes per step. A block is pruned once all its lanes have overflowed.
    """
    n_digits = max(radius.bit_length(), 1)
    initial_count = 2**n_digits - 1 - radius
    counter = np.array(
        [
            np.full(len(lanes), _ALL_LANES * (initial_count >> digit & 1))
            for digit in range(n_digits)
        ]
    )
    indices = np.arange(len(lanes))
    for plane in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[bit, blocks] ^ (queries >> bit & 1) * _ALL_LANES
            for bit in (plane, plane + 1)
        )
        partial_sum = low_diff ^ high_diff
        carry = low_diff & high_diff | partial_sum & counter[0]
        counter[0] ^= partial_sum
        for digit in counter[1:]:
            digit ^= carry
            carry &= ~digit
        lanes = lanes & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            indices, queries, blocks, lanes = (
                indices[active],
                queries[active],
                blocks[active],
                lanes[active],
            )
            counter = counter[:, active]
    return indices, lanes


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < BITS,
        _ALL_LANES << first_lane.clip(0, BITS - 1).astype(np.uint64),
        np.uint64(0),
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
