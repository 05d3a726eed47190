"""Cover trees over normalized vectors, and a dual-tree traversal that finds all similar pairs between two trees.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006). Distances are Euclidean between unit
vectors, where a cosine similarity of c corresponds to a distance of sqrt(2 - 2c).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np

from bidtrail.llm.arrays import lengths_to_offsets, ranges, row_slices, run_offsets

# A node holds the points in [`start`, `stop`), all within `radius` of the first. A leaf is its own only child.
NODE_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("stop", "<i4"),
        ("radius", "<f8"),
        ("child", "<i4"),
        ("children", "<i4"),
    ]
)
# Bounds are relaxed by more than the rounding error, so borderline pairs always get the exact cosine check.
TOLERANCE = 1e-5
_MAX_UNSPLIT_POINTS = 8
_CANDIDATE_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 1 << 14
_MIN_PAIRS_FOR_MATRIX = 256


class CoverTree:
    """A cover tree stored as `vectors` in leaf order and an array of `nodes` with the root first."""

    def __init__(self, vectors: np.ndarray, nodes: np.ndarray):
        self.vectors = rescale_vectors(vectors)
        self.nodes = nodes

    @cached_property
    def centres(self) -> np.ndarray:
        return normalize_vectors(self.vectors)[self.nodes["start"]]


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring. Cosines are unchanged."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build(vectors: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree for searches at `min_cosine`, and return the vector indices in leaf order and the nodes.

    A node's children cover it with balls whose radius is the next power of two below its own. Their centres are
    further apart than that, and the first is the parent's centre. In high dimensions, large balls contain little
    more than their centres and would only loosen the bounds, so those levels are skipped.
    """
    points = normalize_vectors(vectors)
    order = np.arange(len(vectors))
    node_ranges, nodes = [(0, len(points))], []
    while len(nodes) < len(node_ranges):
        start, stop = node_ranges[len(nodes)]
        if stop - start == 1:
            nodes.append((start, stop, 0.0, len(nodes), 1))
            continue
        node_points = points[order[start:stop]]
        radius = float(cosine_to_euclidean((node_points @ node_points[0]).min()))
        centres = np.arange(len(node_points))
        if len(node_points) > _MAX_UNSPLIT_POINTS and radius > TOLERANCE:
            child_radius = 2.0 ** np.ceil(np.log2(radius - TOLERANCE / 2) - 1)
            centres = _assign_centres(node_points, child_radius)
            while child_radius > cosine_to_euclidean(
                min_cosine
            ) + TOLERANCE and 4 * len(np.unique(centres)) > len(node_points):
                child_radius /= 2
                centres = _assign_centres(node_points, child_radius)
        centre_order = np.argsort(centres, kind="stable")
        order[start:stop] = order[start:stop][centre_order]
        offsets = start + run_offsets(centres[centre_order])
        nodes.append((start, stop, radius, len(node_ranges), len(offsets) - 1))
        node_ranges += pairwise(offsets.tolist())
    return order, np.array(nodes, NODE_DTYPE)


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the index of each point's centre: the first point within `radius` not covered by an earlier centre."""
    min_cosine = 1 - radius**2 / 2
    centres = np.empty(len(points), np.int64)
    unassigned = np.arange(len(points))
    while len(unassigned):
        within_radius = (
            points[unassigned[:_CANDIDATE_BATCH_SIZE]] @ points[unassigned].T
            >= min_cosine
        )
        is_uncovered = np.ones(len(unassigned), bool)
        for candidate, is_neighbour in enumerate(within_radius):
            if is_uncovered[candidate]:
                centres[unassigned[is_neighbour & is_uncovered]] = unassigned[candidate]
                is_uncovered &= ~is_neighbour
        unassigned = unassigned[is_uncovered]
    return centres


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs whose point pairs all meet `min_cosine`. Each matching point pair is covered exactly once.

    Both trees are traversed together. A node pair is pruned if the lower bound on its distance exceeds the threshold,
    and accepted whole if the upper bound is within it. Only undecided pairs of leaves get the exact cosine check.
    """
    max_distance = cosine_to_euclidean(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [iter([(root, root, left.centres[:1] @ right.centres[0])])]
    while stack:
        if (batch := next(stack[-1], None)) is None:
            stack.pop()
            continue
        left_nodes = left.nodes[batch[0]]
        right_nodes = right.nodes[batch[1]]
        distances = cosine_to_euclidean(batch[2])
        radius_sums = left_nodes["radius"] + right_nodes["radius"] + TOLERANCE
        is_match = distances + radius_sums <= max_distance
        is_undecided = ~is_match & (distances - radius_sums <= max_distance)
        needs_exact_check = (
            is_undecided
            & (left_nodes["children"] == 1)
            & (right_nodes["children"] == 1)
        )
        cosines = _cosine_similarities(
            left.vectors[left_nodes["start"][needs_exact_check]],
            right.vectors[right_nodes["start"][needs_exact_check]],
        )
        is_match[needs_exact_check] = cosines >= min_cosine
        if is_match.any():
            yield left_nodes[is_match], right_nodes[is_match]
        stack.append(
            _child_pairs(
                left,
                right,
                left_nodes[is_undecided & ~needs_exact_check],
                right_nodes[is_undecided & ~needs_exact_check],
                max_distance,
            )
        )


def _child_pairs(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the node pairs' candidate child pairs and the cosines between their centres, in bounded batches."""
    pair_counts = left_nodes["children"].astype(np.int64) * right_nodes["children"]
    use_matmul = pair_counts >= _MIN_PAIRS_FOR_MATRIX
    for left_node, right_node in zip(left_nodes[use_matmul], right_nodes[use_matmul]):
        columns = slice(
            right_node["child"], right_node["child"] + right_node["children"]
        )
        max_right_radius = right.nodes["radius"][columns].max()
        stop = left_node["child"] + left_node["children"]
        for start in range(left_node["child"], stop, _CANDIDATE_BATCH_SIZE):
            rows = slice(start, min(start + _CANDIDATE_BATCH_SIZE, stop))
            cosines = left.centres[rows] @ right.centres[columns].T
            distance_bounds = (
                max_distance + left.nodes["radius"][rows] + max_right_radius + TOLERANCE
            )
            candidates = np.flatnonzero(
                cosines >= 1 - distance_bounds[:, None] ** 2 / 2
            )
            for batch_start in range(0, len(candidates), _PAIR_BATCH_SIZE):
                row, column = np.divmod(
                    candidates[batch_start : batch_start + _PAIR_BATCH_SIZE],
                    right_node["children"],
                )
                yield rows.start + row, columns.start + column, cosines[row, column]

    left_nodes = left_nodes[~use_matmul]
    right_nodes = right_nodes[~use_matmul]
    pair_counts = pair_counts[~use_matmul]
    for batch_start, batch_stop in row_slices(
        lengths_to_offsets(pair_counts), _PAIR_BATCH_SIZE
    ):
        parent_indices = np.repeat(
            np.arange(batch_start, batch_stop), pair_counts[batch_start:batch_stop]
        )
        row, column = np.divmod(
            ranges(
                np.zeros(batch_stop - batch_start, np.int64),
                pair_counts[batch_start:batch_stop],
            ),
            right_nodes["children"][parent_indices],
        )
        row = left_nodes["child"][parent_indices] + row
        column = right_nodes["child"][parent_indices] + column
        yield row, column, _dot_products(left.centres[row], right.centres[column])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _dot_products(left, right) / np.sqrt(
        _dot_products(left, left) * _dot_products(right, right)
    )


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1)
