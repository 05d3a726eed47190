"""Exact near-duplicate detection for embeddings, using cover trees and a cosine similarity threshold.

Distinct vectors are partitioned into regions by nearest pivot, and regions into cells of bounded size, each with its
own tree. A pair of cells is pruned if their regions' bounding balls are too far apart. Tasks read the trees from a
shared folder, so each tree is stored once regardless of how many pairs it is in. Cost depends on the data's intrinsic
dimension: clustered vectors are mostly pruned, while uniformly distributed ones approach an all-pairs comparison.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    exists,
    forall,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from bidtrail.functions.expressions import aliased_columns
from bidtrail.llm import cover_tree
from bidtrail.llm.components import union_edges, with_component_leaders
from bidtrail.llm.cover_tree import CoverTree
from bidtrail.llm.frames import pack_row, unpack_row
from bidtrail.llm.shared_files import SharedFiles
from bidtrail.llm.workers import prepare_workers
from bidtrail.operators.relational import lookup
from bidtrail.session import create_scratch_folder

_MAX_REGIONS = 1024
_CELL_PAIRS_PER_TASK = 1000
_MAX_TASKS = 200_000


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.9, cell_size: int = 4096
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to rows with `vec_id` and `embedding`, and drop `embedding`.

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`. Vectors that are null,
    empty, zero or contain a null or non-finite element have no links, and vectors of different lengths never match.
    `n_links` counts a row's links, and `component_id` is the minimum id in its connected component (null only if all
    ids are null). Exactly one row per component is kept, and it has that id.

    Exact duplicates are searched once and dense clusters are counted per tree node, so the full list of pairs is never
    materialized.
    """
    spark = embeddings.sparkSession
    prepare_workers(spark)
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    # Identify exact duplicates by a 160-bit digest, so rows can be grouped without shuffling their vectors.
    digest = when(
        is_valid, array(xxhash64(vector), xxhash64(lit(1), vector), F.hash(vector))
    ).alias("digest")
    rank = struct(
        isnull("vec_id"), "vec_id", monotonically_increasing_id().alias("number")
    )
    rows = embeddings.select(
        pack_row().dropFields("embedding").alias("row"), digest, rank.alias("rank")
    ).checkpoint()
    nodes = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            *aliased_columns(
                node="min(rank).number", first="min(rank)", copies="count(*)"
            )
        )
        .checkpoint()
    )

    vectors = embeddings.filter(is_valid).select(digest, vector.alias("vector"))
    pivots = _select_pivots(
        vectors, min(2 * nodes.count() // cell_size + 1, _MAX_REGIONS)
    )
    points = (
        vectors.dropDuplicates(["digest"])
        .join(nodes, "digest")
        .select("node", "copies", "vector")
    )
    folder = create_scratch_folder(spark)
    files = SharedFiles(folder.uri)
    edges = (
        _build_cell_pairs(points, pivots, files, min_cosine, cell_size)
        .mapInArrow(
            partial(_traverse_cell_pairs, files=files, min_cosine=min_cosine),
            "node long, neighbour long, partners long",
        )
        .groupBy("node", "neighbour")
        .agg(*aliased_columns(partners="sum(partners)"))
        .checkpoint()
    )
    folder.delete()

    match_counts = edges.groupBy("node").agg(*aliased_columns(partners="sum(partners)"))
    components = with_component_leaders(nodes, edges.select("node", "neighbour")).join(
        match_counts, "node"
    )
    return unpack_row(
        lookup(rows, components.select("digest", "partners", "leader"), ["digest"]),
        n_links="coalesce(partners - 1, 0)",
        component_id="coalesce(leader, rank).vec_id",
        kept="rank <=> coalesce(leader, rank)",
    )


def _select_pivots(vectors: DataFrame, n_pivots: int) -> np.ndarray:
    """Sample up to `n_pivots` vectors and normalize them. The choice affects performance, never the result."""
    sample = (
        vectors.orderBy("digest")
        .limit(n_pivots)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    return _project_vectors(sample, pc.min(pc.list_value_length(sample)).as_py() or 1)


def _build_cell_pairs(
    points: DataFrame,
    pivots: np.ndarray,
    files: SharedFiles,
    min_cosine: float,
    cell_size: int,
) -> DataFrame:
    """Write a tree per cell and return each candidate cell pair once, as tree file names in `one` and `other`."""

    @arrow_udf("region long, gap double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pivot_distances(_project_vectors(vectors, pivots.shape[1]), pivots)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["region", "gap"]
        )

    assigned = (
        points.withColumn("at", find_nearest_pivot("vector"))
        .select(*points.columns, "at.*")
        .checkpoint()
    )
    radii = np.full(len(pivots), -np.inf)
    n_cells = np.zeros(len(pivots), np.int64)
    for region, radius, size in (
        assigned.groupBy("region").agg(F.max("gap"), count("*")).collect()
    ):
        radii[region], n_cells[region] = radius, -(-size // cell_size)

    cell_id = pmod(xxhash64("vector"), lit(n_cells)[col("region")])
    trees = (
        assigned.select(
            "region",
            cell_id.alias("cell"),
            F.size("vector").alias("width"),
            *points.columns,
        )
        .groupBy("region", "cell", "width")
        .applyInArrow(
            lambda cell: _write_cell_tree(cell, files, min_cosine),
            "region long, cell long, width int, tree string",
        )
        .checkpoint()
    )

    max_distances = (
        cover_tree.cosine_to_euclidean(min_cosine)
        + radii[:, None]
        + radii
        + cover_tree.TOLERANCE
    )
    left, right = np.nonzero(np.triu(_pivot_distances(pivots, pivots) <= max_distances))
    spark = points.sparkSession
    region_pairs = spark.createDataFrame(
        pa.table({"region": left, "to_region": right, "to_cells": n_cells[right]})
    )
    to_cell_expr = (
        "explode(sequence(if(region = to_region, cell, 0), to_cells - 1)) AS to_cell"
    )
    left_trees = trees.join(region_pairs, "region").selectExpr(
        "to_region", to_cell_expr, "width", "tree AS one"
    )
    right_trees = trees.selectExpr(
        "region AS to_region", "cell AS to_cell", "width", "tree AS other"
    )
    # These rows are tiny but expensive to process, so set the partition count explicitly rather than by data size.
    n_tasks = max(
        int(n_cells[left] @ n_cells[right]) // _CELL_PAIRS_PER_TASK,
        4 * spark.sparkContext.defaultParallelism,
    )
    cell_pairs = left_trees.join(right_trees, ["to_region", "to_cell", "width"]).select(
        "one", "other"
    )
    return cell_pairs.repartition(min(n_tasks, _MAX_TASKS), "one", "other")


def _project_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Normalize vectors, then pad or truncate them to `width`. Resizing never increases a pairwise distance."""
    lengths = pc.list_value_length(vectors).to_numpy()
    points = np.zeros((len(vectors), width))
    for length in np.unique(lengths):
        matrix = (
            vectors.filter(lengths == length).flatten().to_numpy().reshape(-1, length)
        )
        points[lengths == length, :length] = cover_tree.normalize_vectors(matrix)[
            :, :width
        ]
    return points


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _write_cell_tree(
    members: pa.Table, files: SharedFiles, min_cosine: float
) -> pa.Table:
    """Write a cell's tree to a file unique to this task attempt, and return the cell key with the file name."""
    vectors = pc.list_flatten(members["vector"]).to_numpy().reshape(len(members), -1)
    order, nodes = cover_tree.build(vectors, min_cosine)
    ids, copies = (members[name].to_numpy()[order] for name in ("node", "copies"))
    buffer = io.BytesIO()
    name = f"{uuid.uuid4().hex}.npz"
    np.savez(buffer, ids=ids, copies=copies, vectors=vectors[order], nodes=nodes)
    with files.create(name) as file:
        file.write(buffer.getbuffer())
    return (
        members.select(["region", "cell", "width"])
        .slice(0, 1)
        .append_column("tree", pa.array([name]))
    )


class _Cell:
    """Traversal state for one cell of a pair. Updates to a node's range of points are stored in difference arrays."""

    def __init__(self, files: SharedFiles, name: str):
        with files.open(name) as file:
            arrays = np.load(io.BytesIO(file.read()))
        self.ids = arrays["ids"]
        self.tree = CoverTree(arrays["vectors"], arrays["nodes"])
        self._rows_before = np.append(0, np.cumsum(arrays["copies"]))
        self._partner_steps, self._tie_steps = np.zeros(
            (2, len(self.ids) + 1), np.int64
        )

    def rows_in(self, nodes: np.ndarray) -> np.ndarray:
        return self._rows_before[nodes["stop"]] - self._rows_before[nodes["start"]]

    def link(self, nodes: np.ndarray, match_counts: np.ndarray) -> None:
        np.add.at(self._partner_steps, nodes["start"], match_counts)
        np.add.at(self._partner_steps, nodes["stop"], -match_counts)
        np.add.at(self._tie_steps, nodes["start"], 1)
        np.add.at(self._tie_steps, nodes["stop"] - 1, -1)

    def partners(self) -> np.ndarray:
        return np.cumsum(self._partner_steps[:-1])

    def tied_to_next(self) -> np.ndarray:
        """Return a mask of points that share a linked node with the next point, and thus a connected component."""
        return np.cumsum(self._tie_steps[:-1]) > 0


def _traverse_cell_pairs(
    batches: Iterator[pa.RecordBatch], files: SharedFiles, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """For each cell pair, yield each linked vector's matching row count (including its own) and a connected vector."""
    for batch in batches:
        for cell_pair in batch.to_pylist():
            left = _Cell(files, cell_pair["one"])
            right = _Cell(files, cell_pair["other"])
            ids = np.append(left.ids, right.ids)
            roots = np.arange(len(ids))
            for left_nodes, right_nodes in cover_tree.find_similar_node_pairs(
                left.tree, right.tree, min_cosine
            ):
                left.link(left_nodes, right.rows_in(right_nodes))
                right.link(right_nodes, left.rows_in(left_nodes))
                union_edges(
                    roots, left_nodes["start"], len(left.ids) + right_nodes["start"]
                )
            connected_to_next = np.flatnonzero(
                np.append(left.tied_to_next(), right.tied_to_next())
            )
            union_edges(roots, connected_to_next, connected_to_next + 1)
            # A cell paired with itself has already counted each match in both directions.
            is_self_pair = cell_pair["one"] == cell_pair["other"]
            match_counts = (
                left.partners()
                if is_self_pair
                else np.append(left.partners(), right.partners())
            )
            linked = np.flatnonzero(match_counts)
            yield pa.record_batch(
                {
                    "node": ids[linked],
                    "neighbour": ids[roots[linked]],
                    "partners": match_counts[linked],
                }
            )
