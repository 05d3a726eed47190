"""Cluster near duplicates by finding the connected components of their similarity graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from bidtrail.llm.frames import skew_safe_left_join
from bidtrail.operators.graphs import connected_components

MAX_EDGES_PER_TASK = 1_000_000


def with_component_leaders(
    nodes: DataFrame, links: DataFrame, max_links_in_a_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Add a `leader` column to (`node`, `first`) rows: the minimum `first` in the node's connected component.

    `links` holds the (`node`, `neighbour`) edges. The graph is contracted by joins until at most
    `max_links_in_a_task` edges remain, which are then resolved in a single task.
    """
    components = connected_components(
        links, _label_components_single_task, max_links_in_a_task
    )
    members = components.join(nodes.select("node", "first"), "node")
    leaders = skew_safe_left_join(
        components,
        members.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    return nodes.join(leaders.drop("component"), "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges in place to a union-find forest in which `roots[i]` is the smallest element connected to `i`."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _label_components_single_task(links: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [np.stack((batch["node"], batch["neighbour"])) for batch in batches]
        if endpoints:
            nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
            roots = np.arange(len(nodes))
            union_edges(roots, *node_indices.reshape(2, -1))
            yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    return links.coalesce(1).mapInArrow(label_partition, "node long, component long")
