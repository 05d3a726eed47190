"""Graph algorithms on (`node`, `neighbour`) edge lists, with iteration counts logarithmic in the longest path."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from bidtrail.functions.expressions import aliased_columns
from bidtrail.operators.relational import lookup, union_by_name
from bidtrail.session import materialize_to_scratch

# Contracting (bypassing) a node adds an edge between every pair of its neighbours, so limit it to low-degree nodes.
_MAX_BYPASSED_DEGREE = 16


def connected_components(
    links: DataFrame,
    label_remaining: Callable[[DataFrame], DataFrame] | None = None,
    edge_threshold: int = 0,
) -> DataFrame:
    """Label each non-isolated node with its `component`, identified by a representative node id.

    Each iteration merges every node into the node with the smallest hash among itself and its neighbours.
    This shrinks every component by a constant factor, so a path takes a number of iterations logarithmic in its
    length, each cheaper than the last (Bögeholz, Brand and Todor, "In-database connected component analysis").
    Once at most `edge_threshold` edges remain, `label_remaining` labels the remaining graph in a single step.
    """
    mappings: list[DataFrame] = []
    links = _symmetrize_edges(links)
    while links.count() > edge_threshold:
        node_rank, neighbour_rank = (
            f"struct(xxhash64({len(mappings)}, {endpoint}), {endpoint} AS id)"
            for endpoint in ("node", "neighbour")
        )
        mapping = (
            links.groupBy("node")
            .agg(
                *aliased_columns(
                    component=f"min(least({node_rank}, {neighbour_rank})).id"
                )
            )
            .checkpoint()
        )
        mappings.append(mapping)
        partially_mapped_edges = lookup(links, mapping, ["node"]).selectExpr(
            "neighbour AS node", "component AS neighbour"
        )
        mapped_edges = lookup(partially_mapped_edges, mapping, ["node"]).selectExpr(
            "component AS node", "neighbour"
        )
        links = _symmetrize_edges(mapped_edges)

    labels = (
        label_remaining(links)
        if label_remaining
        else links.selectExpr("node", "node AS component")
    )
    for mapping in reversed(mappings):
        component_labels = labels.selectExpr("node AS component", "component AS label")
        labels = lookup(mapping, component_labels, ["component"]).selectExpr(
            "node", "nvl(label, component) AS component"
        )
    return labels.checkpoint()


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    both_directions = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    return materialize_to_scratch(
        links.filter("node <> neighbour").selectExpr(both_directions).distinct()
    )


def find_nearest_sources(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute multi-source shortest paths: each node's minimum `nearest` = (`hops`, `source`), including its own.

    `nodes` has one (`node`, `nearest`) row per node, with a null `nearest` if it has no initial source. `links` has
    (`node`, `neighbour`, `hops`) edges in both directions.

    Each iteration propagates every node's nearest source to its neighbours, until convergence. It also contracts a
    constant fraction of the low-degree nodes, as in contraction hierarchies (Geisberger et al. 2008), so long paths
    shrink geometrically. Contracted nodes are then resolved from their neighbours in reverse contraction order.
    """
    contracted_levels: list[DataFrame] = []
    while True:
        node_rank, neighbour_rank = (
            f"struct(xxhash64({len(contracted_levels)}, {endpoint}), {endpoint} AS id)"
            for endpoint in ("node", "neighbour")
        )
        # Adjacent nodes cannot both be local hash minima, so the contracted nodes form an independent set.
        is_contractible = f"count(neighbour) <= {_MAX_BYPASSED_DEGREE} AND every(neighbour IS NULL OR {node_rank} < {neighbour_rank})"
        has_improved = "min(nearest) IS DISTINCT FROM min(nearest) FILTER (WHERE neighbour IS NULL)"
        candidates = union_by_name(nodes, _propagate_sources(links, nodes)).groupBy(
            "node"
        )
        relaxed = materialize_to_scratch(
            candidates.agg(
                *aliased_columns(
                    nearest="min(nearest)",
                    improved=has_improved,
                    is_free=is_contractible,
                )
            )
        )
        if relaxed.filter("improved").isEmpty():
            break
        contractible_nodes, nodes = (
            relaxed.filter(condition).select("node", "nearest")
            for condition in ("is_free", "NOT is_free")
        )
        incident_edges = links.join(contractible_nodes, "node", "left_semi")
        contracted_levels.append(union_by_name(contractible_nodes, incident_edges))
        links = materialize_to_scratch(
            _bypassing(links, incident_edges, contractible_nodes)
        )

    resolved = relaxed.select("node", "nearest")
    for level in reversed(contracted_levels):
        candidates = union_by_name(
            level, _propagate_sources(level.filter("neighbour IS NOT NULL"), resolved)
        )
        resolved = materialize_to_scratch(
            resolved.union(
                candidates.groupBy("node").agg(*aliased_columns(nearest="min(nearest)"))
            )
        )
    return resolved


def _propagate_sources(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return, for each edge, the `nearest` source reachable through the neighbour, or null if there is none."""
    neighbour_sources = nodes.selectExpr("node AS neighbour", "nearest AS theirs")
    candidate_expr = "IF(theirs IS NULL, NULL, struct(theirs.hops + hops AS hops, theirs.source AS source))"
    return links.join(neighbour_sources, "neighbour").selectExpr(
        "node", "neighbour", f"{candidate_expr} AS nearest"
    )


def _bypassing(links: DataFrame, spokes: DataFrame, free: DataFrame) -> DataFrame:
    """Contract the `free` nodes, replacing their incident edges (`spokes`) with shortcuts between their neighbours."""
    incoming_edges = spokes.selectExpr(
        "node AS hub", "neighbour AS node", "hops AS hops_in"
    )
    outgoing_edges = spokes.withColumnRenamed("node", "hub")
    shortcuts = incoming_edges.join(outgoing_edges, "hub").selectExpr(
        "node", "neighbour", "hops_in + hops AS hops"
    )
    remaining_edges = links.join(free, "node", "left_anti").join(
        free.selectExpr("node AS neighbour"), "neighbour", "left_anti"
    )
    return (
        union_by_name(remaining_edges, shortcuts)
        .filter("node <> neighbour")
        .groupBy("node", "neighbour")
        .agg(*aliased_columns(hops="min(hops)"))
    )
