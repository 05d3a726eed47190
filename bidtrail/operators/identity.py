"""Identity resolution: link user accounts that share browser sessions, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bidtrail.functions.expressions import aliased_columns
from bidtrail.operators.graphs import connected_components, find_nearest_sources
from bidtrail.operators.relational import lookup, union_by_name
from bidtrail.session import materialize_to_scratch


def get_browser_visits(matches: DataFrame) -> DataFrame:
    """Return distinct (user, session) pairs. Only strict matches are reliable enough to link accounts."""
    strict_matches = matches.filter("match_type = 'strict' AND user_id IS NOT NULL")
    return strict_matches.select("user_id", "session_id").distinct()


def filter_visits_by_user_count(
    visits: DataFrame, max_users: int, min_users: int = 1
) -> DataFrame:
    """Keep visits to sessions with `min_users` to `max_users` users, adding the smallest user id as `first_user`."""
    sessions = (
        visits.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(*aliased_columns(users="count(*)", first_user="min(user_id)"))
        .filter(col("users").between(min_users, max_users))
    )
    return lookup(visits, sessions.drop("users"), ["session_id"], "inner")


def cluster_linked_users(visits: DataFrame, max_users: int) -> DataFrame:
    """Cluster linked accounts and return each user's `cluster_id` (the smallest user id) and `cluster_size`."""
    # Linking each user to the session's first user yields the same components as linking all pairs.
    edges = filter_visits_by_user_count(visits, max_users, min_users=2).selectExpr(
        "user_id AS node", "first_user AS neighbour"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    cluster_stats = components.groupBy("component").agg(
        *aliased_columns(cluster_id="min(user_id)", cluster_size="count(*)")
    )
    linked_users = lookup(components, cluster_stats, ["component"])
    return (
        visits.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .select(
            "user_id",
            *aliased_columns(
                cluster_id="nvl(cluster_id, user_id)",
                cluster_size="nvl(cluster_size, 1)",
            ),
        )
    )


def infer_sources_from_linked_users(
    visits: DataFrame, user_sources: DataFrame, max_users: int
) -> DataFrame:
    """Infer each user's source from the nearest linked user with a known source, breaking ties by smallest id.

    A user with a known source is their own `donor_user_id`, at 0 hops.
    """
    known_users = user_sources.selectExpr("user_id", "user_id AS source")
    session_users = materialize_to_scratch(
        lookup(
            filter_visits_by_user_count(visits, max_users, min_users=2),
            known_users,
            ["user_id"],
        )
    )
    # No shortest path passes through a known user, so the graph needs only unknown users and their known neighbours.
    unknown_users = session_users.filter("source IS NULL").selectExpr(
        "user_id AS node", "session_id"
    )
    known_neighbours = session_users.filter("source IS NOT NULL").selectExpr(
        "session_id", "struct(1 AS hops, source) AS nearest"
    )
    nodes = (
        unknown_users.join(known_neighbours, "session_id", "left")
        .groupBy("node")
        .agg(*aliased_columns(nearest="min(nearest)"))
    )
    # The self-join is bounded because each remaining session has at most `max_users` users.
    user_pairs = unknown_users.join(
        unknown_users.withColumnRenamed("node", "neighbour"), "session_id"
    ).filter("node <> neighbour")
    nearest_sources = find_nearest_sources(
        nodes,
        materialize_to_scratch(
            user_pairs.selectExpr("node", "neighbour", "1 AS hops").distinct()
        ),
    )

    donors = union_by_name(
        known_users.selectExpr("user_id", "source AS donor_user_id", "0 AS hops"),
        nearest_sources.selectExpr(
            "node AS user_id", "nearest.source AS donor_user_id", "nearest.hops"
        ),
    )
    donor_sources = user_sources.selectExpr(
        "user_id AS donor_user_id", "inferred_source AS linked_source"
    )
    linked_sources = lookup(
        donors.filter("donor_user_id IS NOT NULL"), donor_sources, ["donor_user_id"]
    )
    return visits.select("user_id").distinct().join(linked_sources, "user_id", "left")
