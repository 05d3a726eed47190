from __future__ import annotations

import random
from collections import defaultdict

import pytest

from bidtrail.operators import graphs, identity
from tests.support import create_df, collect_sorted_rows

MAX_USERS = 5


def generate_visit_graph(seed: int) -> list[tuple]:
    """Generate random (user_id, session_id) pairs.

    Includes a session with more than MAX_USERS users (a public terminal), null sessions and a user with many sessions.
    """
    rng = random.Random(seed)
    visits = {(rng.randrange(-20, 400), rng.randrange(330)) for _ in range(560)}
    visits |= {(user, 7000) for user in range(6)} | {
        (user, None) for user in range(500, 505)
    }
    return list(visits | {(1, session) for session in range(25)})


def generate_visit_chain(length: int) -> list[tuple]:
    users = random.Random(0).sample(range(length), length)
    return [
        (user, index + offset) for index, user in enumerate(users) for offset in (0, 1)
    ]


def shortest_path_lengths(visits: list[tuple]) -> dict[int, dict[int, int]]:
    """Return the hop count between each pair of connected users, using breadth-first search."""
    users_by_session = defaultdict(set)
    adjacency = defaultdict(set)
    for user, session in visits:
        users_by_session[session].add(user)
    for user, session in visits:
        if session is not None and len(users_by_session[session]) <= MAX_USERS:
            adjacency[user] |= users_by_session[session]
    distances = {user: {user: 0} for user, _ in visits}
    for start, hops in distances.items():
        queue = [start]
        for user in queue:
            for neighbour in adjacency[user] - hops.keys():
                hops[neighbour] = hops[user] + 1
                queue.append(neighbour)
    return distances


@pytest.mark.parametrize(
    "visits",
    [generate_visit_graph(1), generate_visit_chain(300)],
    ids=["tangle", "chain"],
)
def test_clusters_match_connected_components(spark, visits):
    result_df = identity.cluster_linked_users(
        create_df(spark, "user_id BIGINT, session_id BIGINT", visits), MAX_USERS
    )
    assert collect_sorted_rows(result_df) == sorted(
        (user, min(hops), len(hops))
        for user, hops in shortest_path_lengths(visits).items()
    )


@pytest.mark.parametrize(
    ("visits", "known"),
    [
        (generate_visit_graph(2), range(0, 600, 9)),
        (generate_visit_graph(4), [7, 200]),
        (generate_visit_chain(30), [3, 4]),
        (generate_visit_graph(3), []),
    ],
    ids=["tangle", "few known", "chain", "none"],
)
def test_infers_source_from_nearest_labelled_user(spark, visits, known):
    sources_df = create_df(
        spark,
        "user_id BIGINT, inferred_source STRING",
        [(user, f"source {user}") for user in known],
    )
    expected = []
    for user, hops in sorted(shortest_path_lengths(visits).items()):
        distance, nearest_user = min(
            ((hops[candidate], candidate) for candidate in known if candidate in hops),
            default=(None, None),
        )
        expected.append(
            (
                user,
                nearest_user,
                distance,
                None if nearest_user is None else f"source {nearest_user}",
            )
        )
    result_df = identity.infer_sources_from_linked_users(
        create_df(spark, "user_id BIGINT, session_id BIGINT", visits),
        sources_df,
        MAX_USERS,
    )
    assert collect_sorted_rows(result_df) == expected


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    original_bypassing, calls = graphs._bypassing, []
    monkeypatch.setattr(
        graphs, "_bypassing", lambda *args: calls.append(1) or original_bypassing(*args)
    )
    visits = generate_visit_chain(1001)
    users = [user for user, _ in visits[::2]]
    sources_df = create_df(
        spark, "user_id BIGINT, inferred_source STRING", [(users[0], "focus")]
    )
    result_df = identity.infer_sources_from_linked_users(
        create_df(spark, "user_id BIGINT, session_id BIGINT", visits),
        sources_df,
        MAX_USERS,
    )
    assert collect_sorted_rows(result_df, "hops", "user_id") == list(enumerate(users))
    assert len(calls) <= 20
