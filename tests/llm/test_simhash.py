from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from bidtrail.llm import jobs
from bidtrail.llm.components import with_component_leaders
from bidtrail.llm.simhash import find_hamming_pairs, group_near_duplicates
from tests.llm.corpus import label_connected_components, table, words_of
from tests.support import collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in words_of(text)
    ]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def generate_nearby_fingerprints(seed: int, n_fingerprints: int) -> list[int]:
    """Generate fingerprints by repeatedly flipping up to four bits of a randomly chosen earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < n_fingerprints:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    return fingerprints


def test_fingerprints_and_components_match_brute_force(spark, corpus_dir, texts):
    fingerprints = [reference_simhash(text) for text in texts]
    component_ids = label_connected_components(
        len(fingerprints), brute_force_close_pairs(fingerprints, 2)
    )
    expected = [
        (n, f"{fingerprint:016x}", component_ids[n], component_ids[n] == n)
        for n, fingerprint in enumerate(fingerprints)
    ]
    assert len(set(component_ids)) < len(component_ids)
    assert (
        collect_sorted_rows(jobs.simhash_near_duplicates(spark, corpus_dir)) == expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_search_matches_brute_force_within_each_bucket(radius):
    fingerprints = generate_nearby_fingerprints(radius, 400)
    offsets = np.array([0, 1, 3, 64, 65, 270, 400])
    bucket_ids = np.searchsorted(offsets, range(400), "right")
    actual_pairs = [
        pair
        for batch in find_hamming_pairs(
            np.array(fingerprints, np.uint64), offsets, radius
        )
        for pair in zip(*batch)
    ]
    assert sorted(actual_pairs) == [
        (i, j)
        for i, j in brute_force_close_pairs(fingerprints, radius)
        if bucket_ids[i] == bucket_ids[j]
    ]


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = generate_nearby_fingerprints(9, 900)
    fingerprints_df = table(
        spark,
        "doc_id long, fingerprint long",
        enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
    )
    expected = label_connected_components(900, brute_force_close_pairs(fingerprints, 2))
    assert collect_sorted_rows(
        group_near_duplicates(fingerprints_df, max_bucket=12), "doc_id", "component_id"
    ) == list(enumerate(expected))


def test_graph_exceeding_task_edge_limit_is_contracted(spark):
    edges = [(n, n + 1) for n in range(299) if n % 100 != 99]
    nodes_df = table(spark, "node long, first long", [(n, n) for n in range(301)])
    components_df = with_component_leaders(
        nodes_df,
        table(spark, "node long, neighbour long", edges),
        max_links_in_a_task=150,
    )
    assert collect_sorted_rows(components_df, "node", "leader") == [
        (n, n // 100 * 100) for n in range(301)
    ]
