from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidtrail.llm import jobs, sorted_runs
from bidtrail.llm.anchors import find_anchors
from bidtrail.llm.substring_dedup import remove_repeated_passages
from bidtrail.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    generate_overlapping_texts,
    words_of,
)
from tests.support import collect_sorted_rows


def group_into_spans(removal_mask: list[bool]) -> list[dict]:
    groups = [
        list(group)
        for is_removed, group in groupby(
            range(len(removal_mask)), removal_mask.__getitem__
        )
        if is_removed
    ]
    return [{"start": group[0], "stop": group[-1] + 1} for group in groups]


def reference_byte_dedup(
    texts: list[str | None], window: int
) -> list[tuple[list[dict], bytes]]:
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = [True] * window
            seen.add(data[start : start + window])
        results.append(
            (
                group_into_spans(removal_mask),
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def reference_word_dedup(
    texts: list[str | None], window: int
) -> list[tuple[list[dict], list[str]]]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for text in texts for ngram in get_ngrams(words_of(text))
    )
    results = []
    for words in map(words_of, texts):
        removal_mask = [False] * len(words)
        for start, ngram in enumerate(get_ngrams(words)):
            if ngram_counts[ngram] > 1:
                removal_mask[start : start + window] = [True] * window
        results.append(
            (
                group_into_spans(removal_mask),
                [
                    word
                    for word, is_removed in zip(words, removal_mask)
                    if not is_removed
                ],
            )
        )
    return results


def round_trip_front_coding(strings: list[bytes], width: int):
    matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, width)
    matrix = matrix[sorted_runs.argsort_rows(matrix)]
    lcps = sorted_runs.compute_lcp_array(matrix)
    return sorted_runs.front_decode(
        sorted_runs.front_encode(matrix, lcps).tobytes(), lcps.tolist(), width
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5).map(bytes)
        ),
        max_size=9,
    )
)
def test_loser_tree_returns_sorted_strings_and_lcp_lengths(runs):
    merged = list(
        sorted_runs.merge_runs([round_trip_front_coding(run, 5) for run in runs])
    )
    sorted_strings = sorted(string for run in runs for string in run)
    assert [string for _, string, _ in merged] == sorted_strings
    assert [lcp for _, _, lcp in merged] == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert all(string in runs[run_index] for run_index, string, _ in merged)


def test_loser_tree_compares_shared_prefix_once_per_run(monkeypatch):
    original_compare = sorted_runs._compare_from
    start_offsets = []
    monkeypatch.setattr(
        sorted_runs,
        "_compare_from",
        lambda offset, *pair: start_offsets.append(offset)
        or original_compare(offset, *pair),
    )
    runs = [
        [b"p" * 50 + bytes([value, run]) for value in range(100)] for run in range(8)
    ]
    assert (
        len(
            list(
                sorted_runs.merge_runs(
                    [round_trip_front_coding(run, 52) for run in runs]
                )
            )
        )
        == 800
    )
    assert sum(offset < 50 for offset in start_offsets) == 7


def test_identical_windows_get_same_anchor_regardless_of_position():
    rng = np.random.default_rng(0)
    symbols = np.tile(rng.integers(0, 4, 1009, np.uint8), 100)
    keys, positions, first_windows, last_windows = find_anchors(symbols, 100)
    anchor_offsets = np.repeat(positions, last_windows - first_windows + 1) - np.arange(
        len(symbols) - 99
    )
    assert (
        (anchor_offsets[1009:] == anchor_offsets[:-1009]).all()
        and 0 <= anchor_offsets.min()
        and anchor_offsets.max() < 100
    )
    assert len(keys) < len(symbols) / 25


def test_byte_dedup_job_matches_brute_force(spark, corpus_dir, texts):
    byte_counts = [len((text or "").encode()) for text in texts]
    expected = [
        (
            n,
            byte_counts[n],
            byte_counts[n] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for n, (spans, kept_bytes) in enumerate(reference_byte_dedup(texts, 100))
    ]
    assert collect_sorted_rows(jobs.repeated_bytes(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    ("window", "max_anchor_count"), [(100, 50_000), (100, 4), (12, 60), (2, 10**6)]
)
def test_byte_dedup_of_overlapping_repeats_matches_brute_force_with_and_without_hot_anchors(
    spark, window, max_anchor_count
):
    texts = generate_overlapping_texts(window, ["a", "b", "\x00", "é"], 400)
    result_df = remove_repeated_bytes(
        create_documents_df(spark, texts),
        window,
        block_bytes=1500,
        max_anchor_count=max_anchor_count,
    )
    result_rows = result_df.orderBy("doc_id").toArrow().to_pylist()
    assert [
        (row["removed_spans"], row["kept_bytes"]) for row in result_rows
    ] == reference_byte_dedup(texts, window)


def test_passage_dedup_job_matches_brute_force(spark, corpus_dir, texts):
    word_counts = [len(words_of(text)) for text in texts]
    expected = [
        (
            n,
            word_counts[n],
            word_counts[n] - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for n, (_, kept_words) in enumerate(reference_word_dedup(texts, 35))
    ]
    assert collect_sorted_rows(jobs.repeated_passages(spark, corpus_dir)) == expected


@pytest.mark.parametrize("window", [35, 9, 1])
def test_passage_dedup_of_overlapping_repeats_matches_brute_force(spark, window):
    texts = generate_overlapping_texts(window, ["a ", "a\n", "b ", "B  ", "é\t"], 120)
    result = (
        remove_repeated_passages(
            create_documents_df(spark, texts), window, block_bytes=1500
        )
        .orderBy("doc_id")
        .toArrow()
    )
    actual = [
        (row["removed_spans"], words_of(row["text"])) for row in result.to_pylist()
    ]
    assert actual == reference_word_dedup(texts, window)


def test_removes_all_occurrences_of_passage_and_preserves_surrounding_whitespace(spark):
    passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    texts = [
        f" Title\n\n{passage}\nfooter\n",
        passage.replace(" ", "\n"),
        f"a {short_passage}",
        f"b {short_passage}",
    ]
    result_df = remove_repeated_passages(create_documents_df(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        enumerate([" Title\n\nfooter\n", "", *texts[2:]])
    )
