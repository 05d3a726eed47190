from __future__ import annotations

import random
from collections import Counter

import pytest

from bidtrail.llm import jobs
from bidtrail.llm.quality import (
    host_failure_rates,
    apply_quality_rules,
    with_quality_signals,
)
from tests.llm.corpus import generate_text, table, words_of
from tests.support import collect_sorted_rows


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_quality_signals_match_reference(spark, corpus_dir, texts):
    result_df = jobs.host_quality_rules(spark, corpus_dir)
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    assert result_df.columns[:8] == columns
    assert collect_sorted_rows(result_df, *columns) == [
        (n, *reference_quality_metrics(text), not reference_quality_metrics(text)[-1])
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_drops_clean_documents_from_low_quality_hosts_unless_sample_is_small(
    spark, max_broadcast_bytes
):
    clean_text = generate_text(1, 60)
    counts_by_host = {f"site{n}.example": (40 - n % 5, n % 5) for n in range(30)}
    counts_by_host |= {
        "https://WWW.Spam.example:8080/a": (1, 30),
        "spam.example": (1, 30),
    }
    counts_by_host |= {"tiny.example": (1, 2), None: (1, 50)}
    rows = [
        (host, text)
        for host, (n_passed, n_failed) in counts_by_host.items()
        for text in [clean_text] * n_passed + ["short"] * n_failed
    ]
    signals_df = with_quality_signals(table(spark, "source string, text string", rows))
    result_rows = apply_quality_rules(
        signals_df, max_broadcast_bytes=max_broadcast_bytes
    ).collect()

    assert len(result_rows) == len(rows)
    assert not any(row.kept for row in result_rows if row.base_failed)
    assert [
        row.host for row in result_rows if not row.kept and not row.base_failed
    ] == ["spam.example"] * 2


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = random.Random(3)
    rates = [rng.betavariate(2, 8) for _ in range(600)]
    rows = [
        (f"h{n}", rng.random() < rate)
        for n, rate in enumerate(rates)
        for _ in range(rng.randint(5, 80))
    ]
    smoothed_rates_df = host_failure_rates(
        table(spark, "host string, failed boolean", [*rows, *[("new", True)] * 5])
    )
    assert smoothed_rates_df.filter(
        "host = 'new'"
    ).first().host_failure_rate == pytest.approx((5 + 2) / (5 + 10), abs=0.03)
