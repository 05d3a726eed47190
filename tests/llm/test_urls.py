"""Tests for URL filtering. All URLs and labels are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from bidtrail.llm import jobs, urls
from tests.llm.corpus import generate_text, table
from tests.support import collect_sorted_rows

LABELLED_URLS_SCHEMA = "url string, verdict string"
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/en/",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/12#top",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org?next=http://a.com/de/", "example.org", "", None, None),
    ("ftp://com/de/x\ny", "com", "/de/x\ny", "com/de/", "block"),
    ("http://É.sitcom/fr/", "É.sitcom", "/fr/", None, None),
    ("http://a.com:80/fr/", "a.com:80", "/fr/", None, None),
    (
        "x://" + "a." * 20_000 + "com/fr/",
        "a." * 20_000 + "com",
        "/fr/",
        "com/fr/",
        "allow",
    ),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_longest_matching_rule_takes_precedence(spark, max_broadcast_bytes):
    pages_df = table(
        spark,
        "page_id long, url string",
        [(n, case[0]) for n, case in enumerate(CASES)],
    )
    conflicting_df = pages_df.withColumns(
        {"host": lit(1), "Verdict": lit(1), "rules": lit(1)}
    )
    result_df = urls.apply_rules(
        conflicting_df, urls.create_rules_df(spark, jobs.URL_RULES), max_broadcast_bytes
    )
    assert collect_sorted_rows(result_df) == [
        (n, url, 1, *expected) for n, (url, *expected) in enumerate(CASES)
    ]


def test_conflicting_rules_block_and_invalid_rules_are_ignored(spark):
    rules = [
        ("allow", "A.net", None),
        ("block", "a.net", ""),
        ("maybe", "a.net", "/x"),
        ("allow", None, "/x"),
    ]
    result_df = urls.apply_rules(
        table(spark, "url string", [("http://a.net/x",)]),
        urls.create_rules_df(spark, rules),
    )
    assert collect_sorted_rows(result_df, "rule", "verdict") == [("a.net", "block")]


def test_classifier_generalizes_to_unseen_hosts_and_rules_take_precedence(spark):
    rng = random.Random(0)
    words = iter(generate_text(0, 4000).split())

    def generate_example() -> tuple[str, str]:
        verdict = rng.choice(["allow", "block"])
        topic = rng.choice(
            {
                "allow": ["library", "docs", "news"],
                "block": ["casino", "pills", "warez"],
            }[verdict]
        )
        host_topic, path_topic = rng.sample([topic, ""], 2)
        return (
            f"https://{next(words)}{host_topic}.example/{path_topic}{next(words)}",
            verdict,
        )

    examples = [generate_example() for _ in range(1000)]
    classifier = urls.fit_classifier(
        table(
            spark, LABELLED_URLS_SCHEMA, [*examples[:700], (None, "allow"), ("x", None)]
        ),
        500,
    )
    holdout_df = table(
        spark,
        "url string, truth string",
        [*examples[700:], ("https://casino.museum/pills", "allow")],
    )
    predictions = urls.classify_urls(
        holdout_df, urls.create_rules_df(spark, [("allow", "museum", "/")]), classifier
    ).collect()
    assert sum(row.verdict == row.truth for row in predictions) >= 0.97 * len(
        predictions
    )
    assert [
        (row.verdict, row.block_probability > 0.9) for row in predictions if row.rule
    ] == [("allow", True)]


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), (["allow"], "allow"), (["block"], "block")]
)
def test_classifier_predicts_constant_verdict_with_fewer_than_two_classes(
    spark, labels, verdict
):
    classifier = urls.fit_classifier(
        table(
            spark, LABELLED_URLS_SCHEMA, [("http://a.net/", label) for label in labels]
        )
    )
    pages_df = table(spark, "url string", [case[:1] for case in CASES])
    predictions_df = urls.classify_urls(
        pages_df, urls.create_rules_df(spark, []), classifier
    )
    assert collect_sorted_rows(predictions_df, "verdict") == [(verdict,)] * len(CASES)


def test_url_job_assigns_verdict_to_every_page(spark, small_dir, tmp_path):
    pages_df = jobs.read_table(spark, small_dir, "pages")
    result_rows = jobs.url_verdicts(spark, small_dir).collect()
    assert len(result_rows) == pages_df.count()
    assert {row.verdict for row in result_rows} == {"allow", "block"}
    pages_df.limit(0).write.parquet(str(tmp_path / "pages.parquet"))
    assert jobs.url_verdicts(spark, str(tmp_path)).collect() == []
