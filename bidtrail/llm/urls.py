"""URL filtering: apply allowlist and blocklist rules, then fall back to a classifier for unmatched URLs.

Parsing, rule matching, feature extraction and scoring use built-in Spark functions. Spark ML fits the classifier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from bidtrail.llm.frames import (
    MAX_BROADCAST_BYTES,
    skew_safe_left_join,
    pack_row,
    let,
    string_or_empty,
    unpack_row,
)
from bidtrail.models.linear import HashedLogit
from bidtrail.session import configure_session

ALLOW, BLOCK = "allow", "block"
_GRAM_LENGTHS = (3, 4, 5)
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (`verdict`, `host`, `path`) rules. Read long lists from a file instead."""
    rules_array = array(*(struct(*(lit(value) for value in rule)) for rule in rules))
    return spark.range(1).select(
        inline(
            rules_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def apply_rules(
    pages: DataFrame, rules: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add the `host` and `path` of each `url`, plus the matching `rule` and its `verdict` (both null if unmatched).

    The host extends from the first "://" to a "/", "?", "#" or the end, with A-Z lowercased. The path extends from there
    to a "?", "#" or the end. Both are empty if the URL is null or lacks "://". A rule matches its host and all
    subdomains by path prefix. The longest rule takes precedence; ties prefer the longer host, then "block". Rules with
    a missing host or an unknown verdict are ignored, and a null rule path matches every path.
    """
    configure_session(pages.sparkSession)
    host, path = _parse_host_and_path()
    parsed = pages.select(pack_row(), host.alias("host"), path.alias("path"))
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        _ascii_lower(col("host")).alias("domain"),
        string_or_empty("path").alias("prefix"),
        "verdict",
    )

    # Look up rules once per distinct host, so each page only has to scan its host's rule list.
    max_depth = rules.select(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    hosts = parsed.select("host").distinct().withColumn("domain", explode(domains))
    rule_name = concat("domain", "prefix")
    rule_struct = struct(
        F.length(rule_name),
        F.length("domain"),
        "verdict",
        "prefix",
        rule_name.alias("name"),
    )
    rules_by_host = (
        hosts.join(rules, "domain")
        .groupBy("host")
        .agg(collect_set(rule_struct).alias("rules"))
    )

    best_rule = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["prefix"]))
    )
    matched = skew_safe_left_join(
        parsed, rules_by_host, "host", max_broadcast_bytes
    ).withColumn("best", best_rule)
    return unpack_row(
        matched, host="host", path="path", rule="best.name", verdict="best.verdict"
    )


def fit_classifier(
    labelled: DataFrame,
    max_examples: int = 20_000,
    n_features: int = 1 << 16,
    regularization: float = 0.001,
) -> HashedLogit:
    """Fit a logistic regression to (`url`, `verdict`) rows using hashed character n-grams of the host and path.

    Verdicts other than "allow" and "block" are ignored, and at most `max_examples` distinct rows are sampled by
    hash. With fewer than two classes, the model predicts the smoothed "block" rate for every URL.
    """
    configure_session(labelled.sparkSession)
    examples = (
        labelled.filter(col("verdict").isin(ALLOW, BLOCK))
        .select("url", (col("verdict") == BLOCK).cast("double").alias("label"))
        .distinct()
        .orderBy(xxhash64("url", "label"))
        .limit(max_examples)
        .select("label", _hash_ngrams(*_parse_host_and_path()).alias("terms"))
        .checkpoint()
    )
    return HashedLogit.fit(examples, n_features, regularization)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    classifier: HashedLogit,
    max_block_probability: float = 0.5,
) -> DataFrame:
    """Run `apply_rules` and add `block_probability`, which determines the `verdict` when no rule matches."""
    probability = classifier.probability(_hash_ngrams(col("host"), col("path")))
    scored = apply_rules(pages, rules).withColumn("block_probability", probability)
    predicted_verdict = when(
        col("block_probability") > max_block_probability, BLOCK
    ).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(string_or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Hash the distinct n-grams of the host and path in separate namespaces, after adding start and end markers."""

    def hash_ngrams_of_length(namespace: str, chars: Column, length: int) -> Column:
        starts = sequence(lit(1), greatest(size(chars) - length + 1, lit(1)))
        return transform(
            starts,
            lambda start: xxhash64(lit(namespace), F.slice(chars, start, length)),
        )

    def hash_component(namespace: str, text: Column) -> Column:
        padded = split(concat(lit("^"), text, lit("$")), "")
        return let(
            padded,
            lambda chars: concat(
                *(hash_ngrams_of_length(namespace, chars, n) for n in _GRAM_LENGTHS)
            ),
        )

    return array_distinct(
        concat(hash_component("host", host), hash_component("path", path))
    )
