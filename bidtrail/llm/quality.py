"""Quality rules for documents, and verdicts on the hosts that they come from. Built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from bidtrail.llm.frames import (
    MAX_BROADCAST_BYTES,
    WHITE_SPACE,
    skew_safe_left_join,
    pack_row,
    let,
    string_or_empty,
    unpack_row,
)
from bidtrail.session import configure_session

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    # Base rules: a document that fails one is rejected, whatever its host.
    min_words: int = 50
    max_repeat_words_percent: int = 50
    # Weaker signs of junk, which only count against the host.
    max_symbols_percent: int = 10
    max_dup_lines_percent: int = 30
    # A host is rejected if more than this share of its documents is expected to fail a rule.
    max_host_failure_rate: float = 0.5
    # The prior weighs as much as this many documents, at least and at most.
    prior_strength_range: tuple[float, float] = (2.0, 1000.0)


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add counts over each whole `text`, all 0 for a null or blank one.

    `n_words` and `word_chars` count the runs between ASCII white space and their code points, `n_symbols` the
    characters typical of markup, `n_lines` the lines with a word and `n_dup_lines` those equal to an earlier one.
    `n_repeat_words` counts the words inside any three-word window that the text has twice or more.
    """
    text = string_or_empty("text")
    words = array_remove(split(text, f"{WHITE_SPACE}+"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def counts(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL)),
            size(lines) - size(array_distinct(lines)),
            when(size(words) > _REPEAT_WINDOW, _count_repeated_words(words)).otherwise(
                0
            ),
            size(lines),
        )
        return struct(
            *(value.cast("long").alias(name) for name, value in zip(SIGNALS, values))
        )

    signals = let(words, lambda words: let(lines, lambda lines: counts(words, lines)))
    # As the output of a generator, the counts are computed once however many later expressions use them.
    return unpack_row(
        docs.select(pack_row(), inline(array(signals))),
        **{name: name for name in SIGNALS},
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting a text's windows puts equal ones side by side, so that no shuffle is needed."""
    places = sequence(lit(0), size(words) - _REPEAT_WINDOW)

    def window(start: Column) -> Column:
        spelled = concat_ws(
            " ", *(words[start + step] for step in range(_REPEAT_WINDOW))
        )
        return struct(spelled.alias("words"), start.alias("start"))

    def words_covered(ordered: Column) -> Column:
        twins = F.filter(
            places, lambda at: ordered[at]["words"] == get(ordered, at + 1)["words"]
        )
        spans = transform(
            twins,
            lambda at: array(
                *(
                    ordered[at + twin]["start"] + i
                    for twin in (0, 1)
                    for i in range(_REPEAT_WINDOW)
                )
            ),
        )
        return size(array_distinct(flatten(spans)))

    return let(sort_array(transform(places, window)), words_covered)


def apply_quality_rules(
    measured: DataFrame,
    origin: str = "source",
    rules: QualityRules = QualityRules(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `base_failed`, `kept`, `host` and `host_failure_rate` to the rows of `with_signals`.

    `origin` holds a url, a domain or any other name of the source; the host is that in lower case, without scheme,
    port, path or a leading "www.". A document is kept if it passes the base rules and its host is not rejected.
    One with a null or empty origin has no host, and answers only for itself.
    """
    configure_session(measured.sparkSession)

    def exceeds(part: str, percent: int, whole: str) -> Column:
        return 100 * col(part) > percent * col(whole)

    too_short = col("n_words") < rules.min_words
    base_failed = too_short | exceeds(
        "n_repeat_words", rules.max_repeat_words_percent, "n_words"
    )
    failed = (
        base_failed
        | exceeds("n_symbols", rules.max_symbols_percent, "word_chars")
        | exceeds("n_dup_lines", rules.max_dup_lines_percent, "n_lines")
    )
    host = regexp_extract(
        lower(string_or_empty(origin)), r"^(?:[a-z0-9+.-]+://)?(?:www\.)?([^/?#:]*)", 1
    )
    docs = measured.select(
        pack_row(),
        nullif(host, lit("")).alias("host"),
        base_failed.alias("base_failed"),
        failed.alias("failed"),
    ).checkpoint()

    rates = host_failure_rates(docs, rules).select("host", "host_failure_rate")
    host_passed = coalesce(
        col("host_failure_rate") <= rules.max_host_failure_rate, lit(True)
    )
    return unpack_row(
        skew_safe_left_join(docs, rates, "host", max_broadcast_bytes),
        base_failed="base_failed",
        kept=~col("base_failed") & host_passed,
        host="host",
        host_failure_rate="host_failure_rate",
    )


def host_failure_rates(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per host of (`host`, `failed`) rows: `documents`, `failures` and the posterior mean `host_failure_rate`.

    The beta prior is fitted to all hosts, so a host with few documents stays near the corpus's rate while a large
    one is judged on its own record.
    """
    hosts = (
        docs.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("documents"), count_if("failed").alias("failures"))
        .checkpoint()
    )
    mean, strength = _fit_beta_prior(hosts, *rules.prior_strength_range)
    rate = (col("failures") + mean * strength) / (col("documents") + strength)
    return hosts.withColumn("host_failure_rate", rate)


def _fit_beta_prior(
    hosts: DataFrame, weakest: float, strongest: float
) -> tuple[float, float]:
    """The prior's mean and strength (alpha + beta), by the method of moments for unequal samples (Kleinman 1973)."""
    count, documents, failures, squared_sizes, squared_rates = hosts.selectExpr(
        "count(*)",
        "sum(documents)",
        "sum(failures)",
        # Decimal sums do not depend on the order in which tasks finish.
        "sum(CAST(documents AS DECIMAL(18, 0)) * documents)",
        "sum(CAST(failures / documents * failures AS DECIMAL(28, 10)))",
    ).first()
    mean = failures / documents if count else 0.0
    if count < 2 or documents == count or mean in (0, 1):
        return mean, strongest
    chi_square = (float(squared_rates) - failures * mean) / (mean * (1 - mean))
    correlation = (chi_square - (count - 1)) / (
        documents - float(squared_sizes) / documents - (count - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else strongest
    return mean, min(max(strength, weakest), strongest)
