"""Classify sessions as focus-source or other traffic based on their events and URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from bidtrail.functions.expressions import aliased_columns
from bidtrail.functions.traffic import majority_source, source_votes
from bidtrail.models.linear import HashedLogit
from bidtrail.models.splits import IS_TRAINING, data_split
from bidtrail.operators.tracking import IS_BID
from bidtrail.settings import DEFAULTS, TrafficSources

_FEATURES_EXPR = """array_append(
    IF(contains(url, '?'), split(substring(url, instr(url, '?') + 1), '&'), array()),
    concat_ws('/', event_category, event_action)
)"""
# Sublinear term frequency: a term is repeated once more each time its count in the session doubles.
_TERMS_EXPR = (
    "sort_array(flatten(collect_list(array_repeat(term, int(round(log2(1 + times)))))))"
)


def score_sessions(
    events: DataFrame,
    traffic: TrafficSources,
    n_features: int = DEFAULTS.session_features,
) -> DataFrame:
    """Predict each bidding session's probability of coming from the focus source, using logistic regression.

    The label is the majority source of the session's events. The features are event counts by type and by URL
    parameter, since portal links tend to carry their own tracking tag. Features are hashed into `n_features`
    buckets, which also bounds the row size for sessions with very many events.
    """
    events = events.filter("session_id IS NOT NULL")
    session_terms = (
        events.selectExpr(
            "session_id",
            f"explode(transform({_FEATURES_EXPR}, signal -> xxhash64(signal))) AS term",
        )
        .groupBy("session_id", pmod(F.hash("term"), n_features))
        .agg(*aliased_columns(term="min(term)", times="count(*)"))
        .groupBy("session_id")
        .agg(*aliased_columns(terms=_TERMS_EXPR))
    )
    sessions = (
        events.groupBy("session_id")
        .agg(*source_votes(traffic), *aliased_columns(has_bid=f"any({IS_BID})"))
        .filter("has_bid")
        .select("session_id", majority_source(traffic).alias("known_source"))
        .withColumn("data_split", data_split("session_id", "known_source"))
        .withColumn("label", (col("known_source") == traffic.focus).cast("double"))
        .join(session_terms, "session_id")
        .checkpoint()
    )
    probability = HashedLogit.fit(
        sessions.filter(IS_TRAINING), n_features, 0.003
    ).probability(col("terms"))
    return sessions.select(
        "session_id",
        "known_source",
        "data_split",
        probability.alias("focus_probability"),
    )
