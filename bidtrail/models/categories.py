"""Predict a listing's portal category from its title."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
)

from bidtrail.functions.expressions import aliased_columns
from bidtrail.models.splits import IS_TRAINING, data_split
from bidtrail.operators.relational import lookup

# Smoothing prior for a word's gain, and the weight of that prior as a pseudo-count of title pairs.
_PRIOR_GAIN, _PRIOR_PAIRS = 0.1, 4
# Scale votes to integers so that their sum does not depend on the summation order.
_VOTE_SCALE = 10**9
# Limits task memory: a task holds one score for each (listing, category) pair in its votes.
VOTES_PER_TASK = 1_000_000
# Given title counts per category, count all ordered title pairs and the pairs that share a category.
_PAIR_COUNT_EXPRS = {
    "pairs": "pow(sum(count), 2) - sum(count)",
    "agreeing": "sum(pow(count, 2) - count)",
}


def predict_categories(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Predict the category of each listing that has a title, by a weighted vote of its lowercased words.

    Titles with only out-of-vocabulary words fall back to the most frequent category.
    """
    known_categories = categories.selectExpr(
        "category_id", "category_id AS known_category_id"
    )
    words = array_distinct(regexp_extract_all(lower("title"), lit(r"[\p{L}\p{N}]+"), 0))
    tokenized = (
        listings.filter("title IS NOT NULL")
        .join(known_categories, "category_id", "left")
        .select("listing_id", "known_category_id", words.alias("words"))
        .withColumn("data_split", data_split("listing_id", "known_category_id"))
        .checkpoint()
    )
    train_df = tokenized.filter(IS_TRAINING).selectExpr(
        "known_category_id AS category", "words"
    )
    global_aggs = aliased_columns(
        **_PAIR_COUNT_EXPRS, commonest="max(struct(count, category)).category"
    )
    total_pairs, agreeing_pairs, default_category = (
        train_df.groupBy("category").count().agg(*global_aggs).first()
    )

    listing_words = tokenized.select("listing_id", explode("words").alias("word"))
    votes = _word_votes(
        train_df, agreeing_pairs / total_pairs if total_pairs else 0.0
    ).checkpoint()
    preds = (
        lookup(listing_words, votes, ["word"], "inner")
        .repartition(_estimate_vote_partitions(listing_words, votes), "listing_id")
        .select("listing_id", inline("votes"))
        .groupBy("listing_id", "category")
        .agg(*aliased_columns(score="sum(vote)"))
        .groupBy("listing_id")
        .agg(*aliased_columns(category="max(struct(score, category)).category"))
    )
    pred_col = coalesce("category", lit(default_category)).alias(
        "predicted_category_id"
    )
    return tokenized.join(preds, "listing_id", "left").select(
        "listing_id", "known_category_id", "data_split", pred_col
    )


def _estimate_vote_partitions(listing_words: DataFrame, votes: DataFrame) -> int:
    """Estimate the partition count from the number of votes. Spark would use their compressed size, a poor proxy."""
    word_counts = listing_words.groupBy("word").count().join(votes, "word")
    (total_votes,) = word_counts.selectExpr(
        "coalesce(sum(count * size(votes)), 0)"
    ).first()
    return max(
        math.ceil(total_votes / VOTES_PER_TASK),
        votes.sparkSession.sparkContext.defaultParallelism,
    )


def _word_votes(train_df: DataFrame, chance_agreement: float) -> DataFrame:
    """Compute each word's `votes`: the category distribution of its titles, weighted by how predictive the word is.

    Only some words in a title, such as the object type, indicate the category, and a rare maker's name would look
    like strong evidence. Each word is therefore weighted by how far the rate at which pairs of its titles share a
    category exceeds `chance_agreement`.
    """
    counts = (
        train_df.select("category", explode("words").alias("word"))
        .groupBy("word", "category")
        .count()
    )
    word_aggs = aliased_columns(
        **_PAIR_COUNT_EXPRS,
        titles="sum(count)",
        seen="collect_list(struct(category, count))",
    )
    word_stats = counts.groupBy("word").agg(*word_aggs)
    excess_agreement = greatest(
        col("agreeing") - chance_agreement * col("pairs"), lit(0)
    )
    gain = (excess_agreement + _PRIOR_GAIN * _PRIOR_PAIRS) / (
        col("pairs") + _PRIOR_PAIRS
    )
    vote_expr = f"bigint({_VOTE_SCALE} * gain * one.count / (titles + 1))"
    return word_stats.withColumn("gain", gain).selectExpr(
        "word",
        f"transform(seen, one -> struct(one.category AS category, {vote_expr} AS vote)) AS votes",
    )
