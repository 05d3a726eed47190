"""Single-pass approximate aggregations that use a fixed amount of memory per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bidtrail.functions.expressions import aliased_columns
from bidtrail.functions.times import month_of, month_start
from bidtrail.functions.urls import strip_query_string
from bidtrail.operators.columns import LOT_KEY
from bidtrail.operators.relational import label_total_rows

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Page sketches are first merged in this many groups, so no single task receives the sketches of all input files.
_MERGE_GROUPS = 256


def estimate_distinct_bidders(entered_bids: DataFrame) -> DataFrame:
    """Count bids and estimate distinct bidders per house and month. Totals merge sketches to count each user once."""
    monthly_sketches = (
        entered_bids.dropna(subset=["user_id", "bid_ts"])
        .groupBy("house_id", month_start("bid_ts").alias("month"))
        .agg(
            *aliased_columns(
                bids="count(*)", users=f"hll_sketch_agg(user_id, {_REGISTER_BITS})"
            )
        )
        .withColumn("month", month_of("month"))
    )
    return (
        monthly_sketches.cube("house_id", "month")
        .agg(
            *aliased_columns(
                bids="sum(bids)", bidders="hll_sketch_estimate(hll_union_agg(users))"
            )
        )
        .select(
            *aliased_columns(
                house_key=label_total_rows("house_id"),
                bid_month=label_total_rows("month"),
            ),
            "bids",
            "bidders",
        )
    )


def estimate_hammer_quantiles(inventory: DataFrame, lot_wins: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate p50 and p80 of hammer prices per house and category."""
    quantiles = f"percentile_approx(amount, array(0.5, 0.8), {_QUANTILE_ACCURACY})"
    return (
        lot_wins.filter("amount IS NOT NULL")
        .join(inventory, LOT_KEY)
        .groupBy("house_id", "category_id")
        .agg(
            *aliased_columns(
                sold_lots="count(*)",
                min_price="min(amount)",
                p50_price=f"{quantiles}[0]",
                p80_price=f"{quantiles}[1]",
                max_price="max(amount)",
            )
        )
    )


def find_frequent_pages(clicks: DataFrame, min_share: float) -> DataFrame:
    """Return every page with at least `min_share` of all clicks. Any false positives have at least half that share.

    A frequent-items sketch that tracks m pages never undercounts, and overcounts by at most 3.5 / m of all
    clicks.
    """
    max_items_tracked = math.ceil(10 / min_share)
    partial_sketches = (
        clicks.filter("url IS NOT NULL")
        .select(
            *aliased_columns(
                page=strip_query_string("url"),
                merge_group=f"spark_partition_id() % {_MERGE_GROUPS}",
            )
        )
        .groupBy("merge_group")
        .agg(
            *aliased_columns(
                clicks="count(*)",
                sketch=f"approx_top_k_accumulate(page, {max_items_tracked})",
            )
        )
    )
    top_pages = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(2 / min_share)})"
    # Group by a constant so that an empty log yields no rows; a global aggregate over zero sketches would fail.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(*aliased_columns(total_clicks="sum(clicks)", pages=top_pages))
        .selectExpr("inline(pages) AS (page, clicks)", "total_clicks")
        .filter(col("clicks") >= col("total_clicks") * (0.9 * min_share))
    )
