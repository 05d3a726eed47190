"""Low, Mid and High price tiers, based on price percentiles across all lots."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, when

from bidtrail.functions.expressions import aliased_columns
from bidtrail.operators.columns import LOT_KEY
from bidtrail.operators.quantiles import compute_exact_quantiles
from bidtrail.operators.relational import lookup
from bidtrail.settings import PriceTiers

TIER_LABELS = ["price_tier", "tier_order", "tier_range"]
TIER_BOUNDS = ["max_bid_price", "p50_threshold", "p80_threshold"]

_DASHBOARD_COLUMNS = [
    "user_id",
    "bidder_source",
    "hammer_price",
    "hammer_price_eur",
    "end_ts",
    "sale_month",
    "category_name",
    "session_id",
    "traffic_source",
]
# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


class Thresholds(NamedTuple):
    """Price boundaries of the three tiers; all None if no lot has a price."""

    least: Decimal | None
    mid_from: Decimal | None
    high_from: Decimal | None
    greatest: Decimal | None


def compute_lot_prices(bids: DataFrame) -> DataFrame:
    """Compute each lot's `max_bid_price`: its euro hammer price, falling back to its top bid in local currency."""
    price = "CAST(coalesce(max(hammer_price_eur), max(amount)) AS DECIMAL(24, 4))"
    return bids.groupBy("house_id", "lot_id", "house_name").agg(
        *aliased_columns(max_bid_price=price)
    )


def compute_exact_thresholds(prices: DataFrame, tiers: PriceTiers) -> Thresholds:
    percentiles = {
        "least": 0,
        "mid_from": tiers.mid_from,
        "high_from": tiers.high_from,
        "greatest": 100,
    }
    return Thresholds(
        *compute_exact_quantiles(prices, [], "max_bid_price", **percentiles).first()
    )


def compute_approx_thresholds(prices: DataFrame, tiers: PriceTiers) -> Thresholds:
    """Estimate the thresholds in a single pass, each with a rank error of at most 0.1% of the lots."""
    fractions = [tiers.mid_from / 100, tiers.high_from / 100]
    cutoffs = percentile_approx("max_bid_price", fractions, _SKETCH_ACCURACY)
    return Thresholds(
        *prices.agg(
            F.min("max_bid_price"), cutoffs[0], cutoffs[1], F.max("max_bid_price")
        ).first()
    )


def assign_tiers(
    prices: DataFrame, thresholds: Thresholds, tiers: PriceTiers
) -> DataFrame:
    """Label each lot with its tier. Null prices fail both threshold comparisons and fall through to High."""
    mid_from, high_from = (
        lit(bound).cast("decimal(24, 4)") for bound in thresholds[1:3]
    )
    price = col("max_bid_price")
    is_low = price < mid_from
    is_mid = price < high_from

    def choose_by_tier(low, mid, high) -> Column:
        return when(is_low, low).when(is_mid, mid).otherwise(high)

    return prices.select(
        "house_id",
        "lot_id",
        "house_name",
        *aliased_columns(
            price_tier=choose_by_tier("Low", "Mid", "High"),
            tier_order=choose_by_tier(1, 2, 3),
            tier_range=choose_by_tier(*_format_price_ranges(thresholds)).cast("string"),
            max_bid_price=price,
            p50_threshold=mid_from,
            p80_threshold=high_from,
            percentile_range=choose_by_tier(
                f"Bottom {tiers.mid_from}%",
                f"{tiers.mid_from}% – {tiers.high_from}%",
                f"Top {100 - tiers.high_from}%",
            ),
        ),
    )


def _format_price_ranges(thresholds: Thresholds) -> list[str | None]:
    if thresholds.least is None:
        return [None, None, None]
    edges = [*map(math.floor, thresholds[:3]), math.ceil(thresholds.greatest)]
    return [f"{lower} - {upper}" for lower, upper in zip(edges, edges[1:])]


def with_tier(
    df: DataFrame, lot_tiers: DataFrame, columns: Sequence[str] = TIER_LABELS
) -> DataFrame:
    """Join the given columns of the tier table to `df` on the lot key."""
    return lookup(df, lot_tiers.select(*LOT_KEY, *columns), LOT_KEY)


def build_tiered_bids(bids: DataFrame, lot_tiers: DataFrame) -> DataFrame:
    """Select the dashboard columns of every attributed bid and add its lot's tier."""
    dashboard_df = bids.selectExpr(
        "house_id", "lot_id", "house_name", *_DASHBOARD_COLUMNS, "currency"
    )
    return with_tier(dashboard_df, lot_tiers, TIER_LABELS + TIER_BOUNDS)


def build_tiered_winning_bids(wins: DataFrame, lot_tiers: DataFrame) -> DataFrame:
    """Select the dashboard columns of every bid on a sold lot and add its lot's tier."""
    outcome_columns = ["winning_sign", "amount", "initial_price", "initial_price_eur"]
    dashboard_df = wins.selectExpr(
        "house_id", "lot_id", *_DASHBOARD_COLUMNS, *outcome_columns
    )
    return with_tier(dashboard_df, lot_tiers, TIER_LABELS + TIER_BOUNDS)
