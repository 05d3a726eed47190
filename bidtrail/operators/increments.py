"""Price increments attributable to focus-source bidders, per sold lot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidtrail.functions.expressions import column_map, aliased_columns
from bidtrail.functions.numbers import to_euros
from bidtrail.functions.traffic import is_focus
from bidtrail.operators.columns import LOT_KEY
from bidtrail.operators.lists import with_euro_rate
from bidtrail.operators.ranges import LotRanges
from bidtrail.operators.relational import lookup
from bidtrail.operators.tiers import TIER_LABELS
from bidtrail.settings import TrafficSources

_MEASURE_COLUMNS = [
    "house_id",
    "lot_id",
    "sale_month",
    "hammer_price",
    "hammer_price_eur",
    "initial_price",
    "has_focus",
    "start_price",
    "final_focus_bid",
    "price_increment",
    "price_increment_eur",
    "is_focus_win",
    "winner_source",
]
_EXPLANATION_COLUMNS = ["first_bid_source", "calculation_method"]
_ATTRIBUTION_COLUMNS = [
    "has_focus",
    "winner_source",
    "price_increment",
    "price_increment_eur",
]
PUBLISHED_COLUMNS = ["house_id", "lot_id", "sale_month", *_ATTRIBUTION_COLUMNS]


def compute_increments(
    wins: DataFrame, rates: DataFrame, traffic: TrafficSources
) -> DataFrame:
    """Compute each lot's price increment: the highest valid focus bid minus the price before the first focus bid.

    The start price is the highest bid that is both earlier and lower than the first focus bid, falling back to the
    opening price. `calculation_method` records which one was used, or why there is no increment.
    """
    bids = wins.withColumn("from_focus", is_focus("bidder_source", traffic))
    first_bid_expr = "min(struct(event_ts, amount, bidder_source, from_focus))"
    first_focus_bids = (
        bids.filter("from_focus")
        .groupBy(*LOT_KEY)
        .agg(*aliased_columns(entry="min(struct(event_ts, amount))"))
    )
    is_prior_bid = (
        "NOT from_focus AND event_ts < entry.event_ts AND amount < entry.amount"
    )
    lots = (
        lookup(bids, first_focus_bids, LOT_KEY)
        .groupBy(*LOT_KEY)
        .agg(
            *aliased_columns(
                prior_bid=f"max(amount) FILTER (WHERE {is_prior_bid})",
                sale_month="max(sale_month)",
                hammer_price="max(hammer_price)",
                initial_price="max(initial_price)",
                currency="max(currency)",
                has_focus="any(from_focus)",
                first_bid_source=f"{first_bid_expr}.bidder_source",
                focus_came_first=f"{first_bid_expr}.from_focus",
                final_focus_bid="max(amount) FILTER (WHERE from_focus AND amount <= hammer_price)",
                winner_source="max(bidder_source) FILTER (WHERE winning_sign = 'win')",
                is_focus_win="any(from_focus AND winning_sign = 'win')",
            )
        )
    )
    start_price = "coalesce(prior_bid, initial_price)"
    derived_columns = column_map(
        start_price=start_price,
        price_increment=f"final_focus_bid - {start_price}",
        price_increment_eur=to_euros(f"final_focus_bid - {start_price}"),
        hammer_price_eur=to_euros("hammer_price"),
        calculation_method="""CASE WHEN NOT has_focus THEN 'no_focus'
                                   WHEN final_focus_bid IS NULL THEN 'none_valid'
                                   WHEN focus_came_first THEN 'focus_first'
                                   WHEN prior_bid IS NOT NULL THEN 'prior_bid'
                                   ELSE 'initial_price' END""",
    )
    return (
        with_euro_rate(lots, rates)
        .withColumns(derived_columns)
        .selectExpr(*_MEASURE_COLUMNS, *_EXPLANATION_COLUMNS)
    )


def join_price_tiers(increments: DataFrame, lot_tiers: DataFrame) -> DataFrame:
    """Join each lot's price tier to the increments, partitioned by lot range."""
    tier_labels = lot_tiers.select(*LOT_KEY, *TIER_LABELS).dropna(subset=LOT_KEY)
    joined = LotRanges(increments, tier_labels).lookup(increments, tier_labels, LOT_KEY)
    return joined.selectExpr(*_MEASURE_COLUMNS, *TIER_LABELS, *_EXPLANATION_COLUMNS)


def diff_increments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the lots 'added', 'removed' or 'changed' between two increment tables, with old and new values."""
    values_struct = f"struct({', '.join(_ATTRIBUTION_COLUMNS)})"
    old = before.selectExpr(
        *LOT_KEY, "sale_month AS old_month", f"{values_struct} AS old"
    )
    new = after.selectExpr(
        *LOT_KEY, "sale_month AS new_month", f"{values_struct} AS new"
    )
    return (
        old.join(new, LOT_KEY, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "house_id",
            "lot_id",
            "coalesce(new_month, old_month) AS sale_month",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in _ATTRIBUTION_COLUMNS
                for side in ("old", "new")
            ),
        )
    )
