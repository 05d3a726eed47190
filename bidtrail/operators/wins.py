"""Determine the winning bid of each sold lot.

A bid is a win candidate if the house recorded it as the winning bid, or if it reaches the hammer price.
The second rule applies only to lots where no bid matches the first. All functions take the attributed bids.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from bidtrail.functions.expressions import column_map, aliased_columns
from bidtrail.functions.numbers import to_euros
from bidtrail.operators.columns import LOT_KEY
from bidtrail.operators.lists import with_euro_rate
from bidtrail.operators.ranges import RANGE_COLUMN, LotRanges
from bidtrail.operators.relational import keep_first, lookup, union_by_name

IS_WIN = "winning_sign = 'win'"
# Attributed-bid columns that are neither used to determine wins nor aggregated. They are optional in this module.
DESCRIPTIVE_COLUMNS = [
    "auction_id",
    "start_ts",
    "end_ts",
    "lot_category",
    "is_client",
    "url",
    "bid_type",
    "has_entered_match",
]
# Win table columns needed for price increments, the funnel and fees: well under half of the table's bytes.
OUTCOME_COLUMNS = [
    *LOT_KEY,
    "house_name",
    "sale_month",
    "initial_price",
    "hammer_price",
    "hammer_price_eur",
    "buyers_premium",
    "commission",
    "total_commission_eur",
    "amount",
    "currency",
    "event_ts",
    "user_id",
    "bidder_source",
    "winning_sign",
]

_IS_RECORDED_WIN = "coalesce(entered_bid_id = winning_bid_id, false)"
_REACHES_HAMMER = "coalesce(amount >= hammer_price, false)"
_IS_WIN_CANDIDATE = f"({_IS_RECORDED_WIN} OR {_REACHES_HAMMER})"
_IS_OVERRULED = f"(has_named_bid AND NOT {_IS_RECORDED_WIN})"
# A losing bid that the house never recorded is plausible only if it does not exceed the hammer price.
_IS_PLAUSIBLE = "(user_id IS NOT NULL OR amount <= hammer_price)"


def _filter_sold_lot_bids(bids: DataFrame) -> DataFrame:
    return bids.filter("hammer_price IS NOT NULL")


def mark_wins(bids: DataFrame) -> DataFrame:
    """Return the bids on sold lots, with every valid candidate marked 'win' and the `win_rule` applied to the lot."""
    sold_bids = _filter_sold_lot_bids(bids)
    recorded_win_lots = (
        sold_bids.filter(_IS_RECORDED_WIN)
        .select(*LOT_KEY)
        .distinct()
        .withColumn("by_id", lit(True))
    )
    win_columns = aliased_columns(
        winning_sign=f"IF(IF(by_id, {_IS_RECORDED_WIN}, {_REACHES_HAMMER}), 'win', 'not_win')",
        win_rule="IF(by_id, 'bid_id', 'amount')",
    )
    return (
        lookup(sold_bids, recorded_win_lots, LOT_KEY)
        .select("*", *win_columns)
        .drop("by_id")
    )


def deduplicate_wins(bids: DataFrame) -> DataFrame:
    """Keep at most one win per sold lot, at the hammer price, plus the plausible bids that are not valid candidates."""
    return _resolve_bid_outcomes(bids).filter("match_type <> 'synthetic'")


def build_synthetic_wins(bids: DataFrame) -> DataFrame:
    """For each sold lot with bids but no win candidate, build a win for the recorded winner from its highest bid.

    The winner was not tracked, so the win uses the lot's lexicographically greatest `bidder_source`.
    """
    return _resolve_bid_outcomes(bids).filter("match_type = 'synthetic'")


def _select_best_candidates(sold_bids: DataFrame) -> DataFrame:
    """Return the timestamp, user and amount of each lot's `best` bid, and whether the lot has win candidates.

    Considers the lot's valid candidates, falling back to its highest bids. Among each user's lowest, the earliest wins.
    """
    candidates = sold_bids.filter(_IS_WIN_CANDIDATE).selectExpr(
        *LOT_KEY, "user_id", f"NOT {_IS_RECORDED_WIN} AS unnamed", "amount", "event_ts"
    )
    lowest_per_user = keep_first(
        candidates, [*LOT_KEY, "user_id"], ["unnamed", "amount", "event_ts"]
    )
    fallback_bids = sold_bids.filter(f"NOT {_IS_WIN_CANDIDATE} AND {_IS_PLAUSIBLE}")
    bid_struct = "struct(event_ts, CAST(user_id AS STRING) AS user_text, amount) AS bid"
    ranked_bids = union_by_name(
        lowest_per_user.selectExpr(*LOT_KEY, "int(unnamed) AS standing", bid_struct),
        fallback_bids.selectExpr(
            *LOT_KEY,
            "2 AS standing",
            "-amount AS shortfall",
            bid_struct,
            "bidder_source",
        ),
    )
    top_ranked = "(min(struct(standing, shortfall, bid)) FILTER (WHERE standing < 2 OR shortfall IS NOT NULL))"
    return ranked_bids.groupBy(*LOT_KEY).agg(
        *aliased_columns(
            has_named_bid="min(standing) = 0",
            is_claimed="min(standing) < 2",
            best=f"{top_ranked}.bid",
            lot_source="max(bidder_source)",
        )
    )


def _resolve_bid_outcomes(bids: DataFrame) -> DataFrame:
    """Return wins and losing bids, partitioned by lot range. Wins use a narrow projection, so full rows shuffle once."""
    sold_bids = _filter_sold_lot_bids(bids)
    ranges = LotRanges(sold_bids)
    joined_df = ranges.lookup(
        ranges.deal(sold_bids, ["user_id", "amount", "event_ts"]),
        _select_best_candidates(sold_bids),
        LOT_KEY,
    )
    is_best = f"""coalesce(
        event_ts <=> best.event_ts AND CAST(user_id AS STRING) <=> best.user_text AND amount <=> best.amount
        AND IF(is_claimed, {_IS_WIN_CANDIDATE} AND NOT {_IS_OVERRULED}, amount IS NOT NULL AND {_IS_PLAUSIBLE}), false)"""
    tie_breakers = dict.fromkeys(
        ["currency", "category_name", "session_id", "traffic_source", *bids.columns]
    )
    # This window covers a lot's bids within a single range partition.
    rank = f"row_number() OVER (PARTITION BY {', '.join(LOT_KEY)}, {RANGE_COLUMN} ORDER BY is_best DESC, {', '.join(tie_breakers)})"
    outcome_flags = column_map(
        wins=f"is_best AND {rank} = 1",
        loses=f"(NOT {_IS_WIN_CANDIDATE} OR {_IS_OVERRULED}) AND {_IS_PLAUSIBLE}",
    )
    # A bid used for a synthetic win is also kept as the original losing bid.
    winning_sign = """explode(CASE WHEN wins AND loses THEN array('win', 'not_win')
                            WHEN wins THEN array('win') WHEN loses THEN array('not_win') END)"""
    flagged_df = joined_df.withColumn("is_best", expr(is_best)).withColumns(
        outcome_flags
    )
    return _apply_sale_results_to_wins(
        flagged_df.withColumn("winning_sign", expr(winning_sign))
    ).select(*bids.columns, "winning_sign")


def _apply_sale_results_to_wins(bids: DataFrame) -> DataFrame:
    """Set each win's amount to the hammer price, and assign synthetic wins to the recorded winner."""
    synthetic_values = {
        "entered_bid_id": "winning_bid_id",
        "user_id": "winner_id",
        "bid_type": "NULL",
        "has_entered_match": "false",
        "match_type": "'synthetic'",
        "bidder_source": "lot_source",
    }
    overrides = {
        name: f"IF({IS_WIN} AND NOT is_claimed, {synthetic_values[name]}, {name})"
        for name in bids.columns
        if name in synthetic_values
    }
    return bids.withColumns(
        column_map(amount=f"IF({IS_WIN}, hammer_price, amount)", **overrides)
    )


def winning_bids(
    bids: DataFrame, rates: DataFrame, house_commission_rate: Decimal
) -> DataFrame:
    """Return bids on sold lots with exactly one win per lot. Only wins carry commissions, to avoid double counting."""
    total_commission = (
        f"CAST(IF({IS_WIN}, buyers_premium + commission, NULL) AS DECIMAL(20, 6))"
    )
    house_commission = expr(f"IF({IS_WIN}, hammer_price, NULL)") * lit(
        house_commission_rate
    )
    money_columns = column_map(
        total_commission=total_commission,
        house_commission=F.round(house_commission, 2).cast("decimal(20, 2)"),
        initial_price_eur=to_euros("initial_price"),
        total_commission_eur=to_euros(total_commission),
        buyers_premium="CAST(round(buyers_premium, 2) AS DECIMAL(20, 2))",
        commission="CAST(round(commission, 2) AS DECIMAL(20, 2))",
    )
    return (
        _resolve_bid_outcomes(with_euro_rate(bids, rates))
        .withColumns(money_columns)
        .drop("euro_rate")
    )
