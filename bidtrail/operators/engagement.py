"""User engagement metrics for houses and lots: activity, conversion, clicks and bid progression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.expressions import aliased_columns
from bidtrail.functions.numbers import money_sum, ratio
from bidtrail.functions.times import seconds_between
from bidtrail.functions.traffic import is_focus, source_label
from bidtrail.functions.urls import lot_in_url
from bidtrail.operators.columns import LOT_KEY
from bidtrail.operators.funnel import get_house_winners, filter_reported_months
from bidtrail.operators.quantiles import compute_exact_quantiles
from bidtrail.operators.relational import keep_first, lookup
from bidtrail.operators.running import MAX_ROWS_PER_WINDOW, with_preceding_max
from bidtrail.settings import TrafficSources

_BIDDER_KEY = ["house_id", "user_id"]


def find_underbidders(
    bids: DataFrame,
    wins: DataFrame,
    excluded_months: Sequence[str],
    traffic: TrafficSources,
) -> DataFrame:
    """Return the users who bid at a house in the reported months but won nothing there."""
    user_lot_stats = (
        filter_reported_months(bids, excluded_months)
        .filter("user_id IS NOT NULL")
        .withColumn("from_focus", is_focus("bidder_source", traffic))
        .groupBy(*_BIDDER_KEY, "lot_id")
        .agg(
            *aliased_columns(
                from_focus="any(from_focus)",
                amount="max(amount)",
                event_ts="max(event_ts)",
            )
        )
    )
    user_stats = user_lot_stats.groupBy(*_BIDDER_KEY).agg(
        *aliased_columns(
            lots="count(*)",
            focus_lots="count_if(from_focus)",
            highest_amount="max(amount)",
            last_bid_ts="max(event_ts)",
        )
    )
    return user_stats.join(
        get_house_winners(wins, excluded_months), _BIDDER_KEY, "left_anti"
    )


def build_bidder_profiles(entered_bids: DataFrame, lot_wins: DataFrame) -> DataFrame:
    """Aggregate bids and wins per house and user. A saleroom buyer may have wins without bids."""
    bid_stats = (
        entered_bids.filter("user_id IS NOT NULL")
        .groupBy(*_BIDDER_KEY)
        .agg(
            *aliased_columns(
                bids="count(*)",
                lots="count(DISTINCT lot_id)",
                active_days="count(DISTINCT CAST(bid_ts AS DATE))",
                first_bid_ts="min(bid_ts)",
                last_bid_ts="max(bid_ts)",
            )
        )
    )
    win_stats = (
        lot_wins.filter("winner_id IS NOT NULL AND amount IS NOT NULL")
        .groupBy("house_id", *aliased_columns(user_id="winner_id"))
        .agg(*aliased_columns(won_lots="count(*)", won_value=money_sum("amount")))
    )
    return bid_stats.join(win_stats, _BIDDER_KEY, "full").fillna(0)


def compute_registration_conversion(
    registrations: DataFrame, tracked_bids: DataFrame
) -> DataFrame:
    """Compute session conversion from registration to bid and the median time to first bid, per house and source."""
    session_key = ["session_id", "house_id"]
    group_cols = ["house_id", "user_source"]
    registrants = keep_first(
        registrations.filter("session_id IS NOT NULL"),
        session_key,
        ["event_ts", "traffic_source"],
    ).select(
        *session_key,
        *aliased_columns(
            user_source=source_label("traffic_source"), joined_ts="event_ts"
        ),
    )
    registrants = registrants.checkpoint()
    conversions = (
        lookup(
            tracked_bids.filter("session_id IS NOT NULL"),
            registrants,
            session_key,
            "inner",
        )
        .filter("event_ts >= joined_ts")
        .groupBy("session_id", *group_cols)
        .agg(F.min(seconds_between("joined_ts", "event_ts")).alias("wait"))
        .checkpoint()
    )
    return (
        registrants.groupBy(*group_cols)
        .agg(*aliased_columns(registrants="count(*)"))
        .join(
            conversions.groupBy(*group_cols).agg(
                *aliased_columns(converted="count(*)")
            ),
            group_cols,
            "left",
        )
        .fillna({"converted": 0})
        .withColumn("conversion_rate", ratio("converted", "registrants"))
        .join(
            compute_exact_quantiles(
                conversions, group_cols, "wait", median_wait_seconds=50
            ),
            group_cols,
            "left",
        )
    )


def count_lot_clicks(
    lots: DataFrame, entered_bids: DataFrame, house_clicks: DataFrame
) -> DataFrame:
    """Count each lot's bids, total portal clicks, and portal clicks before its auction ended."""
    lots = lots.select(*LOT_KEY, "sale_month", "hammer_price", "end_ts").checkpoint()
    clicks = house_clicks.filter("event_ts IS NOT NULL").withColumn(
        "lot_id", lot_in_url("url")
    )
    click_counts = (
        lookup(clicks.filter("lot_id IS NOT NULL"), lots, LOT_KEY, "inner")
        .groupBy(*LOT_KEY)
        .agg(
            *aliased_columns(
                clicks="count(*)", clicks_before_end="count_if(event_ts < end_ts)"
            )
        )
    )
    count_cols = ["clicks", "clicks_before_end", "bids"]
    return (
        lots.join(click_counts, LOT_KEY, "left")
        .join(
            entered_bids.groupBy(*LOT_KEY).agg(*aliased_columns(bids="count(*)")),
            LOT_KEY,
            "left",
        )
        .select("house_id", "lot_id", "sale_month", "hammer_price", *count_cols)
        .fillna(0, count_cols)
    )


def summarize_bidding(
    entered_bids: DataFrame, max_rows_per_window: int = MAX_ROWS_PER_WINDOW
) -> DataFrame:
    """Summarize each lot's bid history: raises, lead changes, the top bid and the runner-up.

    All metrics come from comparing each bid with the leading bid at the time it was placed. In particular, the
    runner-up is the highest losing amount in any such comparison between two different users.
    """
    # Rank bids by amount, breaking ties in favour of the earlier bid.
    bid_struct = """struct(
        amount, TIMESTAMP_NTZ '1970-01-01' - bid_ts AS head_start, ~entered_bid_id AS precedence, user_id
    ) AS bid"""
    order_cols = ["bid_ts", "entered_bid_id"]
    bids = entered_bids.dropna(subset=["lot_id", "amount", "bid_ts"]).selectExpr(
        *LOT_KEY, *order_cols, bid_struct
    )
    is_competing_bid = (
        "leader IS NOT NULL AND bid.user_id IS DISTINCT FROM leader.user_id"
    )
    return (
        with_preceding_max(
            bids, LOT_KEY, order_cols, "bid", "leader", max_rows_per_window
        )
        .groupBy("house_id", "lot_id")
        .agg(
            *aliased_columns(
                bids="count(*)",
                first_amount="max(bid.amount) FILTER (WHERE leader IS NULL)",
                raises="count_if(leader IS NULL OR bid.amount > leader.amount)",
                lead_changes=f"count_if({is_competing_bid} AND bid.amount > leader.amount)",
                top_amount="max(bid).amount",
                top_user_id="max(bid).user_id",
                runner_up_amount=f"max(least(bid.amount, leader.amount)) FILTER (WHERE {is_competing_bid})",
            )
        )
    )
