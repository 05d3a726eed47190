"""Match tracked bids to the auction houses' bid records to identify the bidder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from bidtrail.functions.times import to_absolute_seconds
from bidtrail.operators.columns import BID_KEY, LOT_KEY
from bidtrail.operators.ranges import RANGE_COLUMN, LotRanges, with_range_key
from bidtrail.operators.relational import keep_first, lookup

MATCH_COLUMNS = [
    "house_id",
    "lot_id",
    "amount",
    "event_ts",
    "session_id",
    "traffic_source",
    "match_type",
    "entered_bid_id",
    "user_id",
    "bid_type",
    "gap_seconds",
]
SALE_BID_COLUMNS = [
    "house_id",
    "lot_id",
    "amount",
    "currency",
    "entered_bid_id",
    "user_id",
    "match_type",
    "is_client",
    "traffic_source",
    "session_id",
    "event_ts",
]
# Lot columns are omitted until attribution to reduce the size of intermediate shuffles.
IDENTIFIED_COLUMNS = [
    *BID_KEY,
    "url",
    "currency",
    "traffic_source",
    "session_id",
    "event_ts",
    "entered_bid_id",
    "user_id",
    "bid_type",
    "match_type",
]
# A bid on an unsold lot is only useful if it can be traced to a browser session.
_HAS_BID_OR_SALE = "session_id IS NOT NULL OR hammer_price IS NOT NULL"


def join_bids_to_lots(
    bids: DataFrame, lots: DataFrame, lot_ranges: LotRanges | None = None
) -> DataFrame:
    """Inner join tracked bids to their lots, keeping rows that have a session or a sale."""
    join_fn = lot_ranges.lookup if lot_ranges else lookup
    return (
        join_fn(bids, lots, LOT_KEY, "inner")
        .drop(RANGE_COLUMN)
        .filter(_HAS_BID_OR_SALE)
    )


def join_lots_to_bids(lots: DataFrame, bids: DataFrame) -> DataFrame:
    """Join like `join_bids_to_lots`, adding one row per sold lot without tracked bids, partitioned by lot range."""
    return LotRanges(lots, bids).fan_out(lots, bids, LOT_KEY).filter(_HAS_BID_OR_SALE)


def match_bids(
    first_bids: DataFrame, entered_bids: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Match each tracked bid to one entered bid with the same lot and amount, adding its id, user and type.

    The match is 'strict' if the timestamps are within the tolerance, 'relaxed' if the nearest record is outside it,
    and 'unmatched' if the house recorded no such amount. Ties are broken by the lexicographically smallest id.
    Tracked bids are unique per lot and amount, so an entered bid is a candidate at most once.
    """
    join_key = with_range_key(BID_KEY, first_bids)
    candidates = (
        first_bids.select(*join_key, "event_ts")
        .join(entered_bids, join_key)
        .withColumn(
            "gap_seconds",
            F.abs(to_absolute_seconds("event_ts") - to_absolute_seconds("bid_ts")),
        )
        .selectExpr(*join_key, "entered_bid_id", "user_id", "bid_type", "gap_seconds")
    )
    clamped_gap = f"greatest(gap_seconds, {tolerance_seconds:d})"
    best_matches = keep_first(
        candidates, join_key, [clamped_gap, "CAST(entered_bid_id AS STRING) AS id_text"]
    )
    match_type = f"""CASE WHEN entered_bid_id IS NULL THEN 'unmatched'
                          WHEN gap_seconds <= {tolerance_seconds:d} THEN 'strict' ELSE 'relaxed' END"""
    return first_bids.join(best_matches, join_key, "left").withColumn(
        "match_type", expr(match_type)
    )


def get_house_currencies(first_bids: DataFrame) -> DataFrame:
    """Return the distinct currencies of each house's tracked bids, since house records have no currency."""
    return (
        first_bids.filter("currency IS NOT NULL")
        .select("house_id", "currency")
        .distinct()
    )


def find_untracked_sales(lots: DataFrame, first_bids: DataFrame) -> DataFrame:
    """Return the sold lots that have no tracked bids."""
    return lots.filter("hammer_price IS NOT NULL").join(
        first_bids.select(*LOT_KEY).distinct(), LOT_KEY, "left_anti"
    )


def impute_bids_from_sales(
    lot_bids: DataFrame, currencies: DataFrame, default_currency: str
) -> DataFrame:
    """Impute a bid with match type 'winning' from the recorded sale for rows without a tracked lot URL.

    One row is produced for each of the house's `currencies`, falling back to `default_currency`.
    """
    imputed_values = {
        "amount": col("hammer_price"),
        "currency": coalesce("house_currency", lit(default_currency)),
        "entered_bid_id": col("winning_bid_id"),
        "user_id": col("winner_id"),
        "bid_type": lit(None),
        "match_type": lit("winning"),
    }
    house_currencies = currencies.selectExpr(
        "house_id", "true AS is_sale", "currency AS house_currency"
    )
    bids = lookup(
        lot_bids.withColumn("is_sale", isnull("url")),
        house_currencies,
        ["house_id", "is_sale"],
    )
    updated_columns = {
        name: when(col("is_sale"), value).otherwise(col(name))
        for name, value in imputed_values.items()
    }
    return bids.withColumns(updated_columns).drop("is_sale", "house_currency")
