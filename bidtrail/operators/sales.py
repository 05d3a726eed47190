"""Lots, sales and bids as recorded by the auction houses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidtrail.functions.expressions import column_map, aliased_columns
from bidtrail.functions.numbers import money_sum
from bidtrail.functions.times import month_of, in_period
from bidtrail.operators.columns import LOT_KEY, SALE_COLUMNS
from bidtrail.operators.ranges import LotRanges
from bidtrail.operators.relational import cast_columns, union_and_sum
from bidtrail.settings import Period


def get_lots_in_period(
    auctions: DataFrame, inventory: DataFrame, period: Period
) -> DataFrame:
    """Return the lots of auctions that end in the period, with the auction's `start_ts` and `end_ts`."""
    period_auctions = auctions.filter(in_period("end_ts", period))
    return inventory.withColumnRenamed("end_ts", "lot_end_ts").join(
        period_auctions, ["auction_id", "house_id"]
    )


def compute_opening_prices(bid_audit: DataFrame) -> DataFrame:
    """Compute each lot's `opening_price` as its lowest `high_bid` in the audit log."""
    return bid_audit.groupBy(*LOT_KEY).agg(
        *aliased_columns(opening_price="min(high_bid)")
    )


def with_sale_results(
    lots: DataFrame, categories: DataFrame, lot_wins: DataFrame, bid_audit: DataFrame
) -> DataFrame:
    """Enrich lots with their category and, where a sale is recorded, its prices, winner and charges."""
    sales = lot_wins.join(
        compute_opening_prices(bid_audit), LOT_KEY, "left"
    ).selectExpr(
        *LOT_KEY,
        "amount AS hammer_price",
        "coalesce(opening_price, amount) AS initial_price",
        "bid_id AS winning_bid_id",
        "winner_id",
        "CAST(amount * premium_pct * 0.01 AS DECIMAL(20, 6)) AS buyers_premium",
        "commission",
    )
    return (
        lots.join(categories, "category_id", "left")
        .withColumns(
            column_map(sale_month=month_of("end_ts"), lot_category="category_name")
        )
        .join(sales, LOT_KEY, "left")
        .selectExpr(*SALE_COLUMNS)
    )


def filter_timestamped_bids(entered_bids: DataFrame) -> DataFrame:
    """Keep the entered bids that have a timestamp, as only these count as placed."""
    return entered_bids.filter("bid_ts IS NOT NULL")


def get_bids_on_lots(
    entered_bids: DataFrame, lots: DataFrame, ranges: LotRanges | None = None
) -> DataFrame:
    """Return the bids placed on the given lots with each lot's auction, partitioned by `ranges` if provided."""
    bid_columns = ["entered_bid_id", "user_id", "amount", "bid_ts", "bid_type"]
    bids = filter_timestamped_bids(entered_bids)
    lot_bids = (
        ranges.lookup(bids.dropna(subset=LOT_KEY), lots, LOT_KEY, "inner")
        if ranges
        else bids.join(lots, LOT_KEY)
    )
    return lot_bids.select("house_id", "auction_id", "end_ts", "lot_id", *bid_columns)


def with_plain_numbers(lots: DataFrame) -> DataFrame:
    """Round prices to bigint and cast charges to double, for tools without decimal support."""
    return cast_columns(
        lots,
        hammer_price="bigint",
        initial_price="bigint",
        buyers_premium="double",
        commission="double",
    )


def count_rows_per_house(
    houses: DataFrame, lots: DataFrame, bids: DataFrame
) -> DataFrame:
    """Count each house's lots, sold lots and bids as control totals for a load."""
    return union_and_sum(
        ["house_id"],
        houses.select("house_id"),
        lots.groupBy("house_id").agg(
            *aliased_columns(lot_rows="count(*)", sold_lots="count(hammer_price)")
        ),
        bids.groupBy("house_id").agg(*aliased_columns(bid_rows="count(*)")),
    )


def compute_bid_control_totals(bids: DataFrame) -> DataFrame:
    """Compute per-house control totals of an entered-bid table, for completeness and freshness checks."""
    return bids.groupBy("house_id").agg(
        *aliased_columns(
            bid_rows="count(*)",
            lots="count(DISTINCT lot_id)",
            total_amount=money_sum("amount"),
            last_bid_ts="max(bid_ts)",
        )
    )
