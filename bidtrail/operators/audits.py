"""Data quality audits that report gaps in the inputs and how cleaning handled them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from bidtrail.functions.expressions import aliased_columns
from bidtrail.functions.numbers import money_sum, ratio
from bidtrail.functions.times import month_of, month_start, in_period
from bidtrail.operators import tracking
from bidtrail.operators.columns import LOT_KEY
from bidtrail.operators.listings import get_listed_categories
from bidtrail.operators.lists import with_euro_rate
from bidtrail.operators.quantiles import compute_exact_quantiles
from bidtrail.operators.relational import fill_missing, union_and_sum, union_by_name
from bidtrail.operators.wins import IS_WIN
from bidtrail.settings import HouseAlias, Period


def audit_program_traffic(
    events: DataFrame,
    clicks: DataFrame,
    houses: DataFrame,
    aliases: Sequence[HouseAlias],
) -> DataFrame:
    """Report the row count and time range per log, program and resolved house, if any."""
    columns = ["program_id", "url", "event_ts"]
    logs = union_by_name(
        events.selectExpr("'events' AS log_name", *columns),
        clicks.selectExpr("'clicks' AS log_name", *columns),
    )
    return (
        tracking.with_house_id(logs, houses, aliases, keep_unknown=True)
        .groupBy("log_name", "program_id", "house_id")
        .agg(
            *aliased_columns(
                row_count="count(*)", first_ts="min(event_ts)", last_ts="max(event_ts)"
            )
        )
    )


def audit_bid_intake(
    events: DataFrame, houses: DataFrame, aliases: Sequence[HouseAlias], period: Period
) -> DataFrame:
    """Count bid events per program by outcome: why they were dropped, or how their lot id was resolved."""
    outcome = (
        when(expr("event_ts IS NULL"), "no_time")
        .when(~in_period("event_ts", period), "out_of_period")
        .when(~expr(tracking.HAS_VALUE), "blank_value")
        .when(expr("house_id IS NULL"), "unknown_house")
        .when(expr("lot_id IS NOT NULL"), "own_lot")
    )
    bids = tracking.with_house_id(
        events.filter(tracking.IS_BID), houses, aliases, keep_unknown=True
    )
    label_counts = (
        tracking.with_bid_details(bids)
        .groupBy(*tracking.LABEL_KEY, "program_id", outcome.alias("outcome"))
        .agg(
            *aliased_columns(
                events="count(*)", without_amount="count_if(amount IS NULL)"
            )
        )
        .checkpoint()
    )
    resolved = label_counts.filter("outcome = 'own_lot'").selectExpr(
        *tracking.LABEL_KEY, "'filled_lot' AS outcome"
    )
    unparsed_count = (
        "IF(outcome IN ('own_lot', 'filled_lot', 'no_lot'), without_amount, 0)"
    )
    return (
        fill_missing(label_counts, "outcome", resolved.distinct(), tracking.LABEL_KEY)
        .fillna({"outcome": "no_lot"})
        .groupBy("program_id", "outcome")
        .agg(
            *aliased_columns(
                events="sum(events)", unreadable_amounts=f"sum({unparsed_count})"
            )
        )
    )


def audit_source_integrity(
    categories: DataFrame,
    auctions: DataFrame,
    inventory: DataFrame,
    lot_wins: DataFrame,
    entered_bids: DataFrame,
) -> DataFrame:
    """Count the rows that fail each not-null or referential integrity check, per house."""
    bid_ids = entered_bids.withColumnRenamed("entered_bid_id", "bid_id")
    categorised_lots = inventory.filter("category_id IS NOT NULL")
    wins_with_bid = lot_wins.filter("bid_id IS NOT NULL")
    failures_by_check = {
        "auction_without_end": auctions.filter("end_ts IS NULL"),
        "lot_without_auction": inventory.join(
            auctions, ["auction_id", "house_id"], "left_anti"
        ),
        "lot_unknown_category": categorised_lots.join(
            categories, "category_id", "left_anti"
        ),
        "bid_without_lot": entered_bids.join(inventory, LOT_KEY, "left_anti"),
        "bid_without_time": entered_bids.filter("bid_ts IS NULL"),
        "win_without_lot": lot_wins.join(inventory, LOT_KEY, "left_anti"),
        "win_without_amount": lot_wins.filter("amount IS NULL"),
        "win_unknown_bid": wins_with_bid.join(
            bid_ids, ["bid_id", *LOT_KEY], "left_anti"
        ),
    }
    failures = [
        df.select("house_id", lit(check).alias("check_name"))
        for check, df in failures_by_check.items()
    ]
    return (
        union_by_name(*failures)
        .groupBy("house_id", "check_name")
        .agg(*aliased_columns(bad_rows="count(*)"))
    )


def audit_tracking_coverage(entered_bids: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the share of recorded bids captured by the tracker, per house and sale month.

    Each entered bid is matched at most once, so the two sides are aggregated separately instead of joined.
    """
    group_cols = ["house_id", "sale_month"]
    recorded = (
        entered_bids.groupBy("house_id", month_start("end_ts").alias("sale_month"))
        .agg(*aliased_columns(recorded_bids="count(*)"))
        .withColumn("sale_month", month_of("sale_month"))
    )
    matched = (
        matches.filter("entered_bid_id IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                matched_bids="count(*)", strict_bids="count_if(match_type = 'strict')"
            )
        )
    )
    return union_and_sum(group_cols, recorded, matched).withColumn(
        "coverage", ratio("matched_bids", "recorded_bids")
    )


def audit_match_quality(matches: DataFrame) -> DataFrame:
    """Report bid counts, null counts and the tracked-to-recorded timestamp gap, per house and match type."""
    group_cols = ["house_id", "match_type"]
    matches = matches.select(
        *group_cols, "traffic_source", "user_id", "gap_seconds"
    ).checkpoint()
    counts = matches.groupBy(*group_cols).agg(
        *aliased_columns(
            bids="count(*)",
            bids_without_source="count_if(traffic_source IS NULL)",
            bids_without_user="count_if(user_id IS NULL)",
            max_gap_seconds="max(gap_seconds)",
        )
    )
    medians = compute_exact_quantiles(
        matches, group_cols, "gap_seconds", median_gap_seconds=50
    )
    return counts.join(medians, group_cols, "left").selectExpr(
        *group_cols,
        "bids",
        "bids / sum(bids) OVER (PARTITION BY house_id) AS bid_share",
        "bids_without_source",
        "bids_without_user",
        "median_gap_seconds",
        "max_gap_seconds",
    )


def sales_reconciliation(lots: DataFrame, wins: DataFrame) -> DataFrame:
    """Break down recorded sales per house and month by the win's match type, including sales with no win."""
    win_matches = wins.filter(IS_WIN).select(*LOT_KEY, "match_type")
    return (
        lots.filter("hammer_price IS NOT NULL")
        .join(win_matches, LOT_KEY, "left")
        .groupBy("house_id", "sale_month")
        .agg(
            *aliased_columns(
                sold_lots="count(*)",
                sold_value=money_sum("hammer_price"),
                tracked_lots="count_if(match_type IN ('strict', 'relaxed', 'unmatched'))",
                filled_lots="count_if(match_type = 'winning')",
                synthetic_lots="count_if(match_type = 'synthetic')",
                missing_lots="count_if(match_type IS NULL)",
                missing_value=money_sum("hammer_price", where="match_type IS NULL"),
            )
        )
    )


def audit_currencies(
    tracked_bids: DataFrame, corrections: Mapping[int, str], rates: DataFrame
) -> DataFrame:
    """Report bid counts, correction counts and exchange rate availability, per house and corrected currency."""
    corrected = tracking.correct_currency(
        tracked_bids.withColumn("sent", col("currency")), corrections
    )
    counts = corrected.groupBy("house_id", "currency").agg(
        *aliased_columns(
            bid_rows="count(*)",
            corrected_rows="count_if(sent IS DISTINCT FROM currency)",
        )
    )
    return with_euro_rate(counts, rates).selectExpr(
        *counts.columns,
        "euro_rate IS NOT NULL AS has_rate",
        "count(currency) OVER (PARTITION BY house_id) AS house_currencies",
    )


def audit_id_overlap(entered_bids: DataFrame) -> DataFrame:
    """Count each house's distinct users, lots and (lot, user) pairs, and how many also occur at another house.

    An id exclusive to one house identifies that house, so shared ids are counted by subtraction to avoid a join.
    """
    valid_bids = entered_bids.filter("lot_id IS NOT NULL AND user_id IS NOT NULL")
    entity_keys = {
        "users": ["user_id"],
        "lots": ["lot_id"],
        "pairs": ["lot_id", "user_id"],
    }
    counts, columns = [], []
    for entity, id_cols in entity_keys.items():
        distinct_ids = valid_bids.select(*id_cols, "house_id").distinct()
        house_counts = distinct_ids.groupBy(*id_cols).agg(
            *aliased_columns(house_id="min(house_id)", houses="count(*)")
        )
        counts.append(distinct_ids.selectExpr("house_id", f"1 AS {entity}"))
        counts.append(
            house_counts.filter("houses = 1").selectExpr(
                "house_id", f"1 AS own_{entity}"
            )
        )
        columns += [entity, f"{entity} - own_{entity} AS shared_{entity}"]
    return union_and_sum(["house_id"], *counts).selectExpr("house_id", *columns)


def listing_coverage(lots: DataFrame, listings: DataFrame) -> DataFrame:
    """Count each house's lots that are listed on the portal, relisted, in conflicting categories or uncategorised."""
    listing_stats = (
        get_listed_categories(listings)
        .groupBy(*LOT_KEY)
        .agg(
            *aliased_columns(
                listings="count(*)",
                first_name="min(category_name)",
                last_name="max(category_name)",
            )
        )
    )
    count_aggs = aliased_columns(
        lots="count(*)",
        listed_lots="count(listings)",
        relisted_lots="count_if(listings > 1)",
        conflicting_lots="count_if(first_name < last_name)",
        uncategorised_lots="count_if(first_name IS NULL)",
    )
    house_stats = (
        lots.join(listing_stats, LOT_KEY, "left").groupBy("house_id").agg(*count_aggs)
    )
    return house_stats.withColumn("listed_share", ratio("listed_lots", "lots"))


def compute_control_totals(
    bids: DataFrame, wins: DataFrame, increments: DataFrame
) -> DataFrame:
    """Compute per-house control totals for the three core tables to detect dropped or duplicated rows."""
    win_aggs = aliased_columns(
        won_lots="count(*)", won_value_eur=money_sum("hammer_price_eur")
    )
    return union_and_sum(
        ["house_id"],
        bids.groupBy("house_id").agg(*aliased_columns(bid_rows="count(*)")),
        wins.filter(IS_WIN).groupBy("house_id").agg(*win_aggs),
        increments.groupBy("house_id").agg(
            *aliased_columns(price_increment_eur=money_sum("price_increment_eur"))
        ),
    )


def compute_load_totals(
    houses: DataFrame,
    lots: DataFrame,
    bids: DataFrame,
    wins: DataFrame,
    funnel: DataFrame,
    fees: DataFrame,
) -> DataFrame:
    """Return each house with its row counts and fee total across the pipeline, from load to reporting."""
    house_key = ["house_id"]
    totals = union_and_sum(
        house_key,
        houses.select(*house_key),
        lots.selectExpr(*house_key, "1 AS lot_rows"),
        bids.selectExpr(*house_key, "1 AS bid_rows"),
        wins.filter(IS_WIN).selectExpr(*house_key, "1 AS won_lots"),
        funnel.selectExpr(
            "TRY_CAST(house_key AS BIGINT) AS house_id", "1 AS funnel_rows"
        ),
        fees.selectExpr(*house_key, "CAST(fee_eur AS DECIMAL(38, 4)) AS fee_eur"),
    )
    return houses.join(totals, house_key)
