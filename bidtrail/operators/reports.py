"""Reports on the impact of the focus traffic source. Inputs must already be filtered to the reporting months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bidtrail.functions.expressions import column_map, aliased_columns
from bidtrail.functions.numbers import money_sum, ratio
from bidtrail.functions.traffic import is_focus, source_label
from bidtrail.operators.quantiles import compute_exact_quantiles
from bidtrail.operators.relational import label_total_rows
from bidtrail.operators.wins import IS_WIN
from bidtrail.settings import TrafficSources


def build_category_segments(
    tiered_wins: DataFrame, traffic: TrafficSources
) -> DataFrame:
    """Compare wins by focus-source buyers with all wins, per portal category and price tier."""
    return (
        tiered_wins.filter(IS_WIN)
        .withColumn("from_focus", is_focus("bidder_source", traffic))
        .groupBy("category_name", "price_tier")
        .agg(
            *aliased_columns(
                won_lots="count(*)",
                won_value_eur=money_sum("hammer_price_eur"),
                focus_won_lots="count_if(from_focus)",
                focus_won_value_eur=money_sum("hammer_price_eur", where="from_focus"),
            )
        )
        .withColumn("focus_value_share", ratio("focus_won_value_eur", "won_value_eur"))
    )


def build_source_mix(tiered_bids: DataFrame) -> DataFrame:
    """Compute each source's share of a tier's bids, and the share of the tier's lots on which it bid."""
    lot_count = "count(DISTINCT lot_id, house_id)"
    source_totals = tiered_bids.groupBy(
        "price_tier", source_label("bidder_source").alias("user_source")
    ).agg(
        *aliased_columns(
            bids="count(*)", bidders="count(DISTINCT user_id)", lots=lot_count
        )
    )
    tier_totals = tiered_bids.groupBy("price_tier").agg(
        *aliased_columns(tier_bids="count(*)", tier_lots=lot_count)
    )
    shares = aliased_columns(
        bid_share=ratio("bids", "tier_bids"), lot_share=ratio("lots", "tier_lots")
    )
    return source_totals.join(tier_totals, "price_tier").select(
        *source_totals.columns, *shares
    )


def build_price_formation(increments: DataFrame) -> DataFrame:
    """Summarize hammer-to-opening price ratios per tier, by whether focus bidders won, lost or did not bid."""
    group_keys = ["price_tier", "participation"]
    participation = "CASE WHEN is_focus_win THEN 'focus_won' WHEN has_focus THEN 'focus_lost' ELSE 'no_focus' END"
    lots = (
        increments.filter("initial_price > 0")
        .select(
            "price_tier",
            *aliased_columns(
                participation=participation, rise=ratio("hammer_price", "initial_price")
            ),
        )
        .checkpoint()
    )
    group_stats = lots.groupBy(*group_keys).agg(
        *aliased_columns(
            lots="count(*)",
            lots_above_initial="count_if(rise > 1)",
            mean_ratio="avg(rise)",
        )
    )
    return group_stats.join(
        compute_exact_quantiles(lots, group_keys, "rise", median_ratio=50),
        group_keys,
        "left",
    )


def build_revenue_attribution(fee_report: DataFrame) -> DataFrame:
    """Sum each house's monthly figures and compute its price increment per click and per euro of fees."""
    sums = aliased_columns(
        hammer_eur=money_sum("month_hammer_eur"),
        fee_eur=money_sum("fee_eur"),
        focus_hammer_eur=money_sum("focus_hammer_eur"),
        price_increment_eur=money_sum("price_increment_eur"),
        clicks="sum(clicks)",
        months_without_fee="count_if(fee_eur IS NULL)",
    )
    ratios = column_map(
        focus_value_share=ratio("focus_hammer_eur", "hammer_eur"),
        increment_per_click=ratio("price_increment_eur", "clicks"),
        increment_per_fee=ratio("price_increment_eur", "fee_eur"),
    )
    return (
        fee_report.groupBy("house_id", "house_name", "value_tier")
        .agg(*sums)
        .withColumns(ratios)
    )


def build_increments_by_method(increments: DataFrame) -> DataFrame:
    """Aggregate price increments by calculation method and price tier, with subtotals and a grand total as 'Total'."""
    dimensions = ["calculation_method", "price_tier"]
    count_exprs = {
        "lots": "count(*)",
        "measured_lots": "count(price_increment)",
        "negative_lots": "count_if(price_increment < 0)",
    }
    # Pre-aggregate by house so that the cube and its distinct count have few rows to expand.
    house_totals = increments.groupBy(*dimensions, "house_id").agg(
        *aliased_columns(**count_exprs, euros="sum(price_increment_eur)")
    )
    sums = {name: f"sum({name})" for name in count_exprs}
    return (
        house_totals.cube(*dimensions)
        .agg(
            *aliased_columns(
                **sums,
                houses_involved="count(DISTINCT house_id)",
                price_increment_eur=money_sum("euros"),
            )
        )
        .withColumns(
            {dimension: label_total_rows(dimension) for dimension in dimensions}
        )
    )


def build_top_increments(increments: DataFrame, lots_per_house: int) -> DataFrame:
    """Return each house's top lots by price increment, with their share of its total positive increment."""
    output_columns = [
        "lot_id",
        "sale_month",
        "hammer_price",
        "price_increment",
        "price_increment_eur",
        "is_focus_win",
    ]
    positive_increments = (
        increments.filter("price_increment > 0")
        .select("house_id", *output_columns)
        .checkpoint()
    )
    # Spark applies the rank limit in every task before the shuffle, so a house's full data never lands in one task.
    rank = expr(
        "row_number() OVER (PARTITION BY house_id ORDER BY price_increment DESC, lot_id)"
    )
    top_lots = positive_increments.withColumn("lot_rank", rank).filter(
        col("lot_rank") <= lots_per_house
    )
    house_totals = positive_increments.groupBy("house_id").agg(
        *aliased_columns(house_increment="sum(price_increment)")
    )
    share = ratio("price_increment", "house_increment").alias("house_share")
    return top_lots.join(house_totals, "house_id").select(
        "house_id", "lot_rank", *output_columns, share
    )
