"""Monthly platform fees per auction house, alongside the metrics attributed to the focus source.

After `compute_monthly_fees` and `compute_focus_metrics` there is one row per house and month, so window
partitions by house are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from bidtrail.functions.expressions import column_map, aliased_columns
from bidtrail.functions.numbers import money_sum
from bidtrail.functions.times import month_of, not_in_months
from bidtrail.functions.traffic import is_focus
from bidtrail.operators.columns import HOUSE_MONTH_KEY
from bidtrail.operators.funnel import filter_reported_months
from bidtrail.operators.relational import anti_join, union_and_sum, union_by_name
from bidtrail.operators.wins import IS_WIN
from bidtrail.settings import FeeCalendar, Period, TrafficSources, ValueTiers

FEE_COLUMNS = [
    "house_id",
    "house_name",
    "report_month",
    "month_hammer",
    "month_hammer_eur",
    "pricing_type",
    "rate",
    "min_fee",
    "min_fee_eur",
    "fixed_fee",
    "fixed_fee_eur",
    "fee_currency",
    "fee_eur",
]
FOCUS_METRICS = [
    "price_increment_eur",
    "focus_hammer_eur",
    "clicks",
    "registrations",
    "bidders",
    "winners",
]


def compute_monthly_fees(wins: DataFrame, pricing: DataFrame) -> DataFrame:
    """Compute the fee per house and month with sales: a percentage, a fixed fee, or a percentage with a minimum.

    The fee is null if a required pricing term or exchange rate is missing.
    """
    monthly_sales = wins.groupBy(
        "house_id", "house_name", *aliased_columns(report_month="sale_month")
    ).agg(
        *aliased_columns(
            month_hammer=money_sum("hammer_price", where=IS_WIN),
            month_hammer_eur=f"CAST(sum(IF({IS_WIN}, hammer_price_eur, 0)) AS DECIMAL(38, 4))",
        )
    )
    # Reduce the precision first; otherwise the product exceeds 38 digits and Spark rounds it prematurely.
    percent_fee_expr = "round(CAST(month_hammer_eur AS DECIMAL(31, 4)) * rate, 2)"
    fee_expr = f"""CASE WHEN pricing_type = 'Fixed' THEN fixed_fee_eur
                   WHEN pricing_type = 'Percent' THEN share
                   WHEN pricing_type = 'Hybrid' AND share >= min_fee_eur THEN share
                   WHEN pricing_type = 'Hybrid' AND share < min_fee_eur THEN min_fee_eur END"""
    return (
        monthly_sales.join(pricing, "house_id", "left")
        .withColumn("share", expr(percent_fee_expr))
        .withColumn("fee_eur", expr(f"CAST({fee_expr} AS DECIMAL(38, 2))"))
        .selectExpr(*FEE_COLUMNS)
    )


def get_billable_months(
    pricing: DataFrame, period: Period, calendar: FeeCalendar
) -> DataFrame:
    """Return the (house, month) pairs for which a fee is due even without sales."""
    is_exempt = col("house_id").isin([*calendar.late_joiners, *calendar.seasonal])
    year_round_houses = pricing.filter(
        expr("pricing_type = 'Fixed'") | (expr("pricing_type = 'Hybrid'") & ~is_exempt)
    )
    regular_months = year_round_houses.select(
        "house_id", explode(lit(period.months())).alias("report_month")
    )
    one_row = pricing.sparkSession.range(1, numPartitions=1)
    seasonal_months = [
        one_row.select(
            *aliased_columns(
                house_id=lit(house_id), report_month=explode(lit(list(months)))
            )
        )
        for house_id, months in calendar.seasonal.items()
    ]
    return (
        union_by_name(regular_months, *seasonal_months)
        .filter(col("report_month").isin(period.months()))
        .distinct()
    )


def find_calendar_gaps(
    billable_months: DataFrame, fees: DataFrame, pricing: DataFrame
) -> DataFrame:
    """Return the billable months missing from `fees`, charged at the fixed or minimum fee."""
    house_names = fees.groupBy("house_id").agg(
        *aliased_columns(house_name="max(house_name)")
    )
    fee_expr = "CASE pricing_type WHEN 'Fixed' THEN fixed_fee_eur WHEN 'Hybrid' THEN min_fee_eur END"
    zero_amount = "CAST(0 AS DECIMAL(38, 4))"
    charge_columns = column_map(
        month_hammer=zero_amount,
        month_hammer_eur=zero_amount,
        fee_eur=f"CAST({fee_expr} AS DECIMAL(38, 2))",
    )
    return (
        anti_join(billable_months, fees, HOUSE_MONTH_KEY)
        .join(house_names, "house_id", "left")
        .join(pricing, "house_id", "left")
        .withColumns(charge_columns)
        .selectExpr(*FEE_COLUMNS)
    )


def compute_focus_metrics(
    monthly_clicks: DataFrame,
    registrations: DataFrame,
    bids: DataFrame,
    wins: DataFrame,
    increments: DataFrame,
    traffic: TrafficSources,
) -> DataFrame:
    """Aggregate focus-source metrics per house and month. Bids and wins are counted in the sale month."""
    group_columns = ["house_id", *aliased_columns(report_month="sale_month")]
    is_focus_bidder = is_focus("bidder_source", traffic)
    increment_totals = increments.groupBy(*group_columns).agg(
        money_sum("price_increment_eur").alias("price_increment_eur")
    )
    bidder_counts = bids.groupBy(*group_columns).agg(
        count_distinct(when(is_focus_bidder, col("user_id"))).alias("bidders")
    )
    winner_metrics = (
        wins.filter(is_focus_bidder & expr(IS_WIN))
        .groupBy(*group_columns)
        .agg(
            *aliased_columns(
                focus_hammer_eur=money_sum("hammer_price_eur"),
                winners="count(DISTINCT user_id)",
            )
        )
    )
    registration_counts = (
        registrations.filter(is_focus("traffic_source", traffic))
        .groupBy("house_id", month_of("event_ts").alias("report_month"))
        .agg(*aliased_columns(registrations="count(session_id)"))
    )
    click_counts = monthly_clicks.selectExpr(
        "house_id", "click_month AS report_month", "clicks"
    )
    metrics = union_and_sum(
        HOUSE_MONTH_KEY,
        increment_totals,
        bidder_counts,
        winner_metrics,
        registration_counts,
        click_counts,
    )
    return metrics.selectExpr(*HOUSE_MONTH_KEY, *FOCUS_METRICS)


def value_tiers(
    billed_months: DataFrame,
    increments: DataFrame,
    excluded_months: Sequence[str],
    thresholds: ValueTiers,
) -> DataFrame:
    """Classify each billed house as High, Mid or Low by its total euro price increment in the reported months."""
    increment_totals = (
        filter_reported_months(increments, excluded_months)
        .groupBy("house_id")
        .agg(money_sum("price_increment_eur").alias("raised"))
    )
    total = zeroifnull("raised")
    houses = (
        billed_months.select("house_id")
        .distinct()
        .join(increment_totals, "house_id", "left")
    )
    return houses.select(
        "house_id",
        *aliased_columns(
            year_increment_eur=total, value_tier=_value_tier(total, thresholds)
        ),
    )


def build_report(
    fees: DataFrame,
    gaps: DataFrame,
    metrics: DataFrame,
    excluded_months: Sequence[str],
    thresholds: ValueTiers,
) -> DataFrame:
    """Return every billed month with its focus metrics and house value tier. Months without sales are zero-filled."""
    reported_increment = when(
        not_in_months("report_month", excluded_months), col("price_increment_eur")
    )
    total = F.sum(reported_increment.otherwise(0)).over(Window.partitionBy("house_id"))
    return (
        union_by_name(fees.join(metrics, HOUSE_MONTH_KEY, "left"), gaps)
        .selectExpr(
            *FEE_COLUMNS, *(f"coalesce({name}, 0) AS {name}" for name in FOCUS_METRICS)
        )
        .withColumn("value_tier", _value_tier(total, thresholds))
    )


def _value_tier(total: Column, thresholds: ValueTiers) -> Column:
    return (
        when(total >= thresholds.high_from, "High")
        .when(total >= thresholds.mid_from, "Mid")
        .otherwise("Low")
    )
