"""Analytics-layer jobs for price tiers, price increments, funnel metrics and fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidtrail.operators import funnel
from bidtrail.plans import analytics, processed
from bidtrail.plans.run import Inputs, Run
from bidtrail.settings import DEFAULTS, Settings


def lot_price_tiers(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each lot's price tier (Low, Mid or High), using exact price percentiles across all lots."""
    return (
        Run(spark, inputs, settings)
        .store(analytics.lot_price_tiers)
        .orderBy("lot_id", "house_id")
    )


def lot_price_tiers_approx(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each lot's price tier, using approximate percentiles computed in a single pass."""
    return Run(spark, inputs, settings).store(analytics.lot_price_tiers_approx)


def bids_with_price_tier(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every attributed bid with its lot's price tier, so dashboards can slice bids by price."""
    return Run(spark, inputs, settings).store(analytics.bids_with_price_tier)


def winning_bids_with_price_tier(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write bids on sold lots with the lot's price tier, so dashboards can slice wins by price."""
    return Run(spark, inputs, settings).store(analytics.winning_bids_with_price_tier)


def lot_focus_increment(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each sold lot's price increment from the first focus bidder's entry to their last bid."""
    return Run(spark, inputs, settings).store(analytics.lot_focus_increment)


def funnel_bidder_metrics(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the funnel's bidder metrics: bids, bidders, non-winning bidders and multi-lot bidders."""
    run = Run(spark, inputs, settings)
    bids_df = run.shared(processed.attributed_bids)
    return funnel.compute_bidder_metrics(
        bids_df, run.rows(processed.winning_bids), settings.excluded_months
    )


def funnel_winner_metrics(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the funnel's winner metrics: winners, amount paid and price increment on the lots won."""
    run = Run(spark, inputs, settings)
    wins_df = processed.get_reusable_outcomes(run)
    return funnel.compute_winner_metrics(
        wins_df, analytics.get_lot_increments(run), settings.excluded_months
    )


def funnel_by_source(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute all funnel metrics per house and traffic source, without totals."""
    return Run(spark, inputs, settings).rows(analytics.funnel_by_source)


def funnel_stats(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the funnel in wide format (one column per metric), with house, source and grand totals."""
    return Run(spark, inputs, settings).store(analytics.funnel_stats)


def funnel_long(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the funnel in long format (one row per metric) for charting tools."""
    return Run(spark, inputs, settings).store(analytics.funnel_long)


def funnel_report(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the funnel with the focus source's shares and conversion rates, and return it sorted for display."""
    report_df = Run(spark, inputs, settings).store(analytics.funnel_report)
    return funnel.sort_report(report_df, settings.traffic)


def monthly_fee(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each house's platform fee for each month with sales, according to its pricing terms."""
    return Run(spark, inputs, settings).rows(analytics.monthly_fee)


def fee_calendar_gaps(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute house fees for months without sales, which would otherwise be missing from the report."""
    return Run(spark, inputs, settings).rows(analytics.fee_calendar_gaps)


def monthly_focus_metrics(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the focus source's clicks, registrations, bidders, winners and amounts by house and month."""
    return Run(spark, inputs, settings).rows(analytics.monthly_focus_metrics)


def house_value_tier(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each house as High, Mid or Low by the focus source's price increment over the period."""
    return Run(spark, inputs, settings).rows(analytics.house_value_tier)


def fee_report(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the fees paid and the focus source's metrics per house and billed month."""
    return (
        Run(spark, inputs, settings)
        .store(analytics.fee_report)
        .orderBy("house_id", "report_month")
    )
