"""Data quality jobs that assess the reliability of the inputs and downstream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidtrail.operators import audits
from bidtrail.plans import processed, raw
from bidtrail.plans.run import Inputs, Run
from bidtrail.settings import DEFAULTS, Settings


def resolve_tracking_houses(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report traffic by tracker program and resolved house. High unmatched volume indicates a missing alias."""
    run = Run(spark, inputs, settings)
    log_dfs = run.read("tracking_events"), run.read("tracking_clicks")
    return audits.audit_program_traffic(
        *log_dfs, run.for_lookup(raw.houses), settings.aliases
    )


def tracked_bid_intake_audit(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the outcomes of all bid events during tracked bid extraction."""
    run = Run(spark, inputs, settings)
    return audits.audit_bid_intake(
        run.read("tracking_events"),
        run.for_lookup(raw.houses),
        settings.aliases,
        settings.tracked_bid_period,
    )


def source_integrity_audit(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report integrity issues in each house's database that cause the extracts to drop or misread rows."""
    run = Run(spark, inputs, settings)
    source_dfs = map(run.read, ["auctions", "inventory", "lot_wins", "entered_bids"])
    return audits.audit_source_integrity(run.for_lookup(raw.categories), *source_dfs)


def tracking_coverage_by_month(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the tracker's bid coverage per house and month, to help configure `excluded_months`."""
    run = Run(spark, inputs, settings)
    return audits.audit_tracking_coverage(
        run.rows(raw.extract_entered_bids), run.rows(processed.matched_bids)
    )


def match_quality_report(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each house's clock skew and how reliably its tracked bids were matched to users."""
    return audits.audit_match_quality(
        Run(spark, inputs, settings).rows(processed.matched_bids)
    )


def sales_reconciliation(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the houses' recorded sales with the winning bids table, identifying sales missing from it."""
    run = Run(spark, inputs, settings)
    return audits.sales_reconciliation(
        run.rows(raw.extract_auction_lots), run.rows(processed.winning_bids)
    )


def currency_audit(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each house's bid currencies.

    Multiple currencies duplicate a house's untracked sales. A currency with no rate has null euro amounts.
    """
    run = Run(spark, inputs, settings)
    bids_df = run.rows(raw.placed_bids)
    rates_df = run.for_lookup(raw.currency_rates)
    return audits.audit_currencies(bids_df, settings.currency_corrections, rates_df)


def cross_house_id_overlap(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the user and lot IDs each house shares with other houses, to help configure `users_per_house`."""
    return audits.audit_id_overlap(Run(spark, inputs, settings).read("entered_bids"))


def listing_coverage(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each house's lots that were listed on the portal, and those listed more than once."""
    run = Run(spark, inputs, settings)
    return audits.listing_coverage(
        run.rows(raw.period_lots), run.rows(raw.combine_listings)
    )
