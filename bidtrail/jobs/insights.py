"""Ad hoc analysis jobs for traffic sources, prices and bidders. These jobs do not write tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidtrail.functions.times import not_in_months
from bidtrail.operators import (
    attribution,
    engagement,
    identity,
    journeys,
    reports,
    sales,
    tracking,
)
from bidtrail.operators.funnel import filter_reported_months
from bidtrail.operators.ranges import LotRanges
from bidtrail.plans import analytics, processed, raw
from bidtrail.plans.run import Inputs, Run
from bidtrail.settings import DEFAULTS, Settings


def category_segment_report(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the categories and price tiers in which focus source buyers account for the most sales value."""
    wins_df = Run(spark, inputs, settings).rows(analytics.winning_bids_with_price_tier)
    return reports.build_category_segments(
        filter_reported_months(wins_df, settings.excluded_months), settings.traffic
    )


def price_tier_source_mix(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how each traffic source's bidding is distributed across price tiers."""
    bids_df = Run(spark, inputs, settings).rows(analytics.bids_with_price_tier)
    return reports.build_source_mix(
        filter_reported_months(bids_df, settings.excluded_months)
    )


def price_formation_report(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare lots' increases over the opening price by whether focus bidders participated or won."""
    lots_df = Run(spark, inputs, settings).rows(analytics.lot_focus_increment)
    return reports.build_price_formation(
        filter_reported_months(lots_df, settings.excluded_months)
    )


def revenue_attribution_report(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the focus source's return per click and per euro of fees over the period, one row per house."""
    monthly_df = Run(spark, inputs, settings).rows(analytics.fee_report)
    return reports.build_revenue_attribution(
        monthly_df.filter(not_in_months("report_month", settings.excluded_months))
    )


def increment_by_method(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the price increment by calculation method: observed bids or opening price only."""
    lots_df = Run(spark, inputs, settings).rows(analytics.lot_focus_increment)
    return reports.build_increments_by_method(
        filter_reported_months(lots_df, settings.excluded_months)
    )


def top_increment_lots(
    spark: SparkSession,
    inputs: Inputs,
    settings: Settings = DEFAULTS,
    lots_per_house: int = 10,
) -> DataFrame:
    """Return each house's top lots by focus source price increment, as examples to share with the house."""
    lots_df = analytics.get_lot_increments(Run(spark, inputs, settings))
    return reports.build_top_increments(
        filter_reported_months(lots_df, settings.excluded_months), lots_per_house
    )


def underbidder_list(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the users who bid up prices at a house but never won a lot there."""
    run = Run(spark, inputs, settings)
    bids_df = run.shared(processed.attributed_bids)
    wins_df = run.rows(processed.winning_bids)
    return engagement.find_underbidders(
        bids_df, wins_df, settings.excluded_months, settings.traffic
    )


def bidder_activity_profile(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize activity per user and house from the houses' records, which are independent of the tracker."""
    run = Run(spark, inputs, settings)
    return engagement.build_bidder_profiles(
        run.read("entered_bids"), run.read("lot_wins")
    )


def registration_to_bid_conversion(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute registration-to-bid conversion and time to first bid for each traffic source."""
    run = Run(spark, inputs, settings)
    return engagement.compute_registration_conversion(
        run.rows(raw.extract_registrations), run.rows(raw.placed_bids)
    )


def lot_click_performance(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each lot's portal clicks alongside its auction outcome."""
    run = Run(spark, inputs, settings)
    clicks_df = tracking.with_house_id(
        run.read("tracking_clicks"), run.for_lookup(raw.houses), settings.aliases
    )
    return engagement.count_lot_clicks(
        run.rows(raw.extract_auction_lots), processed.get_recorded_bids(run), clicks_df
    )


def lot_bidding_summary(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize bidding competition per lot from the house's bid records."""
    return engagement.summarize_bidding(
        Run(spark, inputs, settings).read("entered_bids")
    )


def bidder_identity_clusters(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster accounts that share browsers, so a household can be counted as one bidder."""
    _require_common_users(settings)
    matches_df = Run(spark, inputs, settings).rows(processed.matched_bids)
    return identity.cluster_linked_users(
        identity.get_browser_visits(matches_df).checkpoint(),
        settings.max_users_per_browser,
    )


def source_by_linked_bidders(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer missing user traffic sources from the nearest account linked through shared browsers."""
    _require_common_users(settings)
    bids_df = Run(spark, inputs, settings).shared(processed.identified_bids)
    visits_df = identity.get_browser_visits(bids_df).checkpoint()
    known_sources_df = attribution.infer_user_sources(
        bids_df, settings.traffic
    ).checkpoint()
    return identity.infer_sources_from_linked_users(
        visits_df, known_sources_df, settings.max_users_per_browser
    )


def bidder_cohort_retention(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention and subsequent purchases for monthly cohorts of new bidders, by traffic source."""
    run = Run(spark, inputs, settings)
    bids_df = run.shared(processed.identified_bids)
    wins_df = run.rows(processed.winning_bids)
    user_sources_df = attribution.infer_user_sources(
        bids_df, settings.traffic, settings.users_per_house
    )
    # A task holds each (user, month) in its bids in memory, so give it one lot range regardless of data volume.
    recorded_df = run.read_for_period("entered_bids")
    lots_df = run.rows(raw.period_lots)
    entered_df = sales.get_bids_on_lots(
        recorded_df,
        lots_df,
        LotRanges(recorded_df, run.shared(raw.extract_auction_lots)),
    )
    return journeys.cohort_retention(
        entered_df, wins_df, user_sources_df, settings.period.months()
    )


def multi_touch_attribution(
    spark: SparkSession,
    inputs: Inputs,
    settings: Settings = DEFAULTS,
    lookback_days: int = 30,
) -> DataFrame:
    """Attribute each sale to its winner's recent traffic sources using first-touch, last-touch and linear models."""
    _require_common_users(settings)
    run = Run(spark, inputs, settings)
    wins_df = filter_reported_months(
        run.rows(processed.winning_bids), settings.excluded_months
    )
    visits_df = identity.get_browser_visits(run.shared(processed.identified_bids))
    eligible_visits_df = identity.filter_visits_by_user_count(
        visits_df, settings.max_users_per_browser
    )
    return journeys.compute_touch_attribution(
        wins_df,
        journeys.touches(run.read("tracking_events"), eligible_visits_df),
        lookback_days,
    )


def _require_common_users(settings: Settings) -> None:
    if settings.users_per_house:
        raise ValueError(
            "a browser spans houses, so this job cannot run with users_per_house"
        )
