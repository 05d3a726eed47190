"""Jobs for approximate aggregations, model predictions and effect estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidtrail.models import categories, effects, prices, sessions
from bidtrail.operators import listings, sketches
from bidtrail.operators.funnel import filter_reported_months
from bidtrail.plans import analytics, processed, raw
from bidtrail.plans.run import Inputs, Run
from bidtrail.settings import DEFAULTS, Settings


def approx_distinct_bidders(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct bidders per house and month. Unlike the funnel's, these totals do not double-count."""
    return sketches.estimate_distinct_bidders(
        Run(spark, inputs, settings).read("entered_bids")
    )


def approx_hammer_quantiles(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate price tier thresholds per house and category, for use when the global ones are too coarse."""
    run = Run(spark, inputs, settings)
    return sketches.estimate_hammer_quantiles(
        run.read("inventory"), run.read("lot_wins")
    )


def approx_top_clicked_pages(
    spark: SparkSession,
    inputs: Inputs,
    settings: Settings = DEFAULTS,
    min_share: float = 0.001,
) -> DataFrame:
    """Find the pages with at least `min_share` of the portal's clicks, without counting every page."""
    return sketches.find_frequent_pages(
        Run(spark, inputs, settings).read("tracking_clicks"), min_share
    )


def session_source_model(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that each bidding session came from the focus source, to impute missing sources."""
    events_df = Run(spark, inputs, settings).read("tracking_events")
    return sessions.score_sessions(
        events_df, settings.traffic, settings.session_features
    )


def listing_category_model(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict a category for every listing with a title, so reports can include uncategorized listings."""
    run = Run(spark, inputs, settings)
    latest_listings_df = listings.get_latest_versions(run.read("listings"))
    return categories.predict_categories(
        latest_listings_df, run.for_lookup(raw.categories)
    )


def hammer_price_model(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each sold lot's hammer price as a baseline for detecting outliers."""
    run = Run(spark, inputs, settings)
    return prices.predict_prices(
        *map(run.read, ["inventory", "lot_wins", "bid_audit", "entered_bids"])
    )


def focus_price_effect(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the price premium on lots with a focus bidder, controlling for house and opening price.

    The estimate does not establish causation.
    """
    lots_df = analytics.get_lot_increments(Run(spark, inputs, settings))
    return effects.estimate_price_effect(
        filter_reported_months(lots_df, settings.excluded_months)
    )


def focus_causal_lift(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the focus source's causal lift in hammer value per house, with a 95% confidence interval."""
    run = Run(spark, inputs, settings)
    lots_df = filter_reported_months(
        run.shared(raw.extract_auction_lots), settings.excluded_months
    )
    entered_df = processed.get_recorded_bids(run)
    attributed_df = run.shared(processed.attributed_bids)
    return effects.estimate_causal_lift(
        effects.lots_with_rivals(lots_df, entered_df, attributed_df, settings.traffic)
    )


def study_causal_lift(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the `focus_causal_lift` estimator on the study lots, for validation against a known effect."""
    lots_df = Run(spark, inputs, settings).read("study_lots")
    features = (
        "category_id AS category",
        "focus_bidders > 0 AS has_focus",
        "rival_bidders AS rivals",
    )
    return effects.estimate_causal_lift(
        lots_df.selectExpr("house_id", "hammer_price", "initial_price", *features)
    )
