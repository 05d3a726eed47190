"""Processed-layer jobs, including intermediate steps for tracing how a result was derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidtrail.operators import attribution, listings, matching, wins
from bidtrail.plans import processed, raw
from bidtrail.plans.run import Inputs, Run
from bidtrail.settings import DEFAULTS, Settings


def latest_listings(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest listing per lot, as used by attribution when `latest_listing_only` is set."""
    return listings.get_latest_per_lot(
        Run(spark, inputs, settings).rows(raw.combine_listings)
    )


def lots_with_tracked_bids(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the lots that were sold or bid on in a tracked session, with one row per tracked bid."""
    return Run(spark, inputs, settings).store(processed.lots_with_tracked_bids)


def match_tracked_bids(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each tracked bid to its entered bid, linking a traffic source to a user."""
    return (
        Run(spark, inputs, settings)
        .rows(processed.matched_bids)
        .select(*matching.MATCH_COLUMNS)
    )


def untracked_sale_bids(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the synthetic bids derived from recorded sales, which account for sales the tracker missed."""
    sale_bids_df = (
        Run(spark, inputs, settings)
        .rows(processed.identified_bids)
        .filter("url IS NULL")
    )
    return sale_bids_df.selectExpr("*", "true AS is_client").select(
        *matching.SALE_BID_COLUMNS
    )


def infer_user_source(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer each user's primary traffic source, used as the fallback for their bids with no source."""
    bids_df = Run(spark, inputs, settings).rows(processed.identified_bids)
    return attribution.infer_user_sources(
        bids_df, settings.traffic, settings.users_per_house
    )


def user_lot_first_source(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first-touch source per user and lot, with the number of bids attributed to the focus source."""
    bids_df = Run(spark, inputs, settings).shared(processed.identified_bids)
    return attribution.get_first_touch_sources(
        bids_df, settings.traffic, settings.users_per_house
    ).drop("assumed_source")


def attributed_bids(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the bid fact table: every known bid with its lot, user and attributed source."""
    return Run(spark, inputs, settings).store(processed.attributed_bids)


def mark_wins(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return bids on sold lots with all candidate wins flagged, before deduplication to one win per lot."""
    return wins.mark_wins(
        Run(spark, inputs, settings).shared(processed.attributed_bids)
    )


def reduce_wins(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return bids on sold lots after deduplicating wins and dropping implausible anonymous bids."""
    return wins.deduplicate_wins(
        Run(spark, inputs, settings).shared(processed.attributed_bids)
    )


def synthetic_wins(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the synthetic wins for lots that have tracked bids but no tracked winning bid."""
    return wins.build_synthetic_wins(
        Run(spark, inputs, settings).shared(processed.attributed_bids)
    )


def winning_bids(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write bids on sold lots, with one winning row per lot that holds the lot's commissions."""
    return Run(spark, inputs, settings).store(processed.winning_bids)
