"""Jobs that load the inputs into the raw layer. Each overwrites its output table and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidtrail.operators import tracking
from bidtrail.plans import raw
from bidtrail.plans.run import Inputs, Run
from bidtrail.settings import DEFAULTS, Settings


def load_houses(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the uploaded house list, which provides house names and determines which houses other jobs process."""
    return Run(spark, inputs, settings).store(raw.houses)


def load_currency_rates(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the uploaded exchange rates, excluding currencies with conflicting rates."""
    return Run(spark, inputs, settings).store(raw.currency_rates)


def load_house_pricing(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the uploaded fee terms, and convert minimum and fixed fees so that houses can be compared."""
    return Run(spark, inputs, settings).store(raw.house_pricing)


def extract_auction_lots(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the period's sold and unsold lots with their category, opening price, outcome and charges."""
    return Run(spark, inputs, settings).store(raw.extract_auction_lots)


def extract_entered_bids(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the houses' bid records for the period's lots. These are the only source of bidder identity."""
    return Run(spark, inputs, settings).store(raw.extract_entered_bids)


def extract_archive_listings(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the houses' listings from the portal's legacy store for the period before the migration."""
    return Run(spark, inputs, settings).store(raw.extract_archive_listings)


def extract_live_listings(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the houses' listings from the portal's current store for the period since the migration."""
    return Run(spark, inputs, settings).store(raw.extract_live_listings)


def combine_listings(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the archive and live listings into one table, used to look up each lot's portal category."""
    return Run(spark, inputs, settings).store(raw.combine_listings)


def extract_tracked_bids(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract placed bids from the event log, resolving each bid's lot from its URL or label."""
    return Run(spark, inputs, settings).store(raw.extract_tracked_bids)


def correct_bid_currency(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correct the stored tracked bids for houses known to report the wrong currency.

    Rewrites the tables produced by a refresh and by `extract_tracked_bids`, whichever exist. The event log is
    read only if the target has neither.
    """
    run = Run(spark, inputs, settings)
    corrected_dfs = [
        run.warehouse.rewrite(
            table.name,
            lambda df: tracking.correct_currency(df, settings.currency_corrections),
        )
        for table in (raw.correct_bid_currency, raw.extract_tracked_bids)
        if run.warehouse.find(table.name)
    ]
    return corrected_dfs[0] if corrected_dfs else run.store(raw.correct_bid_currency)


def clean_tracked_bids(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate tracked bids, keeping the earliest event for each, and add house name and portal category."""
    return Run(spark, inputs, settings).store(raw.clean_tracked_bids)


def extract_registrations(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract completed registrations, the funnel stage between click and bid, from the event log."""
    return Run(spark, inputs, settings).store(raw.extract_registrations)


def monthly_clicks(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the portal's referral clicks by house and event month."""
    return Run(spark, inputs, settings).store(raw.monthly_clicks)
