"""Streaming jobs that process the logs incrementally.

Each job processes the files that arrived since its last run with the same target and returns its output table.
If `stream.interval` is set, the job keeps running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidtrail.plans.run import Inputs, Run
from bidtrail.settings import DEFAULTS, Settings
from bidtrail.streaming import intake, matches, summaries


def stream_tracking_ingest(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest each bid and registration event once, or reject it with a reason, and return stored row counts."""
    return intake.start_intake_stream(Run(spark, inputs, settings)).result()


def stream_monthly_clicks(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update monthly click counts. Late-arriving clicks count towards their event month."""
    return summaries.start_clicks_stream(Run(spark, inputs, settings)).result()


def stream_daily_registrations(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update registration counts per house, day and source, ignoring duplicate deliveries."""
    return summaries.start_registrations_stream(Run(spark, inputs, settings)).result()


def stream_first_tracked_bids(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the earliest event for each tracked bid, by event time rather than arrival time."""
    return summaries.start_first_bids_stream(Run(spark, inputs, settings)).result()


def stream_strict_matches(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match tracked bids to entered bids as soon as both have arrived."""
    return matches.start_matches_stream(Run(spark, inputs, settings)).result()


def stream_lot_focus_state(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each lot's state: highest bid, leading bidder's source and focus source participation."""
    return summaries.start_lots_stream(Run(spark, inputs, settings)).result()


def stream_session_source(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each session's primary traffic source, the fallback for its events with no source."""
    return summaries.start_sessions_stream(Run(spark, inputs, settings)).result()


def stream_tracking_gaps(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the list of tracker outages. Late-arriving events shorten or close the gaps."""
    return summaries.start_gaps_stream(Run(spark, inputs, settings)).result()
