"""Jobs that build the stored tables together or update them in place."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bidtrail.functions.expressions import aliased_columns
from bidtrail.operators import audits, sales
from bidtrail.operators.relational import union_and_sum
from bidtrail.plans import analytics, history, ingest, merges, processed, raw, refresh
from bidtrail.plans.refresh import CENTRAL_TABLES
from bidtrail.plans.run import Inputs, Run
from bidtrail.settings import DEFAULTS, Settings
from bidtrail.sources.databases import DatabaseSources

_TRACKER_EXTRACTS = [
    raw.extract_tracked_bids,
    raw.extract_registrations,
    raw.monthly_clicks,
]
_QUARTERS = (date(2025, 4, 1), date(2025, 7, 1), date(2025, 10, 1))


def full_refresh(
    spark: SparkSession,
    inputs: Inputs,
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
    from_ingested: bool = False,
) -> DataFrame:
    """Rebuild every stored table from the inputs and return the row count of each.

    Pass the `run_id` of an interrupted refresh to resume it, keeping its completed tables. With `from_ingested`, lots
    and entered bids are read from the target tables written by `ingest_all_houses` and `reload_house`. Otherwise,
    houses with database sources are ingested first, so that failed connections are retried.
    """
    run = Run(spark, inputs, settings)
    if from_ingested:
        ingest.use_ingested(run)
    from_databases = isinstance(inputs, DatabaseSources) and bool(inputs.houses)
    refresh.refresh(run, run_id, load_houses=from_databases and not from_ingested)
    return refresh.count_stored_rows(run, refresh.DATA_TABLES)


def ingest_and_refresh(
    spark: SparkSession,
    inputs: Inputs,
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
) -> DataFrame:
    """Ingest every listed house with retries, rebuild all tables, and return load totals per house.

    No tables are rebuilt if any house fails to load. Resumes like `full_refresh`.
    """
    run = Run(spark, inputs, settings)
    refresh.refresh(run, run_id, load_houses=True)
    raw_tables = [raw.extract_auction_lots, raw.extract_entered_bids]
    derived_tables = [
        processed.winning_bids,
        analytics.funnel_report,
        analytics.fee_report,
    ]
    return audits.compute_load_totals(
        ingest.failed_attempts(run), *map(run.rows, raw_tables + derived_tables)
    )


def restate_attribution(
    spark: SparkSession,
    inputs: Inputs,
    settings: Settings = DEFAULTS,
    cut_off: date = date(2025, 12, 1),
) -> DataFrame:
    """Apply late-arriving events to the stored bids, wins and increments, and list lots whose attribution changed.

    If the target has no increments yet, the baseline is built from the events that arrived before `cut_off`.
    """
    return history.restate(Run(spark, inputs, settings), cut_off)


def free_replaced_tables(
    spark: SparkSession,
    inputs: Inputs,
    settings: Settings = DEFAULTS,
    cut_offs: Sequence[date] = _QUARTERS,
    keep_versions: int = 2,
) -> DataFrame:
    """Rebuild the tracker extracts as of each cut-off and as of now, and list the retained versions.

    A version is deleted once `keep_versions` newer ones are complete. Only versions written by this job are deleted.
    """
    run = Run(spark, inputs, replace(settings, keep_versions=keep_versions))
    history.replay(run, _TRACKER_EXTRACTS, cut_offs)
    return history.list_stored_versions(run, _TRACKER_EXTRACTS)


def list_superseded_versions(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """List folders from earlier jobs that exceed `keep_versions` and are safe to delete. Deletes nothing."""
    return history.find_superseded_folders(Run(spark, inputs, settings))


def refresh_central_tables(
    spark: SparkSession,
    inputs: Inputs,
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild only the attributed bids, wins and increments, and return control totals per house.

    Resumes like `full_refresh`.
    """
    run = Run(spark, inputs, settings)
    refresh.refresh(run, run_id, only=CENTRAL_TABLES)
    return audits.compute_control_totals(*(run.rows(table) for table in CENTRAL_TABLES))


def ingest_all_houses(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest lots and bids for all listed houses, retrying failed connections, and return row counts per house."""
    run = Run(spark, inputs, settings)
    return sales.count_rows_per_house(run.store(raw.houses), *ingest.ingest_houses(run))


def extract_from_source_databases(
    spark: SparkSession, inputs: DatabaseSources, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract and store lots, bids and listings from the source databases, and return row counts per house."""
    run = Run(spark, inputs, settings)
    ingested_counts = sales.count_rows_per_house(
        run.store(raw.houses), *ingest.ingest_houses(run)
    )
    return union_and_sum(
        ["house_id"],
        ingested_counts,
        run.store(raw.extract_archive_listings).select(
            "house_id", *aliased_columns(archive_listing_rows="1")
        ),
        run.store(raw.extract_live_listings).select(
            "house_id", *aliased_columns(live_listing_rows="1")
        ),
    )


def reload_house(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS, *, house_id: int
) -> DataFrame:
    """Reload one house into the tables written by `ingest_all_houses`, and return bid totals for all houses."""
    return sales.compute_bid_control_totals(
        ingest.reload_house(Run(spark, inputs, settings), house_id)
    )


def retype_auction_lots(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the lots, then rewrite the table with prices cast to integers and charges to floating point."""
    run = Run(spark, inputs, settings)
    run.store(raw.extract_auction_lots)
    return run.warehouse.rewrite(
        raw.extract_auction_lots.name, sales.with_plain_numbers
    )


def merge_listing_stores(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one table with the latest version of each listing and the store that version came from."""
    return merges.merge_listing_stores(Run(spark, inputs, settings))


def merge_late_tracked_bids(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge pending incremental loads of the event log into the stored first bids."""
    return merges.merge_incremental_loads(Run(spark, inputs, settings))
