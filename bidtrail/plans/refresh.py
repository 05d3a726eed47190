"""Full refresh of the stored tables, with support for resuming an interrupted run."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from bidtrail.operators.relational import union_by_name
from bidtrail.plans import analytics, ingest, processed, raw
from bidtrail.plans.run import Run, Table
from bidtrail.session import run_in_parallel

log = logging.getLogger(__name__)

# Stored tables and their dependencies, in topological order. Lookup tables are stored too, so that every
# downstream table sees the same snapshot even if a new file is uploaded mid-run.
DEPENDENCIES: dict[Table, list[Table]] = {
    raw.houses: [],
    raw.currency_rates: [],
    raw.house_pricing: [raw.currency_rates],
    raw.correct_bid_currency: [raw.houses],
    raw.extract_archive_listings: [raw.houses],
    raw.extract_live_listings: [raw.houses],
    raw.extract_auction_lots: [],
    raw.extract_entered_bids: [],
    raw.extract_registrations: [raw.houses],
    raw.monthly_clicks: [raw.houses],
    raw.combine_listings: [raw.extract_archive_listings, raw.extract_live_listings],
    raw.clean_tracked_bids: [raw.correct_bid_currency, raw.combine_listings],
    processed.lots_with_tracked_bids: [
        raw.clean_tracked_bids,
        raw.extract_auction_lots,
    ],
    processed.attributed_bids: [
        raw.clean_tracked_bids,
        raw.extract_auction_lots,
        raw.extract_entered_bids,
        raw.currency_rates,
    ],
    processed.winning_bids: [processed.attributed_bids],
    analytics.lot_price_tiers: [processed.attributed_bids],
    analytics.bids_with_price_tier: [analytics.lot_price_tiers],
    analytics.winning_bids_with_price_tier: [
        processed.winning_bids,
        analytics.lot_price_tiers,
    ],
    analytics.lot_focus_increment: [processed.winning_bids, analytics.lot_price_tiers],
    analytics.funnel_stats: [
        analytics.lot_focus_increment,
        raw.extract_registrations,
        raw.monthly_clicks,
    ],
    analytics.fee_report: [
        analytics.lot_focus_increment,
        raw.extract_registrations,
        raw.monthly_clicks,
        raw.house_pricing,
    ],
    analytics.funnel_long: [analytics.funnel_stats],
    analytics.funnel_report: [analytics.funnel_long],
}
DATA_TABLES = [table for table in DEPENDENCIES if not table.bounded_by]
CENTRAL_TABLES = [
    processed.attributed_bids,
    processed.winning_bids,
    analytics.lot_focus_increment,
]


class RefreshFailed(RuntimeError):
    """Raised when a table fails to build. Its upstream tables are complete, and no table starts after the failure."""

    def __init__(self, table_name: str, run_id: str):
        super().__init__(
            f"the refresh failed at {table_name}; start it again with run id {run_id} to resume"
        )
        self.table = table_name
        self.run_id = run_id


def refresh(
    run: Run,
    run_id: str | None = None,
    only: Sequence[Table] | None = None,
    load_houses: bool = False,
) -> None:
    """Write all tables, or those in `only`, each as soon as its upstream tables are complete.

    With `load_houses`, lots and entered bids are ingested first, with retries. Each table is tagged with the run ID
    and settings digest on commit. Rerunning with the same run ID and settings skips the completed tables and
    resumes with the missing ones.
    """
    run_id = run_id or uuid.uuid4().hex
    run_metadata = {"run_id": run_id, "settings": run.settings.digest()}
    log.info("refresh %s into %s", run_id, run.warehouse.root.path)
    done_events = {
        table: Event() for table in DEPENDENCIES if only is None or table in only
    }
    rebuilt_tables: set[Table] = set()
    failure_event = Event()

    def matches_run_metadata(name: str) -> bool:
        stored_table = run.warehouse.find(name)
        return stored_table is not None and all(
            stored_table.notes.get(key) == value for key, value in run_metadata.items()
        )

    def reuse_or_rebuild(table: Table, upstream_tables: set[Table]) -> None:
        # If an upstream table was rebuilt, this table is stale even when its run metadata matches.
        if not upstream_tables & rebuilt_tables and matches_run_metadata(table.name):
            run.adopt(table, run.warehouse.read(table.name))
            log.info("kept %s", table.name)
        else:
            run.store(table, **run_metadata)
            rebuilt_tables.add(table)
            log.info("stored %s", table.name)

    def refresh_table(table: Table) -> None:
        upstream_tables = _get_upstream_tables(table) & done_events.keys()
        try:
            if (
                all(done_events[upstream].wait() for upstream in upstream_tables)
                and not failure_event.is_set()
            ):
                reuse_or_rebuild(table, upstream_tables)
        except Exception as error:
            failure_event.set()
            raise RefreshFailed(table.name, run_id) from error
        finally:
            done_events[table].set()

    if load_houses:
        if not matches_run_metadata(ingest.LOTS.name):
            ingest.ingest_houses(run, **run_metadata)
        ingest.use_ingested(run)
    run_in_parallel(run.spark, refresh_table, done_events)


def _get_upstream_tables(table: Table) -> set[Table]:
    return {
        upstream
        for dependency in DEPENDENCIES[table]
        for upstream in (dependency, *_get_upstream_tables(dependency))
    }


def count_stored_rows(run: Run, tables: Sequence[Table]) -> DataFrame:
    """Return the row count of each stored table, read from its files."""
    counts = (
        run.warehouse.read(table.name).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in tables
    )
    return union_by_name(*counts)
