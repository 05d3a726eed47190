"""Point-in-time snapshots of stored tables by tracker load date, and restatements for late-arriving events."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from bidtrail.functions.expressions import aliased_columns
from bidtrail.operators import increments
from bidtrail.operators.relational import create_df_from_json, union_by_name
from bidtrail.plans import analytics, processed, raw
from bidtrail.plans.refresh import CENTRAL_TABLES, refresh
from bidtrail.plans.run import Run, Table
from bidtrail.session import run_in_parallel

# Input tables that the central tables depend on.
CENTRAL_INPUTS = (
    "houses",
    "currency_rates",
    "categories",
    "auctions",
    "inventory",
    "lot_wins",
    "bid_audit",
    "entered_bids",
    "listings",
    "tracking_events",
)


def restate(run: Run, cutoff_date: date) -> DataFrame:
    """Refresh the central tables from the event log and return the lots whose published increment changed.

    If the target has no published increments, the tables are first built as of `cutoff_date`. A late-arriving event
    can change its user's source on any lot as well as the global tier thresholds, so the tables are fully rebuilt.
    Each is tagged with a fingerprint of the input files. If the fingerprint and settings are unchanged, only the
    tables left incomplete by an interrupted restatement are written.
    """
    table_name = analytics.lot_focus_increment.name
    if not run.warehouse.find(table_name):
        snapshot_run = run.as_of(cutoff_date)
        unaffected_tables = (raw.extract_auction_lots, processed.lot_listings)
        for table, df in zip(unaffected_tables, run.all_shared(*unaffected_tables)):
            snapshot_run.adopt(table, df)
        refresh(snapshot_run, only=CENTRAL_TABLES)
    # Checkpoint the published version, since its files may be deleted as soon as it is replaced.
    published = (
        run.warehouse.read(table_name)
        .select(*increments.PUBLISHED_COLUMNS)
        .checkpoint()
    )
    refresh(run, run.sources.fingerprint(CENTRAL_INPUTS), only=CENTRAL_TABLES)
    return increments.diff_increments(published, run.warehouse.read(table_name))


def replay(run: Run, tables: Sequence[Table], cutoff_dates: Sequence[date]) -> None:
    """Write the tables as of each cutoff date and then as of now, tagging each version with a `run_number`."""
    for run_number, cutoff_date in enumerate(
        [*cutoff_dates, run.settings.loaded_before], start=1
    ):
        snapshot_run = run.as_of(cutoff_date)
        run_in_parallel(
            run.spark,
            lambda table: snapshot_run.store(table, run_number=run_number),
            tables,
        )


def list_stored_versions(run: Run, tables: Sequence[Table]) -> DataFrame:
    """List every committed version of the tables, with row counts read from storage."""
    counts = (
        version.read().agg(
            *aliased_columns(
                table_name=lit(table.name),
                run_number=lit(version.notes.get("run_number")).cast("int"),
                row_count="count(*)",
                is_current=lit(index == 0),
            )
        )
        for table in tables
        for index, version in enumerate(run.warehouse.versions(table.name))
    )
    return union_by_name(*counts)


def find_superseded_folders(run: Run) -> DataFrame:
    """List the version folders in the target that no retained version references, with their sizes."""
    root = run.warehouse.root
    json_records = [
        json.dumps(
            {
                "table_name": name,
                "path": folder.path,
                "bytes": folder.parent.size_of(folder.name),
            }
        )
        for name in root.names()
        for folder in run.warehouse.superseded(name)
    ]
    return create_df_from_json(
        run.spark,
        json_records,
        StructType.fromDDL("table_name STRING, path STRING, bytes BIGINT"),
    )
