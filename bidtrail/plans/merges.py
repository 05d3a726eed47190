"""Incremental merges and upserts into stored tables."""

from __future__ import annotations

import logging
from dataclasses import replace
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from bidtrail.operators import listings, tracking
from bidtrail.operators.columns import LOT_KEY
from bidtrail.operators.relational import union_by_name
from bidtrail.plans import raw
from bidtrail.plans.run import Run
from bidtrail.session import run_in_parallel
from bidtrail.sources.warehouse import StoredTable, TableSpec, key_bucket_expr

log = logging.getLogger(__name__)

MERGED_LISTINGS = TableSpec(
    "merged_listings", "The newest version of every listing in any portal store."
)
# Settings that the merged bids depend on.
_BID_SETTINGS = (
    "aliases",
    "tracked_bid_period",
    "loaded_before",
    "currency_corrections",
    "key_buckets",
)


def merge_listing_stores(run: Run) -> DataFrame:
    """Initialize the merged listings table from the archive, then upsert rows from the other stores."""
    all_listings = run.read("listings")
    run.warehouse.replace(
        MERGED_LISTINGS,
        listings.get_latest_versions(all_listings.filter("store = 'archive'")),
    )
    updates = all_listings.filter("store <> 'archive'")
    return run.warehouse.rewrite(
        MERGED_LISTINGS.name, lambda existing: listings.upsert(existing, updates)
    )


def lot_bucket_expr(run: Run) -> str:
    """Return the partition expression for tables that are updated by lot key."""
    return key_bucket_expr(run.settings.key_buckets, "house_id", ranges_of="lot_id")


class _MergeTables(NamedTuple):
    """The first-bid table and the state needed to update it: candidate bids and the label-to-lot mapping."""

    first_bids: StoredTable
    candidates: StoredTable
    labels: StoredTable


def merge_incremental_loads(run: Run) -> DataFrame:
    """Merge new events into the first-bid table, in one batch per calendar quarter of `load_date`, oldest first.

    Table metadata records the merged load dates and their row counts, so a restart resumes after the last merge and
    a date whose count changed is reprocessed. It also records the settings and houses; changing those forces a rebuild.
    """
    events = run.read("tracking_events")
    house_ids = sorted(row.house_id for row in run.rows(raw.houses).collect())
    merge_config = {"houses": house_ids} | {
        name: repr(getattr(run.settings, name)) for name in _BID_SETTINGS
    }

    def extract_bids(events_df: DataFrame) -> DataFrame:
        bids = tracking.correct_currency(
            raw.extract_run_bids(run, events_df), run.settings.currency_corrections
        )
        return bids.withColumn("by_label", isnull("lot_id"))

    empty_tables = _create_empty_tables(run, extract_bids(events))
    tables = _MergeTables(
        *(run.warehouse.find(table.spec.name) for table in empty_tables)
    )
    if not all(table and table.notes.get("basis") == merge_config for table in tables):
        tables = empty_tables
    merged_counts = dict(tables.labels.notes.get("deliveries", {}))

    source_counts = dict(events.groupBy("load_date").count().collect())
    pending_dates = [
        day
        for day in sorted(source_counts)
        if merged_counts.get(str(day)) != source_counts[day]
    ]
    quarters = [
        list(load_dates)
        for _, load_dates in groupby(
            pending_dates, lambda day: (day.year, (day.month - 1) // 3)
        )
    ]
    if tables is empty_tables and not quarters:
        quarters = [[]]
    for load_dates in quarters:
        merged_counts |= {str(day): source_counts[day] for day in load_dates}
        batch = extract_bids(events.filter(col("load_date").isin(load_dates)))
        tables = _merge_batch(
            run,
            tables,
            batch.checkpoint(),
            basis=merge_config,
            deliveries=merged_counts,
        )
        log.info(
            "merged %d days of deliveries, %d in all",
            len(load_dates),
            len(merged_counts),
        )
    return tables.first_bids.read()


def _merge_batch(
    run: Run, tables: _MergeTables, batch: DataFrame, **metadata: Any
) -> _MergeTables:
    """Rewrite the partitions holding the batch's lots and the lots that its labels previously mapped to.

    The labels table is committed last, so a retry before that commit selects the same partitions and is idempotent.
    """
    existing_labels = tables.labels.read(tables.labels.spec.partitions_of(batch))
    label_updates = tracking.compute_label_updates(existing_labels, batch).checkpoint()
    previous_lots = label_updates.filter("NOT are_new").selectExpr(
        "former_lot_id AS lot_id", "house_id"
    )
    affected_lots = union_by_name(
        batch.filter("NOT by_label").select(*LOT_KEY),
        label_updates.select(*LOT_KEY),
        previous_lots,
    )
    affected_partitions = tables.candidates.spec.partitions_of(affected_lots)
    combined_bids = tracking.apply_label_updates(
        union_by_name(tables.candidates.read(affected_partitions), batch), label_updates
    )
    candidate_bids = tracking.first_bid_candidates(combined_bids).checkpoint()
    with (
        run.warehouse.amended(tables.labels, **metadata) as labels,
        run.warehouse.amended(tables.first_bids, **metadata) as first_bids,
        run.warehouse.amended(tables.candidates, **metadata) as candidates,
    ):
        writes = [
            (candidates, candidate_bids, affected_partitions),
            (
                first_bids,
                tracking.first_bids(candidate_bids.drop("by_label")),
                affected_partitions,
            ),
            (
                labels,
                tracking.map_labels_to_lots(
                    union_by_name(existing_labels, label_updates)
                ),
                [],
            ),
        ]
        run_in_parallel(
            run.spark, lambda args: StoredTable.replace_partitions(*args), writes
        )
    return _MergeTables(first_bids, candidates, labels)


def _create_empty_tables(run: Run, bids: DataFrame) -> _MergeTables:
    """Create the initial merge tables, with no partitions and without writing to storage."""
    first_bids_spec = replace(
        raw.first_tracked_bids.spec, partition_by=lot_bucket_expr(run)
    )
    candidates_spec = replace(
        first_bids_spec,
        name="first_bid_candidates",
        description="The bids that are or may yet be first.",
    )
    label_bucket_expr = key_bucket_expr(run.settings.key_buckets, *tracking.LABEL_KEY)
    labels_spec = TableSpec(
        "bid_labels",
        "The lot that each house's bid label stands for.",
        partition_by=label_bucket_expr,
    )
    df_by_spec = {
        first_bids_spec: tracking.first_bids(bids.drop("by_label")),
        candidates_spec: bids,
        labels_spec: tracking.map_labels_to_lots(bids),
    }
    return _MergeTables(
        *(
            StoredTable(spec, df_by_spec[spec].schema, run.warehouse.root, {})
            for spec in df_by_spec
        )
    )
