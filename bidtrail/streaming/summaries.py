"""Streaming aggregations over the tracker logs. Results are independent of row arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from bidtrail.functions.expressions import aliased_columns
from bidtrail.functions.times import seconds_between
from bidtrail.functions.traffic import (
    inferred_source,
    is_focus,
    source_label,
    source_votes,
)
from bidtrail.operators import tracking
from bidtrail.operators.columns import BID_KEY, LOT_KEY
from bidtrail.operators.relational import keep_first
from bidtrail.plans import raw
from bidtrail.plans.merges import lot_bucket_expr
from bidtrail.plans.run import Run
from bidtrail.sources.warehouse import TableSpec, key_bucket_expr
from bidtrail.streaming.feed import StreamHandle, read_input_stream, start
from bidtrail.streaming.tables import upsert

CLICKS = TableSpec(
    "live_monthly_clicks", "The portal's clicks to each house per month, so far."
)
GAPS = TableSpec(
    "live_tracking_gaps",
    "Stretches of over a day in which a house's tracker sent nothing.",
)
REGISTRATIONS = TableSpec(
    "live_daily_registrations", "Distinct registrations per house, day and source."
)
FIRST_BIDS = TableSpec(
    "live_first_bids", "The earliest tracked bid per house, lot and amount, so far."
)
LOTS = TableSpec(
    "live_lots",
    "Each lot's highest tracked bid and the part that the focus source has in it.",
)
SESSIONS = TableSpec("live_sessions", "Each browser session's inferred traffic source.")


def read_bid_stream(run: Run) -> DataFrame:
    """Stream bids that have both a lot ID and an amount, and so can be processed without other rows."""
    return raw.extract_run_bids(run, read_input_stream(run, "tracking_events")).dropna(
        subset=["lot_id", "amount"]
    )


def start_clicks_stream(run: Run) -> StreamHandle:
    clicks = read_input_stream(run, "tracking_clicks")
    settings = run.settings
    counts = tracking.monthly_clicks(
        clicks, run.for_lookup(raw.houses), settings.aliases, settings.period
    )
    return _overwrite_each_batch(run, CLICKS, counts)


def start_gaps_stream(run: Run) -> StreamHandle:
    """Detect tracking gaps over 24 hours. These always span days, so each day's first and last event suffice."""
    events = read_input_stream(run, "tracking_events").filter("event_ts IS NOT NULL")
    daily_bounds = (
        tracking.with_house_id(events, run.for_lookup(raw.houses), run.settings.aliases)
        .groupBy("house_id", *aliased_columns(day="CAST(event_ts AS DATE)"))
        .agg(*aliased_columns(first_ts="min(event_ts)", last_ts="max(event_ts)"))
    )
    return _overwrite_each_batch(run, GAPS, daily_bounds, _find_tracking_gaps)


def _find_tracking_gaps(days: DataFrame) -> DataFrame:
    next_event_ts = "lead(first_ts) OVER (PARTITION BY house_id ORDER BY day)"
    return (
        days.select(
            "house_id",
            *aliased_columns(gap_start_ts="last_ts", gap_end_ts=next_event_ts),
        )
        .filter("gap_end_ts - gap_start_ts > INTERVAL 24 HOURS")
        .withColumn(
            "gap_hours",
            (seconds_between("gap_start_ts", "gap_end_ts") / 3600).cast("bigint"),
        )
    )


def start_registrations_stream(run: Run) -> StreamHandle:
    """Count registrations per house, day and source, dropping duplicates however late they arrive."""
    group_keys = ["house_id", "event_date", "user_source"]
    registrations = tracking.registrations(
        read_input_stream(run, "tracking_events"),
        run.for_lookup(raw.houses),
        run.settings.aliases,
    )
    valid_df = registrations.dropna(subset=["session_id", "event_ts"]).select(
        "house_id",
        *aliased_columns(
            event_date="CAST(event_ts AS DATE)",
            user_source=source_label("traffic_source"),
        ),
        "session_id",
        "event_ts",
    )
    counts = (
        valid_df.dropDuplicates()
        .groupBy(*group_keys)
        .agg(*aliased_columns(registrations="count(*)"))
    )
    return _overwrite_each_batch(run, REGISTRATIONS, counts)


def start_first_bids_stream(run: Run) -> StreamHandle:
    order_columns = ["event_ts", "session_id", "traffic_source"]
    bids = read_bid_stream(run).select("house_id", "lot_id", "amount", *order_columns)
    first_bids = keep_first(
        bids, BID_KEY, order_columns, *aliased_columns(deliveries="count(*)")
    )
    return _upsert_each_batch(
        run, FIRST_BIDS, first_bids, BID_KEY, lot_bucket_expr(run)
    )


def start_lots_stream(run: Run) -> StreamHandle:
    lots = (
        read_bid_stream(run)
        .withColumn("from_focus", is_focus("traffic_source", run.settings.traffic))
        .groupBy("house_id", "lot_id")
        .agg(
            *aliased_columns(
                high_amount="max(amount)",
                leading_source="min(struct(-amount, event_ts, traffic_source)).traffic_source",
                first_focus_ts="min(IF(from_focus, event_ts, NULL))",
                focus_high_amount="max(IF(from_focus, amount, NULL))",
                last_bid_ts="max(event_ts)",
            )
        )
    )
    return _upsert_each_batch(run, LOTS, lots, LOT_KEY, lot_bucket_expr(run))


def start_sessions_stream(run: Run) -> StreamHandle:
    traffic = run.settings.traffic
    sessions = (
        read_input_stream(run, "tracking_events")
        .dropna(subset=["session_id", "traffic_source", "event_ts"])
        .groupBy("session_id")
        .agg(*source_votes(traffic))
        .withColumn("inferred_source", inferred_source(traffic))
        .withColumnsRenamed(
            {"focus_votes": "focus_events", "other_votes": "other_events"}
        )
    )
    bucket_expr = key_bucket_expr(run.settings.key_buckets, ranges_of="session_id")
    return _upsert_each_batch(run, SESSIONS, sessions, ["session_id"], bucket_expr)


def _overwrite_each_batch(
    run: Run,
    spec: TableSpec,
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamHandle:
    """Overwrite the table on each micro-batch. For small aggregates bounded by the number of dates and houses."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run.warehouse.replace(spec, transform(batch_df), last_batch=batch_id)

    run.warehouse.get_or_create(spec, transform(df).schema)
    return StreamHandle(
        start(run, spec.name, df, "complete", write_batch),
        lambda: run.warehouse.read(spec.name),
    )


def _upsert_each_batch(
    run: Run, spec: TableSpec, df: DataFrame, keys: Sequence[str], bucket_expr: str
) -> StreamHandle:
    """Upsert each micro-batch, rewriting only the affected buckets. For aggregates that grow with the log."""
    spec, warehouse = replace(spec, partition_by=bucket_expr), run.warehouse
    current = warehouse.get_or_create(spec, df.schema)
    if current.spec.partition_by is None:
        warehouse.replace(spec, current.read(), **current.notes)
    query = start(
        run, spec.name, df, "update", partial(upsert, warehouse, spec.name, keys)
    )
    return StreamHandle(query, lambda: warehouse.read(spec.name))
