"""Route incoming tracking events to bid, registration and rejected tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from bidtrail.functions.expressions import aliased_columns
from bidtrail.functions.times import month_of, month_start
from bidtrail.operators import tracking
from bidtrail.operators.relational import union_by_name
from bidtrail.plans import raw
from bidtrail.plans.run import Run
from bidtrail.sources.batches import BatchTable
from bidtrail.streaming.feed import StreamHandle, read_input_stream, start

_NAME = "tracking_intake"
_REJECT_REASON = f"""CASE WHEN house_id IS NULL THEN 'unknown_house'
                          WHEN event_ts IS NULL THEN 'no_time'
                          WHEN {tracking.IS_BID} AND NOT {tracking.HAS_VALUE} THEN 'blank_value' END"""


def route_events(events: DataFrame) -> dict[str, DataFrame]:
    """Split bid and registration events by route. Expects `house_id`; rejected rows get a `reject_reason`."""
    flagged_df = events.withColumn("reject_reason", expr(_REJECT_REASON))
    valid_df = flagged_df.filter("reject_reason IS NULL").drop("reject_reason")
    return {
        "bid": valid_df.filter(tracking.IS_BID),
        "registration": valid_df.filter(tracking.IS_REGISTRATION),
        "rejected": flagged_df.filter("reject_reason IS NOT NULL"),
    }


def start_intake_stream(run: Run) -> StreamHandle:
    """Append each event to its route's table. Reading the handle returns row counts per route, house and month."""
    input_df = read_input_stream(run, "tracking_events").filter(
        f"({tracking.IS_BID}) OR ({tracking.IS_REGISTRATION})"
    )
    events = tracking.with_house_id(
        input_df, run.for_lookup(raw.houses), run.settings.aliases, keep_unknown=True
    )
    folder = run.warehouse.root / _NAME
    tables = {
        route: BatchTable(folder / route, df.schema)
        for route, df in route_events(events).items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for route, df in route_events(batch_df).items():
                tables[route].put(batch_id, df)
        finally:
            batch_df.unpersist()

    def count_stored_rows() -> DataFrame:
        return (
            union_by_name(
                *(
                    table.read().withColumn("route", lit(route))
                    for route, table in tables.items()
                )
            )
            .groupBy("route", "house_id", month_start("event_ts").alias("event_month"))
            .agg(*aliased_columns(row_count="count(*)"))
            .withColumn("event_month", month_of("event_month"))
        )

    return StreamHandle(
        start(run, _NAME, events, "append", write_batch), count_stored_rows
    )
