"""Stream-stream join of tracked bids and entered bids.

Either side can arrive arbitrarily late, so both stay in the join state indefinitely. The state is stored on disk and
keyed by lot, amount and second, so a micro-batch costs one lookup per new row regardless of how late it is.
"""

from __future__ import annotations

from pyspark.sql.functions import explode, sequence

from bidtrail.functions.times import to_absolute_seconds
from bidtrail.operators.columns import BID_KEY
from bidtrail.plans.run import Run
from bidtrail.sources.batches import BatchTable
from bidtrail.streaming.feed import StreamHandle, read_input_stream, start
from bidtrail.streaming.summaries import read_bid_stream

_NAME = "live_strict_matches"
_TRACKING_COLUMNS = ["event_ts", "session_id", "traffic_source"]


def start_matches_stream(run: Run) -> StreamHandle:
    """Append each distinct pair of tracked and entered bids with the same lot and amount within the time tolerance."""
    second = to_absolute_seconds("event_ts")
    tolerance = run.settings.match_tolerance_seconds
    # Explode each tracked bid to one row per second within the tolerance, so the equi-join only sees true matches.
    tracked_bids = (
        read_bid_stream(run)
        .select(*BID_KEY, *_TRACKING_COLUMNS)
        .dropDuplicates()
        .withColumn("second", explode(sequence(second - tolerance, second + tolerance)))
    )
    entered_bids = (
        read_input_stream(run, "entered_bids")
        .dropna(subset=["lot_id", "amount", "bid_ts"])
        .select(
            *BID_KEY,
            to_absolute_seconds("bid_ts").alias("second"),
            "entered_bid_id",
            "user_id",
        )
        .dropDuplicates()
    )
    matches = tracked_bids.join(entered_bids, ["second", *BID_KEY])
    matches = matches.select(
        "house_id", "entered_bid_id", *_TRACKING_COLUMNS, "lot_id", "user_id", "amount"
    )
    table = BatchTable(run.warehouse.root / _NAME / "matches", matches.schema)
    return StreamHandle(
        start(
            run, _NAME, matches, "append", lambda df, batch_id: table.put(batch_id, df)
        ),
        table.read,
    )
