"""Check that streaming jobs match their reference SQL regardless of batching, arrival order and crashes."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from bidtrail.jobs.catalog import JOBS
from bidtrail.plans.run import Run
from bidtrail.settings import Settings, StreamTrigger
from bidtrail.streaming import matches, summaries
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    append_input_file,
    collect_sorted_rows,
    sql_options,
    write_tables,
)

STREAMED_TABLES = ["tracking_events", "tracking_clicks", "entered_bids"]


def crash_after_batch(monkeypatch, failing_batch_id):
    """Fail after a micro-batch is written but before it is committed to the checkpoint, forcing a replay."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise OSError("the machine went away")

        return original_foreach_batch(writer, write_and_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_handles_out_of_order_data_crash_and_restart(
    spark, tmp_path, monkeypatch, name
):
    rng = random.Random(name)
    tables = generate_edge_case_tables(seed=3)
    shuffled = {
        table: rng.sample(tables[table], len(tables[table]))
        for table in STREAMED_TABLES
    }
    data_dir = write_tables(
        tmp_path / "in",
        **tables | {table: rows[0::4] for table, rows in shuffled.items()},
    )
    settings = Settings(
        target=str(tmp_path / "out"), stream=StreamTrigger(max_files_per_batch=1)
    )

    def append_chunks(*chunk_indices):
        for table, rows in shuffled.items():
            for index in chunk_indices:
                append_input_file(
                    data_dir, table, [] if index is None else rows[index::4]
                )

    with sql_options(spark, {"spark.sql.shuffle.partitions": "2"}):
        append_chunks(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="went away"
        ):
            crash_after_batch(patch, 1)
            JOBS[name](spark, data_dir, settings)
        assert_matches_sql(JOBS[name](spark, data_dir, settings), data_dir, name)
        append_chunks(2, None, 3)
        assert_matches_sql(JOBS[name](spark, data_dir, settings), data_dir, name)


def test_each_micro_batch_is_visible_to_readers_while_stream_runs(
    spark, tmp_path, warehouse
):
    def make_event(session_id, source, time):
        return {
            "session_id": session_id,
            "traffic_source": source,
            "event_ts": f"2025-01-01 {time}",
        }

    def process_and_read():
        stream.query.processAllAvailable()
        table = warehouse.get("live_sessions")
        assert collect_sorted_rows(
            spark.table("running.live_sessions").drop("part")
        ) == collect_sorted_rows(table.read())
        return collect_sorted_rows(table.read(), "session_id", "inferred_source"), set(
            table.partitions.values()
        )

    data_dir = write_tables(
        tmp_path,
        tracking_events=[
            make_event(1, "other", "10:00"),
            make_event(50_000, "other", "10:00"),
        ],
    )
    settings = Settings(
        warehouse.root.path,
        "running",
        stream=StreamTrigger(interval="100 milliseconds"),
    )
    stream = summaries.start_sessions_stream(Run(spark, data_dir, settings))
    try:
        rows, initial_partitions = process_and_read()
        assert rows == [(1, "other"), (50_000, "other")]
        append_input_file(
            data_dir, "tracking_events", [make_event(1, "focus", "09:00")]
        )
        rows, current_partitions = process_and_read()
        assert rows == [(1, "focus"), (50_000, "other")]
        assert len(initial_partitions & current_partitions) == 1
        assert (
            "rocksdbSstFileSize"
            in stream.query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        stream.query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_event_is_matched_and_updates_only_its_own_state_keys(spark, tmp_path):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(45)]
    entered = [
        (bid_id, 1, bid_id, 7, 100, f"{day} 10:00:00", "direct")
        for bid_id, day in enumerate(days, start=1)
    ]
    late_event = {
        "program_id": "1",
        "url": "/lot/1",
        "event_category": "bid",
        "event_action": "placed",
        "event_value": "100",
    }
    run = Run(
        spark, write_tables(tmp_path, houses=[(1, "North", True)], entered_bids=entered)
    )
    with sql_options(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert collect_sorted_rows(matches.start_matches_stream(run).result()) == []
        append_input_file(
            tmp_path,
            "tracking_events",
            [late_event | {"event_ts": "2025-01-01 10:00:01"}],
        )
        stream = matches.start_matches_stream(run)
    assert collect_sorted_rows(stream.result(), "entered_bid_id", "user_id") == [(1, 7)]
    # One state row for the event itself, plus one for each of the three one-second buckets it can join on.
    assert (
        sum(
            operator.numRowsUpdated
            for operator in stream.query.lastProgress.stateOperators
        )
        == 4
    )


def test_rejected_events_include_reject_reason(spark, awkward_dir, tmp_path):
    JOBS["stream_tracking_ingest"](spark, awkward_dir, Settings(target=str(tmp_path)))
    rejected = spark.read.parquet(str(tmp_path / "tracking_intake" / "rejected"))
    assert set(collect_sorted_rows(rejected, "reject_reason")) == {
        ("unknown_house",),
        ("no_time",),
        ("blank_value",),
    }
