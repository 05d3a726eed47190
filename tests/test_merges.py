from __future__ import annotations

import json
import random
from datetime import date

import pytest

from bidtrail.jobs import upkeep
from bidtrail.operators import listings
from bidtrail.settings import Settings
from bidtrail.sources.files import FileSources
from bidtrail.sources.folders import Folder
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    append_input_file,
    collect_sorted_rows,
    write_tables,
)


def bid(url_path, label, event_time, load_date, amount="100"):
    return {
        "program_id": "1",
        "url": f"https://house.example/{url_path}",
        "event_category": "bid",
        "event_action": "placed",
        "event_label": label,
        "event_value": amount,
        "event_ts": f"2025-01-05 {event_time}",
        "load_date": load_date,
    }


def test_late_events_backfill_and_reassign_lot_id_and_restore_deduplicated_bid(
    spark, tmp_path, warehouse
):
    input_dir = write_tables(tmp_path, houses=[(1, "North", True)])

    def append_and_merge(*events):
        append_input_file(input_dir, "tracking_events", events)
        merged_df = upkeep.merge_late_tracked_bids(
            spark, input_dir, Settings(target=warehouse.root.path)
        )
        return collect_sorted_rows(
            merged_df.selectExpr("lot_id", "amount", "hour(event_ts)")
        )

    assert append_and_merge(bid("live", "Vase", "09:00", "2025-01-05")) == [
        (None, 100, 9)
    ]
    assert append_and_merge(bid("lot/8", "Vase", "10:00", "2025-03-31")) == [
        (8, 100, 9)
    ]
    assert append_and_merge(bid("lot/3", "Vase", "11:00", "2025-04-01", "5")) == [
        (3, 5, 11),
        (3, 100, 9),
        (8, 100, 10),
    ]
    assert append_and_merge(bid("lot/8", "Jug", "08:00", "2025-07-01")) == [
        (3, 5, 11),
        (3, 100, 9),
        (8, 100, 8),
    ]
    version_path = warehouse.get("first_tracked_bids").folder.path
    append_and_merge()
    assert warehouse.get("first_tracked_bids").folder.path == version_path


def test_interrupted_merge_resumes_after_last_committed_quarter(
    spark, tmp_path, warehouse, monkeypatch
):
    rng = random.Random(0)
    tables = generate_edge_case_tables(seed=2)
    load_dates = [date(2025, month, 1) for month in (1, 6, 9)]
    tables["tracking_events"] = [
        (*event[:-1], rng.choice(load_dates)) for event in tables["tracking_events"]
    ]
    input_dir = write_tables(tmp_path, **tables)
    settings = Settings(target=warehouse.root.path)
    original_write_text = Folder.write_text
    commit_attempts = []

    def fail_on_third_commit(folder, name, text):
        if "bid_labels" in folder.path:
            commit_attempts.append(max(json.loads(text)["notes"]["deliveries"]))
            if len(commit_attempts) == 3:
                raise OSError("the machine went away")
        original_write_text(folder, name, text)

    monkeypatch.setattr(Folder, "write_text", fail_on_third_commit)
    with pytest.raises(OSError):
        upkeep.merge_late_tracked_bids(spark, input_dir, settings)
    assert_matches_sql(
        upkeep.merge_late_tracked_bids(spark, input_dir, settings),
        input_dir,
        "merge_late_tracked_bids",
    )
    assert commit_attempts == ["2025-01-01", "2025-06-01", "2025-09-01", "2025-09-01"]


def test_merge_rewrites_only_affected_buckets(spark, tmp_path, warehouse, monkeypatch):
    events = [
        bid(f"lot/{lot_id}", f"Lot {lot_id}", "10:00", "2025-01-05")
        for lot_id in range(1, 100_000, 5000)
    ]
    input_dir = write_tables(
        tmp_path, houses=[(1, "North", True)], tracking_events=events
    )
    settings = Settings(target=warehouse.root.path)

    def merge_and_list_buckets():
        assert upkeep.merge_late_tracked_bids(
            spark, input_dir, settings
        ).count() == len(events)
        tables = ("first_tracked_bids", "first_bid_candidates", "bid_labels")
        return {
            (name, path)
            for name in tables
            for path in warehouse.get(name).partitions.values()
        }

    before = merge_and_list_buckets()
    append_input_file(
        input_dir, "tracking_events", [bid("lot/1", "Lot 1", "09:00", "2025-01-06")]
    )
    after = merge_and_list_buckets()
    assert len(before) == len(after) > 30 and len(after - before) == 3
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    assert merge_and_list_buckets() == after


def test_settings_and_house_changes_apply_to_previously_merged_batches(
    spark, tmp_path, warehouse
):
    events = [
        bid("lot/8", "Vase", "10:00", "2025-01-05") | {"program_id": program_id}
        for program_id in "12"
    ]
    input_dir = write_tables(
        tmp_path, houses=[(1, "North", True)], tracking_events=events
    )

    def run_merge(corrections):
        settings = Settings(
            target=warehouse.root.path, currency_corrections=corrections
        )
        return collect_sorted_rows(
            upkeep.merge_late_tracked_bids(spark, input_dir, settings),
            "house_id",
            "currency",
        )

    assert run_merge({}) == [(1, None)]
    assert run_merge({1: "NOK"}) == [(1, "NOK")]
    append_input_file(input_dir, "houses", [(2, "South", True)])
    assert run_merge({1: "NOK"}) == [(1, "NOK"), (2, None)]


def test_listing_upsert_is_idempotent(spark, awkward_dir):
    updates_df = FileSources(spark, awkward_dir).read("listings")
    result_df = listings.upsert(
        upkeep.merge_listing_stores(spark, awkward_dir), updates_df
    )
    assert_matches_sql(result_df, awkward_dir, "merge_listing_stores")
