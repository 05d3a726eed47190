from __future__ import annotations

from dataclasses import replace

import pytest

from bidtrail.jobs import upkeep
from bidtrail.plans import raw
from bidtrail.plans.refresh import DATA_TABLES, RefreshFailed, refresh
from bidtrail.plans.run import Run
from bidtrail.settings import Settings
from bidtrail.sources.warehouse import StoredTable
from tests.support import assert_matches_sql, collect_sorted_rows


def crash_after_writing(monkeypatch, table_name):
    """Simulate a crash after the table's data files are written but before the write is committed."""
    original_append = StoredTable.append

    def append_and_crash(table, df):
        original_append(table, df)
        if table.spec.name == table_name:
            raise OSError("the machine went away")

    monkeypatch.setattr(StoredTable, "append", append_and_crash)


def test_full_refresh_stops_on_failure_and_resumes_correctly(
    spark, awkward_dir, warehouse, monkeypatch
):
    settings = Settings(target=warehouse.root.path)
    with monkeypatch.context() as patch, pytest.raises(
        RefreshFailed, match="winning_bids"
    ) as exc_info:
        crash_after_writing(patch, "winning_bids")
        upkeep.full_refresh(spark, awkward_dir, settings)
    committed_paths = {
        table.name: existing.folder.path
        for table in DATA_TABLES
        if (existing := warehouse.find(table.name))
    }
    assert "attributed_bids" in committed_paths
    assert not committed_paths.keys() & {
        "winning_bids",
        "lot_focus_increment",
        "funnel_report",
    }

    counts = upkeep.full_refresh(spark, awkward_dir, settings, exc_info.value.run_id)

    assert {
        name: warehouse.get(name).folder.path for name in committed_paths
    } == committed_paths
    assert_matches_sql(counts, awkward_dir, "full_refresh")
    for table in DATA_TABLES:
        stored_table = warehouse.get(table.name)
        assert stored_table.spec.description
        assert_matches_sql(stored_table.read(), awkward_dir, table.name)


def test_central_tables_refresh_resumes_after_repeated_failures(
    spark, awkward_dir, warehouse, monkeypatch
):
    settings = Settings(target=warehouse.root.path)
    for table_name in ("winning_bids", "lot_focus_increment"):
        with monkeypatch.context() as patch, pytest.raises(
            RefreshFailed, match=table_name
        ):
            crash_after_writing(patch, table_name)
            upkeep.refresh_central_tables(spark, awkward_dir, settings, "nightly")
    for _ in range(2):
        totals = upkeep.refresh_central_tables(spark, awkward_dir, settings, "nightly")
        assert_matches_sql(totals, awkward_dir, "refresh_central_tables")
    assert (warehouse.root / "attributed_bids").names() == ["v000001"]


def test_refresh_rebuilds_tables_when_run_id_or_settings_change(
    spark, awkward_dir, warehouse
):
    def refresh_and_get_version(settings, run_id):
        refresh(Run(spark, awkward_dir, settings), run_id, only=[raw.monthly_clicks])
        return warehouse.get("monthly_clicks").folder.path[-1]

    settings = Settings(target=warehouse.root.path)
    assert [
        refresh_and_get_version(settings, run_id)
        for run_id in ("monday", "monday", "tuesday")
    ] == ["1", "1", "2"]
    assert (
        refresh_and_get_version(replace(settings, house_ids=(101,)), "tuesday") == "3"
    )
    assert set(collect_sorted_rows(warehouse.read("monthly_clicks"), "house_id")) == {
        (101,)
    }
