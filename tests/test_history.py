from __future__ import annotations

import os
import random
from datetime import date
from pathlib import Path

import pytest

from bidtrail.jobs import upkeep
from bidtrail.jobs.sql import sql_for
from bidtrail.plans.history import CENTRAL_INPUTS
from bidtrail.plans.refresh import CENTRAL_TABLES
from bidtrail.settings import Settings
from bidtrail.sources.files import FileSources
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    append_input_file,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    """Write edge-case tables with tracking load dates spread across the year."""
    rng = random.Random(0)
    tables = generate_edge_case_tables(seed=2)
    for table in ("tracking_events", "tracking_clicks"):
        tables[table] = [
            (*row[:-1], date(2025, rng.choice([2, 5, 8, 12, 12, 12]), 1))
            for row in tables[table]
        ]
    return write_tables(tmp_path_factory.mktemp("history"), **tables)


def test_restatement_applies_late_events_idempotently(
    spark, inputs, warehouse, monkeypatch
):
    tables_read = set()
    original_read = FileSources.read
    monkeypatch.setattr(
        FileSources,
        "read",
        lambda sources, table: tables_read.add(table) or original_read(sources, table),
    )
    settings = Settings(target=warehouse.root.path, keep_versions=1)
    value_columns = [
        "has_focus",
        "winner_source",
        "price_increment",
        "price_increment_eur",
    ]
    expected = f"""
        SELECT house_id, lot_id, coalesce(old.sale_month, new.sale_month) AS sale_month,
               CASE WHEN old.lot_id IS NULL THEN 'added' WHEN new.lot_id IS NULL THEN 'removed' ELSE 'changed' END
                   AS change_type,
               {", ".join(f"{side}.{name} AS {side}_{name}" for name in value_columns for side in ("old", "new"))}
        FROM ({sql_for("lot_focus_increment", tracking_events="load_date < '2025-12-01'")}) old
        FULL JOIN ({sql_for("lot_focus_increment")}) new USING (house_id, lot_id)
        WHERE {" OR ".join(f"old.{name} IS DISTINCT FROM new.{name}" for name in value_columns)}"""
    expected = run_sql(inputs, expected)
    assert "changed" in expected["change_type"].to_pylist()
    assert_tables_equal(upkeep.restate_attribution(spark, inputs, settings), expected)
    stored_files = set(Path(warehouse.root.path).rglob("*"))
    assert (
        collect_sorted_rows(upkeep.restate_attribution(spark, inputs, settings)) == []
    )
    assert set(Path(warehouse.root.path).rglob("*")) == stored_files
    assert tables_read == set(CENTRAL_INPUTS)
    for table in CENTRAL_TABLES:
        assert_matches_sql(warehouse.read(table.name), inputs, table.name)


def test_fingerprint_detects_new_and_modified_files_in_selected_tables(spark, tmp_path):
    sources = FileSources(spark, write_tables(tmp_path))
    tables = ["houses", "tracking_events"]
    initial_fingerprint = sources.fingerprint(tables)
    append_input_file(tmp_path, "tracking_clicks", [])
    assert sources.fingerprint(tables) == initial_fingerprint

    append_input_file(tmp_path, "tracking_events", [])
    fingerprint_after_append = sources.fingerprint(tables)
    os.utime(next((tmp_path / "houses.parquet").iterdir()), (0, 0))
    assert (
        len(
            {
                None,
                initial_fingerprint,
                fingerprint_after_append,
                sources.fingerprint(tables),
            }
        )
        == 4
    )


def test_retention_deletes_old_versions_and_preserves_unmanaged_files(
    spark, inputs, warehouse
):
    unmanaged_file = Path(warehouse.root.path, "monthly_clicks", "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("not written by the job")
    retained_df = upkeep.free_replaced_tables(
        spark, inputs, Settings(target=warehouse.root.path)
    )

    pre_october_filters = dict.fromkeys(
        ["tracking_events", "tracking_clicks"], "load_date < '2025-10-01'"
    )
    assert collect_sorted_rows(retained_df) == [
        (
            name,
            version,
            run_sql(inputs, sql_for(name, **filters)).num_rows,
            version == 4,
        )
        for name in ("extract_registrations", "extract_tracked_bids", "monthly_clicks")
        for version, filters in [(3, pre_october_filters), (4, {})]
    ]
    assert (warehouse.root / "monthly_clicks").names() == [
        "notes.txt",
        "v000003",
        "v000004",
    ]

    superseded_df = upkeep.list_superseded_versions(
        spark, inputs, Settings(target=warehouse.root.path, keep_versions=1)
    )
    assert [path[-7:] for (path,) in collect_sorted_rows(superseded_df, "path")] == [
        "v000003"
    ] * 3
