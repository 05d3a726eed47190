"""Check that joins range-partitioned by lot produce the correct rows and file layout with a single shuffle."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from bidtrail.jobs import insights
from bidtrail.operators import journeys
from bidtrail.operators.ranges import RANGE_COLUMN, LotRanges
from bidtrail.operators.relational import lookup
from bidtrail.plans import processed, raw
from bidtrail.plans.refresh import CENTRAL_TABLES, refresh
from bidtrail.plans.run import Run
from bidtrail.settings import Settings
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    sql_options,
    write_tables,
)


def assert_range_layout_without_shuffle(
    spark, data_dir, warehouse, monkeypatch, tables
):
    """Assert that each table matches its reference SQL and is sorted by lot across files without an extra shuffle."""
    monkeypatch.setattr("bidtrail.operators.ranges.ROWS_PER_RANGE", 100)
    monkeypatch.setattr(
        type(spark.range(0)),
        "repartitionByRange",
        lambda *_: pytest.fail("shuffled for the layout"),
    )
    refresh(Run(spark, data_dir, Settings(target=warehouse.root.path)), only=tables)
    for table in tables:
        stored_table = warehouse.get(table.name)
        assert_matches_sql(stored_table.read(), data_dir, table.name)
        files = sorted(Path(stored_table.folder.path).glob("*.parquet"))
        sort_keys = [
            (lot_id is not None, lot_id)
            for file in files
            for lot_id in pq.read_table(file)["lot_id"].to_pylist()
        ]
        assert len(files) > 1
        assert sort_keys == sorted(sort_keys)
        assert not stored_table.spec.in_ranges


def test_central_tables_are_written_without_extra_shuffle(
    spark, awkward_dir, warehouse, monkeypatch
):
    assert_range_layout_without_shuffle(
        spark, awkward_dir, warehouse, monkeypatch, CENTRAL_TABLES
    )


@pytest.mark.parametrize("list_bytes", [0, 2**20])
def test_clean_tracked_bids_are_written_without_extra_shuffle(
    spark, awkward_dir, warehouse, monkeypatch, list_bytes
):
    monkeypatch.setattr("bidtrail.plans.run.BROADCAST_LIMIT_BYTES", list_bytes)
    with sql_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_range_layout_without_shuffle(
            spark, awkward_dir, warehouse, monkeypatch, [raw.clean_tracked_bids]
        )


def test_lots_with_tracked_bids_are_written_without_extra_shuffle(
    spark, awkward_dir, warehouse, monkeypatch
):
    assert_range_layout_without_shuffle(
        spark, awkward_dir, warehouse, monkeypatch, [processed.lots_with_tracked_bids]
    )


def test_range_partitioned_fan_out_matches_left_join(spark):
    lots = spark.range(8).selectExpr("nullif(id % 4, 0) AS lot_id", "id AS lot")
    bids = spark.range(6).selectExpr("nullif(id % 3, 0) AS lot_id", "id AS bid")
    joined = LotRanges(lots, bids).fan_out(lots, bids, ["lot_id"])
    expected = lots.join(bids, "lot_id", "left")
    assert collect_sorted_rows(joined, *expected.columns) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize("crowded_lot", ["500", "NULL"])
def test_range_partitioned_lookup_splits_skewed_lot_across_partitions(
    spark, monkeypatch, crowded_lot
):
    monkeypatch.setattr("bidtrail.operators.ranges.ROWS_PER_RANGE", 500)
    bids = spark.range(6000).selectExpr(
        f"IF(id % 3 = 0, {crowded_lot}, id % 1000) AS lot_id", "id AS bid"
    )
    lot_attributes = spark.range(-5, 900).selectExpr(
        "nullif(id, 7) AS lot_id", "id AS fact"
    )
    joined = LotRanges(bids).lookup(bids, lot_attributes, ["lot_id"]).drop(RANGE_COLUMN)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        lookup(bids, lot_attributes, ["lot_id"])
    )
    assert max(
        collect_sorted_rows(joined.groupBy(spark_partition_id()).count(), "count")
    ) < (1000,)


def test_cohort_retention_input_has_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    day = "2025-03-01"
    data_dir = write_tables(
        tmp_path,
        auctions=[(1, 101, day, day)],
        inventory=[(lot_id, 101, 1, None, day) for lot_id in range(50)],
        entered_bids=[
            (bid_id, 101, bid_id % 50, bid_id, 10, day, "direct")
            for bid_id in range(1000)
        ],
    )
    partition_sizes = []
    original_cohort_retention = journeys.cohort_retention

    def cohort_retention_spy(entered, *args):
        partition_sizes.extend(
            collect_sorted_rows(entered.groupBy(spark_partition_id()).count(), "count")
        )
        return original_cohort_retention(entered, *args)

    monkeypatch.setattr(journeys, "cohort_retention", cohort_retention_spy)
    monkeypatch.setattr("bidtrail.operators.ranges.ROWS_PER_RANGE", 200)
    assert_matches_sql(
        insights.bidder_cohort_retention(spark, data_dir),
        data_dir,
        "bidder_cohort_retention",
    )
    assert max(partition_sizes) < (300,)
