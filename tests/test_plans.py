"""Check that physical plans scale: skew handling, pushdown, broadcasts and scan counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from bidtrail.operators.matching import match_bids
from bidtrail.operators.relational import fan_out, keep_first, lookup
from bidtrail.plans import analytics, processed, raw
from bidtrail.plans.run import Run
from tests.support import assert_matches_sql, sql_options

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the AQE thresholds so that a few megabytes of data trigger skew handling.
SMALL_PARTITION_OPTIONS = NO_BROADCASTS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
ROW_COUNT = 90_000


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def hot_lot(spark):
    """Yield a skewed bids DataFrame with a third of its rows on lot 0."""
    with sql_options(spark, SMALL_PARTITION_OPTIONS):
        yield spark.range(ROW_COUNT, numPartitions=12).selectExpr(
            "IF(id % 3 = 0, 0, id) AS lot_id", "xxhash64(id) AS bid"
        )


def largest_task_share(df) -> float:
    task_counts = (
        df.select(spark_partition_id().alias("task"), "bid")
        .groupBy("task")
        .agg(count_if(col("bid") != 0))
    )
    return max(count for _, count in task_counts.collect()) / ROW_COUNT


@pytest.mark.parametrize("materialise", [False, True])
def test_lookup_splits_skewed_key_when_joining_own_aggregate(hot_lot, materialise):
    max_bids = hot_lot.groupBy("lot_id").agg(F.max("bid").alias("best"))
    joined = lookup(
        hot_lot, max_bids.checkpoint() if materialise else max_bids, ["lot_id"]
    )
    assert largest_task_share(joined.filter("bid <= best")) < 0.15


def test_fan_out_splits_skewed_key_on_right_side_of_left_join(spark, hot_lot):
    assert (
        largest_task_share(
            fan_out(spark.range(ROW_COUNT).toDF("lot_id"), hot_lot, ["lot_id"])
        )
        < 0.15
    )


def test_match_bids_uses_skew_join_for_bid_with_many_candidates(
    spark, hot_lot, plan_of
):
    common_columns = ["1 AS house_id", "IF(lot_id < 0, 0, 5) AS amount"]
    timestamp = "TIMESTAMP_NTZ '2025-01-01'"
    tracked = (
        spark.range(ROW_COUNT)
        .toDF("lot_id")
        .selectExpr("lot_id", *common_columns, "'' AS url", f"{timestamp} AS event_ts")
    )
    entered = hot_lot.selectExpr(
        "lot_id",
        *common_columns,
        "bid AS entered_bid_id",
        "1 AS user_id",
        "'max' AS bid_type",
        f"{timestamp} AS bid_ts",
    )
    matches = match_bids(tracked.checkpoint(), entered.checkpoint(), 1).agg(
        F.count("entered_bid_id")
    )
    assert matches.collect()[0][0] == ROW_COUNT * 2 // 3 + 1
    assert "skew=true" in plan_of(matches)


def test_keep_first_uses_partial_aggregation_before_shuffle(hot_lot, plan_of):
    plan = plan_of(keep_first(hot_lot, ["lot_id"], ["bid"]))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, plan_of):
    plan = plan_of(Run(spark, awkward_dir).rows(raw.extract_registrations))
    assert "EqualTo(event_category,registration)" in plan
    assert "GreaterThanOrEqual(event_ts,2025-01-01T00:00)" in plan
    assert "event_label" not in plan


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, awkward_dir, plan_of, monkeypatch
):
    with sql_options(spark, NO_BROADCASTS):
        assert "BroadcastHashJoin" in plan_of(
            Run(spark, awkward_dir).rows(raw.monthly_clicks)
        )
        monkeypatch.setattr("bidtrail.plans.run.BROADCAST_LIMIT_BYTES", 100)
        assert "Broadcast" not in plan_of(
            Run(spark, awkward_dir).rows(raw.monthly_clicks)
        )


@pytest.fixture
def plans(spark, plan_of, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    captured_plans = []
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_spy(df):
        captured_plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
    monkeypatch.setattr("bidtrail.session._CONCURRENT_JOBS", 1)
    return captured_plans


def test_winning_bids_scans_attributed_bids_three_times(spark, awkward_dir, plans):
    run = Run(spark, awkward_dir)
    run.store(processed.attributed_bids)
    run.shared(processed.winning_bids)
    assert "".join(plans).count("attributed_bids/v") == 3


def test_reports_run_without_broadcasts_cross_joins_or_python_udfs(
    spark, awkward_dir, plans, monkeypatch
):
    monkeypatch.setattr("bidtrail.plans.run.BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr("bidtrail.operators.relational.BROADCAST_LIMIT_ROWS", 0)
    with sql_options(spark, NO_BROADCASTS):
        run = Run(spark, awkward_dir)
        for table in (
            analytics.lot_focus_increment,
            analytics.funnel_report,
            analytics.fee_report,
        ):
            assert_matches_sql(run.shared(table), awkward_dir, table.name)

    all_plans = "".join(plans)
    assert [
        operator
        for operator in ("Broadcast", "Cartesian", "Python")
        if operator in all_plans
    ] == []
    # One scan for the bids used by the increments, and one for the funnel's registrations.
    assert all_plans.count("tracking_events.parquet") == 2


def test_funnel_report_scans_events_and_listings_once(spark, awkward_dir, plans):
    Run(spark, awkward_dir).shared(analytics.funnel_report)
    all_plans = "".join(plans)
    assert (
        all_plans.count("tracking_events.parquet"),
        all_plans.count("listings.parquet"),
    ) == (1, 1)
    assert "EqualTo(event_category,bid)" in all_plans
