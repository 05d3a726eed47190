"""End-to-end tests that run one small auction through all layers, with hand-calculated expected results.

The tests use custom settings, which also verifies that no rule depends on the defaults.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from bidtrail.jobs.catalog import JOBS
from bidtrail.operators import funnel
from bidtrail.plans import analytics, processed, raw
from bidtrail.plans.run import Run
from bidtrail.settings import (
    FeeCalendar,
    HouseAlias,
    Period,
    PriceTiers,
    Settings,
    TrafficSources,
    ValueTiers,
)
from tests.support import collect_sorted_rows, write_tables

SPRING = Period(date(2030, 3, 1), date(2030, 6, 1))
SETTINGS = Settings(
    house_ids=(1, 2),
    aliases=(HouseAlias("oldname", 1),),
    period=SPRING,
    tracked_bid_period=SPRING,
    live_period=SPRING,
    excluded_months=("2030-05",),
    traffic=TrafficSources(focus="portal", other="rest"),
    match_tolerance_seconds=5,
    currency_corrections={1: "NOK"},
    default_currency="EUR",
    house_commission_rate=Decimal("0.02"),
    price_tiers=PriceTiers(40, 90),
    value_tiers=ValueTiers(Decimal(5), Decimal(19)),
    fee_calendar=FeeCalendar(late_joiners=(), seasonal={2: ("2030-04",)}),
)
ADA, BO, CY = 11, 12, 13


def make_bid_event(lot_id, amount, source, time, program="oldname"):
    return {
        "program_id": program,
        "url": f"https://house.example/lot/{lot_id}",
        "event_category": "bid",
        "event_action": "placed",
        "event_value": str(amount),
        "traffic_source": source,
        "session_id": 1,
        "event_ts": f"2030-03-09 {time}",
        "load_date": "2030-03-09",
    }


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    """Write the input tables. At house 1, Bo wins lot 1 (tracked); Cy wins lots 2 (untracked) and 3 (saleroom)."""
    return write_tables(
        tmp_path_factory.mktemp("example"),
        houses=[(1, "North", True), (2, "South", False), (3, "Left out", True)],
        currency_rates=[("NOK", "0.1"), ("EUR", 1)],
        house_pricing=[
            (1, "Hybrid", "0.1", 50, None, "NOK"),
            (2, "Hybrid", "0.1", 7, None, "EUR"),
        ],
        categories=[(5, "Glass"), (6, "Silver")],
        auctions=[(1, 1, None, "2030-03-10"), (1, 2, None, "2030-05-10")],
        inventory=[
            (1, 1, 1, None, None),
            (2, 1, 1, None, None),
            (3, 1, 1, None, None),
            (9, 2, 1, None, None),
        ],
        lot_wins=[
            (1, 1, 250, 4, BO, 20, 10),
            (2, 1, 90, 6, CY, 20, None),
            (3, 1, 1000, None, CY, 20, 10),
            (9, 2, 30, None, ADA, None, None),
        ],
        bid_audit=[(1, 1, 100), (1, 1, 250), (2, 1, 40)],
        entered_bids=[
            (1, 1, 1, ADA, 100, "2030-03-09 10:00:00", "direct"),
            (2, 1, 1, BO, 150, "2030-03-09 11:00:00", "direct"),
            (3, 1, 1, ADA, 200, "2030-03-09 12:00:00", "max"),
            (4, 1, 1, BO, 250, "2030-03-09 13:00:00", "direct"),
            (6, 1, 2, CY, 90, "2030-03-09 15:00:00", "direct"),
        ],
        listings=[
            (
                1,
                "live",
                1,
                "Bowl",
                "https://house.example/lot/2",
                5,
                "2030-03-01",
                "2030-03-01",
            ),
            (
                2,
                "live",
                1,
                "Bowl",
                "https://house.example/lot/2",
                6,
                "2030-03-02",
                "2030-03-02",
            ),
        ],
        tracking_events=[
            make_bid_event(1, 100, "rest", "10:00:05"),
            make_bid_event(1, 150, "portal", "11:00:06"),
            make_bid_event(1, 150, "rest", "11:30:00"),
            make_bid_event(1, 200, None, "12:00:00"),
            make_bid_event(1, 250, "rest", "13:00:00"),
            make_bid_event(2, 80, "portal", "14:00:00"),
            make_bid_event(1, 10, "portal", "14:00:00", program="3"),
            make_bid_event(1, 10, None, "14:00:00", program="stranger"),
            make_bid_event(1, "", "portal", "10:00:00")
            | {"event_category": "registration", "event_action": "completed"},
        ],
        tracking_clicks=[("1", None, "2030-03-02", "2030-03-02")] * 5
        + [
            ("1", "https://house.example/lot/1", day, day)
            for day in ("2030-03-08", "2030-03-09", "2030-03-11")
        ],
    )


@pytest.fixture(scope="module")
def run(spark, inputs):
    return Run(spark, inputs, SETTINGS)


def test_tracked_bids_include_only_configured_houses(run):
    assert set(
        collect_sorted_rows(run.shared(raw.first_tracked_bids), "house_id", "currency")
    ) == {(1, "NOK")}


def test_bids_are_attributed_to_user_and_source(run):
    columns = (
        "lot_id",
        "amount",
        "user_id",
        "match_type",
        "traffic_source",
        "bidder_source",
        "currency",
    )
    assert collect_sorted_rows(run.shared(processed.attributed_bids), *columns) == [
        (1, 100, ADA, "strict", "rest", "rest", "NOK"),
        (1, 150, BO, "relaxed", "portal", "portal", "NOK"),
        (1, 200, ADA, "strict", "rest", "rest", "NOK"),
        (1, 250, BO, "strict", "rest", "portal", "NOK"),
        *[(2, 80, None, "unmatched", "portal", "portal", "NOK")] * 2,
        (3, 1000, CY, "winning", None, None, "NOK"),
        (9, 30, ADA, "winning", "rest", "rest", "EUR"),
    ]


def test_attribution_respects_users_per_house_and_latest_listing_only(spark, inputs):
    run = Run(
        spark, inputs, replace(SETTINGS, users_per_house=True, latest_listing_only=True)
    )
    bids = run.rows(processed.attributed_bids).filter("lot_id IN (2, 9)")
    assert collect_sorted_rows(bids, "lot_id", "category_name", "bidder_source") == [
        (2, "Silver", "portal"),
        (9, None, None),
    ]


def test_every_sold_lot_has_one_win_with_commissions(run):
    wins = run.shared(processed.winning_bids).filter("winning_sign = 'win'")
    assert collect_sorted_rows(
        wins,
        "lot_id",
        "user_id",
        "match_type",
        "amount",
        "house_commission",
        "total_commission_eur",
    ) == [
        (1, BO, "strict", 250, 5, 6),
        (2, CY, "synthetic", 90, Decimal("1.8"), None),
        (3, CY, "winning", 1000, 20, 21),
        (9, ADA, "winning", 30, Decimal("0.6"), None),
    ]


def test_price_tiers_use_configured_percentiles(run):
    assert collect_sorted_rows(
        run.rows(analytics.lot_price_tiers),
        "max_bid_price",
        "tier_range",
        "percentile_range",
    ) == [
        (9, "9 - 25", "Bottom 40%"),
        (25, "25 - 100", "40% – 90%"),
        (30, "25 - 100", "40% – 90%"),
        (100, "100 - 100", "Top 10%"),
    ]


def test_increment_is_measured_from_price_before_first_focus_bid(run):
    lots = run.rows(analytics.lot_focus_increment).filter("has_focus")
    assert collect_sorted_rows(
        lots,
        "lot_id",
        "start_price",
        "final_focus_bid",
        "price_increment_eur",
        "calculation_method",
    ) == [
        (1, 100, 250, 15, "prior_bid"),
        (2, 40, 90, 5, "focus_first"),
    ]


def test_funnel_report_has_focus_shares_and_display_order(run):
    report = funnel.sort_report(
        run.rows(analytics.funnel_report), SETTINGS.traffic
    ).collect()
    assert {row.house_name for row in report} == {"North", "Total"}
    winners = [row for row in report if (row.house_key, row.metric) == ("1", "winners")]
    assert [
        (row.user_source, row.metric_value, row.share_of_total, row.share_of_clicks)
        for row in winners
    ] == [
        ("portal", 2, 0.6667, 0.25),
        ("rest", 0, None, None),
        ("uncertain", 1, None, None),
        ("Total", 3, None, None),
    ]


def test_fee_report_includes_months_with_and_without_sales(run):
    assert collect_sorted_rows(
        run.rows(analytics.fee_report),
        "house_id",
        "report_month",
        "fee_eur",
        "clicks",
        "value_tier",
    ) == [
        (1, "2030-03", Decimal("13.4"), 8, "High"),
        (1, "2030-04", 5, 0, "High"),
        (1, "2030-05", 5, 0, "High"),
        (2, "2030-04", 7, 0, "Low"),
        (2, "2030-05", 7, 0, "Low"),
    ]


# Maps each audit or report job to the columns to compare and the complete list of expected rows.
EXPECTED_RESULTS = {
    "resolve_tracking_houses": (
        "log_name program_id house_id row_count",
        [
            ("clicks", "1", 1, 8),
            ("events", "oldname", 1, 7),
            ("events", "stranger", None, 1),
        ],
    ),
    "tracked_bid_intake_audit": (
        "program_id outcome events",
        [("oldname", "own_lot", 6), ("stranger", "unknown_house", 1)],
    ),
    "tracking_coverage_by_month": (
        "house_id recorded_bids matched_bids strict_bids coverage",
        [(1, 5, 4, 3, 0.8)],
    ),
    "match_quality_report": (
        "match_type bids bid_share bids_without_source bids_without_user median_gap_seconds max_gap_seconds",
        [
            ("relaxed", 1, 0.2, 0, 0, 6, 6),
            ("strict", 3, 0.6, 1, 0, 0, 5),
            ("unmatched", 1, 0.2, 0, 1, None, None),
        ],
    ),
    "sales_reconciliation": (
        "house_id sold_lots sold_value tracked_lots filled_lots synthetic_lots missing_lots",
        [(1, 3, 1340, 1, 1, 1, 0), (2, 1, 30, 0, 1, 0, 0)],
    ),
    "currency_audit": (
        "house_id currency bid_rows corrected_rows has_rate house_currencies",
        [(1, "NOK", 6, 6, True, 1)],
    ),
    "listing_coverage": (
        "house_id lots listed_lots relisted_lots conflicting_lots uncategorised_lots",
        [(1, 3, 1, 1, 1, 2), (2, 1, 0, 0, 0, 1)],
    ),
    "category_segment_report": (
        "category_name price_tier won_value_eur focus_value_share",
        [(None, "High", 100, 0), (None, "Mid", 25, 1), ("Glass", "Low", 9, 1)],
    ),
    "price_tier_source_mix": (
        "price_tier user_source bids bidders bid_share lot_share",
        [
            ("High", "uncertain", 1, 1, 1, 1),
            ("Low", "portal", 2, 0, 1, 1),
            ("Mid", "portal", 2, 1, 0.5, 1),
            ("Mid", "rest", 2, 1, 0.5, 1),
        ],
    ),
    "price_formation_report": (
        "price_tier participation lots_above_initial median_ratio",
        [
            ("High", "no_focus", 0, 1),
            ("Low", "focus_won", 1, 2.25),
            ("Mid", "focus_won", 1, 2.5),
        ],
    ),
    "revenue_attribution_report": (
        "house_id hammer_eur fee_eur focus_hammer_eur price_increment_eur increment_per_click",
        [(1, 134, Decimal("18.4"), 34, 20, 2.5), (2, 0, 7, 0, 0, None)],
    ),
    "increment_by_method": (
        "calculation_method price_tier lots price_increment_eur",
        [
            *[
                ("Total", "High", 1, 0),
                ("Total", "Low", 1, 5),
                ("Total", "Mid", 1, 15),
                ("Total", "Total", 3, 20),
            ],
            *[("focus_first", "Low", 1, 5), ("focus_first", "Total", 1, 5)],
            *[("no_focus", "High", 1, 0), ("no_focus", "Total", 1, 0)],
            *[("prior_bid", "Mid", 1, 15), ("prior_bid", "Total", 1, 15)],
        ],
    ),
    "top_increment_lots": (
        "lot_rank lot_id price_increment house_share",
        [(1, 1, 150, 0.75), (2, 2, 50, 0.25)],
    ),
    "underbidder_list": (
        "house_id user_id lots focus_lots highest_amount",
        [(1, ADA, 1, 0, 200)],
    ),
    "bidder_activity_profile": (
        "house_id user_id bids lots won_lots won_value",
        [
            (1, ADA, 2, 1, 0, 0),
            (1, BO, 2, 1, 1, 250),
            (1, CY, 1, 1, 2, 1090),
            (2, ADA, 0, 0, 1, 30),
        ],
    ),
    "registration_to_bid_conversion": (
        "user_source registrants converted median_wait_seconds",
        [("portal", 1, 1, 5)],
    ),
    "lot_click_performance": (
        "lot_id clicks clicks_before_end bids",
        [(1, 3, 2, 4), (2, 0, 0, 1), (3, 0, 0, 0), (9, 0, 0, 0)],
    ),
    "lot_bidding_summary": (
        "lot_id raises lead_changes top_user_id runner_up_amount",
        [(1, 4, 3, BO, 200), (2, 1, 0, CY, None)],
    ),
    "bidder_identity_clusters": (
        "user_id cluster_id cluster_size",
        [(ADA, ADA, 2), (BO, ADA, 2)],
    ),
    "bidder_cohort_retention": (
        "user_source report_month retention won_lots value_per_user_eur",
        [
            *[
                ("portal", "2030-03", 1, 1, 25),
                ("portal", "2030-04", 0, 0, 25),
                ("portal", "2030-05", 0, 0, 25),
            ],
            *[
                ("rest", "2030-03", 1, 0, 0),
                ("rest", "2030-04", 0, 0, 0),
                ("rest", "2030-05", 1, 1, 30),
            ],
            ("uncertain", "2030-03", 1, 2, 109),
            *[("uncertain", "2030-04", 0, 0, 109), ("uncertain", "2030-05", 0, 0, 109)],
        ],
    ),
    "multi_touch_attribution": (
        "credit_model user_source won_lots won_value_eur",
        [
            *[("first", "portal", 1, 25), ("first", "uncertain", 2, 109)],
            *[("last", "portal", 1, 25), ("last", "uncertain", 2, 109)],
            *[
                ("linear", "portal", 0.5, 12.5),
                ("linear", "rest", 0.5, 12.5),
                ("linear", "uncertain", 2, 109),
            ],
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_rows(spark, inputs, name):
    columns, expected_rows = EXPECTED_RESULTS[name]
    assert (
        collect_sorted_rows(JOBS[name](spark, inputs, SETTINGS), *columns.split())
        == expected_rows
    )


def test_audits_count_integrity_violations_and_overlapping_ids(spark, tmp_path):
    inputs = write_tables(
        tmp_path,
        auctions=[(1, 1, None, None)],
        inventory=[
            (1, 1, 1, 99, None),
            (2, 1, None, None, None),
            (1, 2, 1, None, None),
        ],
        lot_wins=[
            (1, 1, None, 2, None, None, None),
            (7, 1, 10, None, None, None, None),
        ],
        entered_bids=[
            (1, 1, 1, ADA, 5, None, None),
            (2, 1, 8, BO, 5, "2030-03-09", None),
            (1, 2, 1, BO, 5, "2030-03-09", None),
        ],
    )
    house_1_failed_checks = [
        "auction_without_end",
        "bid_without_lot",
        "bid_without_time",
        "lot_unknown_category",
    ]
    house_1_failed_checks += [
        "lot_without_auction",
        "win_unknown_bid",
        "win_without_amount",
        "win_without_lot",
    ]
    violations = collect_sorted_rows(JOBS["source_integrity_audit"](spark, inputs))
    assert violations == [
        *((1, check, 1) for check in house_1_failed_checks),
        (2, "lot_without_auction", 1),
    ]
    assert collect_sorted_rows(JOBS["cross_house_id_overlap"](spark, inputs)) == [
        (1, 2, 1, 2, 1, 2, 0),
        (2, 1, 1, 1, 1, 1, 0),
    ]
