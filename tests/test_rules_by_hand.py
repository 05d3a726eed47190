"""Test tie-breaking and edge cases on small inputs with hand-calculated expected results."""

from __future__ import annotations

from bidtrail.operators import fees, funnel, increments, journeys, lists, wins
from bidtrail.sources.schemas import SCHEMAS
from tests.support import create_df, collect_sorted_rows

BIDS_SCHEMA = """lot_id BIGINT, house_id BIGINT, house_name STRING, sale_month STRING, end_ts TIMESTAMP_NTZ,
    hammer_price DECIMAL(14, 2), hammer_price_eur DECIMAL(24, 4), winning_bid_id BIGINT, winner_id BIGINT,
    amount DECIMAL(14, 2), event_ts TIMESTAMP_NTZ, currency STRING, category_name STRING, session_id BIGINT,
    traffic_source STRING, url STRING, entered_bid_id BIGINT, user_id BIGINT, bid_type STRING,
    has_entered_match BOOLEAN, match_type STRING, bidder_source STRING"""
WINS_SCHEMA = f"{BIDS_SCHEMA}, winning_sign STRING"


def bid(lot_id, label, user_id, amount, hour, **overrides):
    sale_fields = {
        "lot_id": lot_id,
        "house_id": 1,
        "hammer_price": 100,
        "winning_bid_id": 77,
        "winner_id": 5,
    }
    tracking_fields = {
        "url": label,
        "event_ts": hour and f"2025-01-01 {hour:02d}:00",
        "match_type": "strict",
    }
    return (
        sale_fields
        | tracking_fields
        | {"user_id": user_id, "amount": amount}
        | overrides
    )


def test_deduplicate_wins_keeps_one_win_per_lot_and_drops_other_candidates(spark):
    bids = [
        # Each user's lowest candidate win is used, even if a higher one came first.
        bid(1, "early but high", 1, 130, 8),
        bid(1, "low but late", 1, 100, 11),
        bid(1, "between", 2, 120, 10),
        # Timestamp ties are broken by comparing user IDs as strings.
        bid(2, "user 9", 9, 100, 10),
        bid(2, "user 10", 10, 100, 10),
        # Null timestamps sort first.
        bid(3, "timed", 1, 100, 10),
        bid(3, "untimed", 2, 100, None),
        # The bid matching winning_bid_id wins. The rest lose, and anonymous bids above the hammer price are dropped.
        bid(4, "named", 1, 90, 12, entered_bid_id=77),
        bid(4, "overruled", 2, 150, 9),
        bid(4, "anonymous at the hammer", None, 100, 9),
        bid(4, "anonymous above it", None, 101, 9),
    ]
    assert collect_sorted_rows(
        wins.deduplicate_wins(create_df(spark, BIDS_SCHEMA, bids)),
        "lot_id",
        "url",
        "winning_sign",
        "amount",
    ) == [
        (1, "between", "win", 100),
        (2, "user 10", "win", 100),
        (3, "untimed", "win", 100),
        (4, "anonymous at the hammer", "not_win", 100),
        (4, "named", "win", 100),
        (4, "overruled", "not_win", 150),
    ]


def test_lot_without_win_gets_synthetic_win_from_highest_bid(spark):
    bids = [
        bid(1, "lower", 1, 50, 9, bidder_source="other"),
        bid(1, "top", 2, 80, 10, bidder_source="focus", category_name="Silver"),
        bid(1, "top", 2, 80, 10, bidder_source="focus", category_name="Glass"),
        bid(2, "unreadable", 1, None, 9),
    ]
    synthetic_wins = wins.build_synthetic_wins(create_df(spark, BIDS_SCHEMA, bids))
    columns = "url", "category_name", "user_id", "amount", "bidder_source"
    assert collect_sorted_rows(synthetic_wins, *columns) == [
        ("top", "Glass", 5, 100, "other")
    ]


def test_funnel_totals_sum_rows_except_clicks_within_house(spark):
    metrics_schema = ", ".join(
        f"{name} {'DOUBLE' if name.startswith('avg') else 'BIGINT'}"
        for name in funnel.METRICS
    )
    columns = ["house_id", "user_source", "clicks", "bids", "bidders"]
    rows = [
        (1, "focus", 10, 5, 2),
        (1, "other", 10, 4, 6),
        (2, "focus", 7, 1, 0),
        (2, "Total", 7, 2, 1),
    ]
    stats = create_df(
        spark,
        f"house_id BIGINT, user_source STRING, {metrics_schema}",
        [dict(zip(columns, row)) for row in rows],
    )
    totals = funnel.with_totals(stats).filter("'Total' IN (house_key, user_source)")
    assert collect_sorted_rows(
        totals, "house_key", *columns[1:], "avg_bids_per_user"
    ) == [
        ("1", "Total", 10, 9, 8, 1.13),
        ("2", "Total", 7, 2, 1, None),
        ("2", "Total", 7, 3, 1, 3),
        ("Total", "Total", 7, 2, 1, 2),
        ("Total", "Total", 34, 12, 9, 1.33),
        ("Total", "focus", 17, 6, 2, 3),
        ("Total", "other", 10, 4, 6, 0.67),
    ]


def test_hybrid_fee_is_null_if_either_pricing_term_is_null(spark):
    pricing_rows = [
        (1, "Hybrid", "0.1", 5, None, "EUR"),
        (2, "Hybrid", "0.1", 50, None, "EUR"),
        (3, "Hybrid", "0.1", None, None, "EUR"),
        (4, "Hybrid", None, 5, None, "EUR"),
        (5, "Hybrid", "0.1", 5, None, "ISK"),
    ]
    rates = create_df(spark, SCHEMAS["currency_rates"], [("EUR", 1)])
    pricing = lists.clean_pricing(
        create_df(spark, SCHEMAS["house_pricing"], pricing_rows), rates
    )
    sales = [
        {"house_id": house_id, "hammer_price_eur": 200, "winning_sign": "win"}
        for house_id in range(1, 6)
    ]
    monthly_fees = fees.compute_monthly_fees(
        create_df(spark, WINS_SCHEMA, sales), pricing
    )
    assert collect_sorted_rows(monthly_fees, "house_id", "fee_eur") == [
        (1, 20),
        (2, 50),
        (3, None),
        (4, None),
        (5, None),
    ]


def test_touch_attribution_lookback_window_includes_both_bounds(spark):
    win_fields = {"house_id": 1, "end_ts": "2025-04-10 12:00", "winning_sign": "win"}
    sales = [
        {"lot_id": 1, "user_id": 1, "hammer_price_eur": 80},
        {"lot_id": 2, "user_id": 2},
        {"lot_id": 3},
    ]
    sales = [win_fields | sale for sale in sales]
    touches = [
        (1, "too early", "2025-03-11 11:59:59"),
        (1, "focus", "2025-03-11 12:00"),
        (1, "mail", "2025-03-11 12:00"),
        (1, "focus", "2025-04-10 12:00"),
        (1, "other", "2025-04-10 12:00"),
        (2, "too late", "2025-04-10 12:00:01"),
    ]
    touches = create_df(
        spark, "user_id BIGINT, traffic_source STRING, event_ts TIMESTAMP_NTZ", touches
    )
    assert collect_sorted_rows(
        journeys.compute_touch_attribution(
            create_df(spark, WINS_SCHEMA, sales), touches, 30
        ).drop("house_id")
    ) == [
        ("first", "focus", 1, 80),
        ("first", "uncertain", 2, 0),
        ("last", "other", 1, 80),
        ("last", "uncertain", 2, 0),
        ("linear", "focus", 0.5, 40),
        ("linear", "mail", 0.25, 20),
        ("linear", "other", 0.25, 20),
        ("linear", "uncertain", 2, 0),
    ]


def test_diff_increments_detects_added_removed_and_changed_lots(spark):
    schema = """house_id BIGINT, lot_id BIGINT, sale_month STRING, has_focus BOOLEAN, winner_source STRING,
        price_increment DECIMAL(15, 2), price_increment_eur DECIMAL(24, 4)"""

    def create_lots_df(source_by_lot):
        rows = [
            {"house_id": 1, "lot_id": lot_id, "winner_source": source}
            for lot_id, source in source_by_lot.items()
        ]
        return create_df(spark, schema, rows)

    changes = increments.diff_increments(
        create_lots_df({1: None, 2: None, 3: None}),
        create_lots_df({1: None, 2: "focus", 4: None}),
    )
    assert collect_sorted_rows(changes, "lot_id", "change_type") == [
        (2, "changed"),
        (3, "removed"),
        (4, "added"),
    ]
