"""Explicit schemas for all input tables. Nothing is inferred, and all timestamps are timezone-naive UTC."""

SCHEMAS = {
    # Manually maintained reference tables.
    "houses": "house_id BIGINT, house_name STRING, is_client BOOLEAN",
    "currency_rates": "currency STRING, euro_rate DECIMAL(12, 6)",
    "house_pricing": """
        house_id BIGINT, pricing_type STRING, rate DECIMAL(6, 4), min_fee DECIMAL(14, 2),
        fixed_fee DECIMAL(14, 2), currency STRING""",
    # Auction house tables. Auction, lot and bid IDs are unique only within a house.
    "auctions": "auction_id BIGINT, house_id BIGINT, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ",
    "inventory": """
        lot_id BIGINT, house_id BIGINT, auction_id BIGINT, category_id BIGINT, end_ts TIMESTAMP_NTZ""",
    "lot_wins": """
        lot_id BIGINT, house_id BIGINT, amount DECIMAL(14, 2), bid_id BIGINT, winner_id BIGINT,
        premium_pct DECIMAL(5, 2), commission DECIMAL(16, 4)""",
    "bid_audit": "lot_id BIGINT, house_id BIGINT, high_bid DECIMAL(14, 2)",
    "entered_bids": """
        entered_bid_id BIGINT, house_id BIGINT, lot_id BIGINT, user_id BIGINT, amount DECIMAL(14, 2),
        bid_ts TIMESTAMP_NTZ, bid_type STRING""",
    # Listing portal tables.
    "categories": "category_id BIGINT, category_name STRING",
    "listings": """
        listing_id BIGINT, store STRING, house_id BIGINT, title STRING, url STRING, category_id BIGINT,
        created_ts TIMESTAMP_NTZ, updated_ts TIMESTAMP_NTZ""",
    # Web tracker logs.
    "tracking_events": """
        program_id STRING, url STRING, event_category STRING, event_action STRING, event_label STRING,
        event_value STRING, currency STRING, traffic_source STRING, session_id BIGINT,
        event_ts TIMESTAMP_NTZ, load_date DATE""",
    "tracking_clicks": "program_id STRING, url STRING, event_ts TIMESTAMP_NTZ, load_date DATE",
    # Lots with pre-aggregated bidder counts, for studying the effect of the focus source.
    "study_lots": """
        lot_id BIGINT, house_id BIGINT, category_id BIGINT, initial_price DECIMAL(14, 2),
        hammer_price DECIMAL(14, 2), focus_bidders BIGINT, rival_bidders BIGINT""",
}

MANUAL_TABLES = ("houses", "currency_rates", "house_pricing")
