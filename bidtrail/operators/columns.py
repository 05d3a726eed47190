"""Keys and column lists shared across tables."""

# Lot ids are not unique across houses. `lot_id` comes first because sorts are fastest with a selective leading key.
LOT_KEY = ["lot_id", "house_id"]
# The tracker does not record bid ids, so a tracked bid is identified by its lot and amount.
BID_KEY = [*LOT_KEY, "amount"]
HOUSE_MONTH_KEY = ["house_id", "report_month"]

TOTAL_LABEL = "Total"

SALE_COLUMNS = [
    "house_id",
    "auction_id",
    "start_ts",
    "end_ts",
    "sale_month",
    "lot_id",
    "lot_category",
    "lot_end_ts",
    "hammer_price",
    "initial_price",
    "winning_bid_id",
    "winner_id",
    "buyers_premium",
    "commission",
]
LOT_BID_COLUMNS = [
    *SALE_COLUMNS,
    "house_name",
    "is_client",
    "url",
    "category_name",
    "amount",
    "currency",
    "traffic_source",
    "session_id",
    "event_ts",
]
ATTRIBUTED_COLUMNS = [
    *(name for name in LOT_BID_COLUMNS if name != "lot_end_ts"),
    "hammer_price_eur",
    "entered_bid_id",
    "user_id",
    "bid_type",
    "has_entered_match",
    "match_type",
    "bidder_source",
]
