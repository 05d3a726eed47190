"""Predict a lot's hammer price from its opening price and bidding activity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidtrail.functions.expressions import column_map, aliased_columns
from bidtrail.models.linear import with_additive_fit
from bidtrail.models.splits import IS_TRAINING, data_split
from bidtrail.operators.columns import LOT_KEY
from bidtrail.operators.sales import compute_opening_prices

_NUMERIC_FEATURES = {
    "log_opening": "ln(opening_price)",
    "log_bids": "log1p(bids)",
    "log_bids_squared": "pow(log1p(bids), 2)",
    "log_bidders": "log1p(bidders)",
}


def predict_prices(
    inventory: DataFrame,
    lot_wins: DataFrame,
    bid_audit: DataFrame,
    entered_bids: DataFrame,
) -> DataFrame:
    """Predict each sold lot's price by fitting the log hammer-to-opening ratio, with house and category effects."""
    activity = entered_bids.groupBy(*LOT_KEY).agg(
        *aliased_columns(bids="count(*)", bidders="count(DISTINCT user_id)")
    )
    lots = (
        lot_wins.filter("amount > 0")
        .selectExpr(*LOT_KEY, "amount AS hammer_price")
        .join(compute_opening_prices(bid_audit.filter("high_bid > 0")), LOT_KEY)
        .join(inventory.select(*LOT_KEY, "category_id"), LOT_KEY, "left")
        .join(activity, LOT_KEY, "left")
        .fillna(0, ["bids", "bidders"])
        .withColumns(
            column_map(
                label="ln(hammer_price) - ln(opening_price)", **_NUMERIC_FEATURES
            )
        )
        .withColumn("data_split", data_split("lot_id", "label"))
        .checkpoint()
    )
    lots = with_additive_fit(
        lots, IS_TRAINING, list(_NUMERIC_FEATURES), ["house_id", "category_id"]
    )
    pred_expr = "opening_price * exp(fitted) AS predicted_price"
    return lots.selectExpr(
        "house_id",
        "lot_id",
        "hammer_price",
        "opening_price",
        "bids",
        "data_split",
        pred_expr,
    )
