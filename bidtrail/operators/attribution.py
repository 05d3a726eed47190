"""Attribute every bid to a traffic source.

The input is the identified bids: tracked bids with their user, plus the sales the tracker missed.
User ids are treated as global across houses unless `per_house` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bidtrail.functions.expressions import column_map, aliased_columns
from bidtrail.functions.numbers import to_euros
from bidtrail.functions.traffic import inferred_source, is_focus, source_votes
from bidtrail.operators.columns import ATTRIBUTED_COLUMNS, LOT_KEY
from bidtrail.operators.ranges import LotRanges
from bidtrail.operators.relational import fill_missing, lookup
from bidtrail.settings import TrafficSources


def _user_key(per_house: bool) -> list[str]:
    return ["user_id", "house_id"] if per_house else ["user_id"]


def infer_user_sources(
    bids: DataFrame, traffic: TrafficSources, per_house: bool = False
) -> DataFrame:
    """Infer each user's traffic source by majority vote over their bids with a known source."""
    return (
        bids.filter("user_id IS NOT NULL AND traffic_source IS NOT NULL")
        .groupBy(*_user_key(per_house))
        .agg(*source_votes(traffic))
        .withColumn("inferred_source", inferred_source(traffic))
        .withColumnsRenamed({"focus_votes": "focus_bids", "other_votes": "other_bids"})
    )


def get_first_touch_sources(
    bids: DataFrame, traffic: TrafficSources, per_house: bool = False
) -> DataFrame:
    """Return the source of the first bid per lot and user, imputing null sources with the user's inferred source.

    `recredited_rows` counts the bids reattributed to the focus source because it was the first touch on the lot.
    `assumed_source` is the user's inferred source, set only if at least one of the bids was imputed.
    """
    user_key = _user_key(per_house)
    user_sources = infer_user_sources(bids, traffic, per_house).selectExpr(
        *user_key, "inferred_source AS source"
    )
    user_bids = bids.filter("user_id IS NOT NULL").selectExpr(
        "lot_id",
        *user_key,
        "event_ts",
        "traffic_source AS source",
        "traffic_source IS NULL AS is_assumed",
    )
    first_touch = "min(struct(event_ts, source, from_focus))"
    return (
        fill_missing(user_bids, "source", user_sources, user_key)
        .withColumn("from_focus", is_focus("source", traffic))
        .groupBy("lot_id", *user_key)
        .agg(
            *aliased_columns(
                first_source=f"{first_touch}.source",
                first_ts=f"{first_touch}.event_ts",
                bid_rows="count(*)",
                recredited_rows=f"IF({first_touch}.from_focus, count_if(NOT from_focus), 0)",
                assumed_source="max(source) FILTER (WHERE is_assumed)",
            )
        )
    )


def attribute_sources(
    bids: DataFrame,
    traffic: TrafficSources,
    per_house: bool = False,
    ranges: LotRanges | None = None,
) -> DataFrame:
    """Impute missing traffic sources and add `bidder_source`, the source each bid is attributed to.

    If a user's first touch on a lot is the focus source, all their bids on that lot are attributed to it.
    Pass the same `ranges` as for `with_lot_details` to shuffle the bids only once for both steps.
    """
    join_keys = ["lot_id", *_user_key(per_house)]
    source_updates = (
        get_first_touch_sources(bids, traffic, per_house)
        .filter("recredited_rows > 0 OR assumed_source IS NOT NULL")
        .selectExpr(
            *join_keys,
            "assumed_source",
            "IF(recredited_rows > 0, first_source, NULL) AS new_credit",
        )
    )
    source_cols = column_map(
        bidder_source="coalesce(new_credit, traffic_source, assumed_source)",
        traffic_source="coalesce(traffic_source, assumed_source)",
    )
    # A skewed lot may have too many users to replicate to each of its ranges.
    join_fn = lookup if ranges is None or ranges.crowded else ranges.lookup
    return (
        join_fn(bids, source_updates, join_keys)
        .withColumns(source_cols)
        .drop("assumed_source", "new_credit")
    )


def with_lot_details(
    attributed_bids: DataFrame,
    lots: DataFrame,
    houses: DataFrame,
    listed_categories: DataFrame,
    ranges: LotRanges,
) -> DataFrame:
    """Enrich attributed bids with lot, house and euro hammer price, emitting one row per bid and listing of its lot.

    The bids must already have `euro_rate`, since joining it later could break their partitioning by `ranges`.
    """
    listing_counts = listed_categories.groupBy(*LOT_KEY, "category_name").agg(
        *aliased_columns(listings="count(*)")
    )
    detail_cols = column_map(
        is_client="match_type = 'winning' OR is_client",
        has_entered_match="match_type IN ('strict', 'relaxed')",
        hammer_price_eur=to_euros("hammer_price"),
    )
    listed_bids = ranges.lookup(attributed_bids, listing_counts, LOT_KEY)
    bids = ranges.lookup(
        listed_bids, lookup(lots, houses, ["house_id"]), LOT_KEY, "inner"
    )
    listing_index = expr("explode(sequence(1, coalesce(listings, 1)))")
    return (
        bids.withColumns(detail_cols)
        .withColumn("listing", listing_index)
        .selectExpr(*ATTRIBUTED_COLUMNS)
    )
