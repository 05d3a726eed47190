"""Extract, deduplicate and upsert lot listings from the portal's archive and live stores."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bidtrail.functions.expressions import column_map, aliased_columns
from bidtrail.functions.numbers import parse_id
from bidtrail.functions.times import in_period
from bidtrail.functions.urls import last_segment
from bidtrail.operators.relational import semi_join, keep_last, union_by_name
from bidtrail.settings import Period

LISTING_COLUMNS = [
    "listing_id",
    "title",
    "lot_ref",
    "url",
    "house_id",
    "category_id",
    "category_name",
    "created_ts",
    "updated_ts",
]
_VERSION_ORDER_COLUMNS = [
    "updated_ts",
    "store",
    "created_ts",
    "title",
    "url",
    "category_id",
    "house_id",
]


def extract_store_listings(
    listings: DataFrame,
    categories: DataFrame,
    houses: DataFrame,
    periods: Mapping[str, Period],
) -> DataFrame:
    """Return the given houses' listings created within their store's period. `lot_ref` is the last URL segment."""
    store_conditions = (
        (col("store") == store) & in_period("created_ts", period)
        for store, period in periods.items()
    )
    period_listings = listings.filter(reduce(or_, store_conditions))
    return (
        semi_join(period_listings, houses, ["house_id"])
        .join(categories, "category_id", "left")
        .withColumn("lot_ref", last_segment("url"))
        .selectExpr(*LISTING_COLUMNS)
    )


def union_distinct(*extracts: DataFrame) -> DataFrame:
    """Union the store extracts and drop exact duplicates. Revised or relisted lots keep all their rows."""
    return union_by_name(*extracts).distinct()


def get_latest_per_lot(listings: DataFrame) -> DataFrame:
    """Return each lot's most recently updated listing, with a count of the lot's `versions`."""
    order_columns = [
        "updated_ts",
        "listing_id",
        "created_ts",
        "title",
        "url",
        "category_id",
    ]
    listings_with_ref = listings.filter("lot_ref <> ''")
    return keep_last(
        listings_with_ref,
        ["lot_ref", "house_id"],
        order_columns,
        *aliased_columns(versions="count(*)"),
    )


def get_listed_categories(listings: DataFrame) -> DataFrame:
    """Return the lot, house and portal category of each listing whose `lot_ref` parses as a lot id."""
    lots = listings.select(
        parse_id("lot_ref").alias("lot_id"), "house_id", "category_name"
    )
    return lots.filter("lot_id IS NOT NULL")


def get_latest_versions(listings: DataFrame) -> DataFrame:
    """Return the latest version of each raw listing, as the initial target table for `upsert`."""
    return keep_last(listings, ["listing_id"], _VERSION_ORDER_COLUMNS).withColumn(
        "outcome", lit("kept")
    )


def upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert raw listings into a table of latest versions, ignoring stale updates.

    `outcome` is relative to the initial load: 'inserted', 'updated' or 'kept' (unchanged). The merge is
    idempotent.
    """
    versions = target.unionByName(updates, allowMissingColumns=True)
    # Incoming rows have a null outcome, so the existing row takes precedence when the two are otherwise equal.
    latest_versions = keep_last(
        versions,
        ["listing_id"],
        _VERSION_ORDER_COLUMNS,
        *aliased_columns(was_there="any(outcome IN ('kept', 'updated'))"),
    )
    outcome_expr = (
        "coalesce(outcome, CASE WHEN was_there THEN 'updated' ELSE 'inserted' END)"
    )
    return latest_versions.withColumns(column_map(outcome=outcome_expr)).drop(
        "was_there"
    )
