"""Bids, registrations and clicks from the tracker logs, which record the traffic source but not the user."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from bidtrail.functions.expressions import column_map, aliased_columns
from bidtrail.functions.numbers import parse_amount
from bidtrail.functions.times import month_of, month_start, in_period
from bidtrail.functions.traffic import resolve_program_id
from bidtrail.functions.urls import lot_in_url
from bidtrail.operators.columns import BID_KEY, LOT_KEY
from bidtrail.operators.ranges import RANGE_COLUMN, LotRanges, with_range_key
from bidtrail.operators.relational import fill_missing, keep_first, lookup
from bidtrail.settings import HouseAlias, Period

IS_BID = "event_category = 'bid' AND event_action = 'placed'"
IS_REGISTRATION = "event_category = 'registration' AND event_action = 'completed'"
HAS_VALUE = "coalesce(trim(event_value), '') <> ''"

LABEL_KEY = ["event_label", "house_id"]
FIRST_BID_ORDER = ["event_ts", "session_id", "traffic_source", "currency", "url"]
TRACKED_BID_COLUMNS = [
    "house_id",
    "lot_id",
    "url",
    "event_label",
    "amount",
    "currency",
    "traffic_source",
    "session_id",
    "event_ts",
]
REGISTRATION_COLUMNS = ["house_id", "traffic_source", "session_id", "event_ts"]


def with_house_id(
    log_df: DataFrame,
    houses: DataFrame,
    aliases: Sequence[HouseAlias],
    keep_unknown: bool = False,
) -> DataFrame:
    """Resolve each row's program to a `house_id`. Unmatched rows are dropped, or get a null id if `keep_unknown`."""
    house_lookup = houses.selectExpr("CAST(house_id AS STRING) AS program", "house_id")
    resolved_df = log_df.withColumn("program", resolve_program_id(aliases))
    return resolved_df.join(
        house_lookup, "program", "left" if keep_unknown else "inner"
    ).drop("program")


def with_bid_details(events: DataFrame) -> DataFrame:
    """Parse `lot_id` from each event's URL and `amount` from its value. Each is null if it cannot be parsed."""
    return events.withColumns(
        column_map(lot_id=lot_in_url("url"), amount=parse_amount("event_value"))
    )


def extract_placed_bids(
    events: DataFrame, houses: DataFrame, aliases: Sequence[HouseAlias], period: Period
) -> DataFrame:
    """Extract the houses' bids in the period that have a non-blank value. Stateless, so it also works on streams."""
    bids = events.filter(f"{IS_BID} AND {HAS_VALUE}").filter(
        in_period("event_ts", period)
    )
    return with_bid_details(with_house_id(bids, houses, aliases)).selectExpr(
        *TRACKED_BID_COLUMNS
    )


def map_labels_to_lots(bids: DataFrame) -> DataFrame:
    """Map each house and event label to the smallest lot id in its bids' URLs, or null if there is none."""
    return bids.groupBy(*LABEL_KEY).agg(*aliased_columns(lot_id="min(lot_id)"))


def fill_missing_lot_ids(bids: DataFrame) -> DataFrame:
    """Fill `lot_id` from the event label for bids placed outside a lot page, such as in a live sale."""
    return fill_missing(bids, "lot_id", map_labels_to_lots(bids), LABEL_KEY)


def correct_currency(bids: DataFrame, corrections: Mapping[int, str]) -> DataFrame:
    """Override the currency on all bids of the given houses. Amounts are not converted."""
    overrides = [
        when(col("house_id") == house_id, currency)
        for house_id, currency in corrections.items()
    ]
    return bids.withColumn("currency", coalesce(*overrides, "currency"))


def first_bids(bids: DataFrame) -> DataFrame:
    """Deduplicate bids, keeping the earliest event. Duplicates come from page reloads and redeliveries."""
    return keep_first(
        bids.drop("event_label"), with_range_key(BID_KEY, bids), FIRST_BID_ORDER
    )


def first_bid_candidates(bids: DataFrame) -> DataFrame:
    """Keep every bid that could be a first bid once other batches arrive. `by_label` flags URLs without a lot id."""
    return keep_first(bids, [*BID_KEY, "event_label", "by_label"], FIRST_BID_ORDER)


def compute_label_updates(known_labels: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the batch's labels with their updated `lot_id`, their `former_lot_id` and an `are_new` flag."""
    previous_labels = known_labels.selectExpr(
        *LABEL_KEY, "lot_id AS former_lot_id", "false AS are_new"
    )
    labels = lookup(map_labels_to_lots(batch_df), previous_labels, LABEL_KEY)
    return labels.withColumns(
        column_map(lot_id="least(lot_id, former_lot_id)", are_new="are_new IS NULL")
    )


def apply_label_updates(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Update the `lot_id` of `by_label` candidates to their label's current lot, if the label is in `labels`."""
    current_labels = labels.selectExpr(*LABEL_KEY, "lot_id AS label_lot_id")
    updated_df = lookup(candidates.filter("by_label"), current_labels, LABEL_KEY)
    updated_df = updated_df.withColumn(
        "lot_id", coalesce("label_lot_id", "lot_id")
    ).drop("label_lot_id")
    return candidates.filter("NOT by_label").unionByName(updated_df)


def with_house_and_category(
    bids: DataFrame, houses: DataFrame, listed_categories: DataFrame, ranges: LotRanges
) -> DataFrame:
    """Add the house name, the client flag and a single portal category, even for lots listed more than once."""
    categories = listed_categories.groupBy(*LOT_KEY).agg(
        *aliased_columns(category_name="max(category_name)")
    )
    return ranges.lookup(lookup(bids, houses, ["house_id"]), categories, LOT_KEY).drop(
        RANGE_COLUMN
    )


def registrations(
    events: DataFrame, houses: DataFrame, aliases: Sequence[HouseAlias]
) -> DataFrame:
    """Return the registrations completed at the given houses, including duplicates."""
    registration_events = with_house_id(events.filter(IS_REGISTRATION), houses, aliases)
    return registration_events.select(*REGISTRATION_COLUMNS)


def extract_bids_and_registrations(
    events: DataFrame,
    houses: DataFrame,
    aliases: Sequence[HouseAlias],
    bid_period: Period,
    registration_period: Period,
) -> tuple[DataFrame, DataFrame]:
    """Compute `extract_placed_bids` and `registrations`, each for its own period, in a single scan of the log."""
    is_bid = expr(IS_BID) & in_period("event_ts", bid_period)
    is_registration = expr(IS_REGISTRATION) & in_period("event_ts", registration_period)
    # Parquet cannot evaluate the value check, so including it in the first filter would block that filter's pushdown.
    filtered_events = events.filter(is_bid | is_registration).filter(
        f"{IS_REGISTRATION} OR {HAS_VALUE}"
    )
    enriched_events = with_bid_details(with_house_id(filtered_events, houses, aliases))
    combined_df = enriched_events.selectExpr(
        *TRACKED_BID_COLUMNS, f"{IS_BID} AS is_bid"
    ).checkpoint()
    return combined_df.filter("is_bid").drop("is_bid"), combined_df.filter(
        "NOT is_bid"
    ).select(*REGISTRATION_COLUMNS)


def monthly_clicks(
    clicks: DataFrame, houses: DataFrame, aliases: Sequence[HouseAlias], period: Period
) -> DataFrame:
    """Compute the click count and latest click timestamp per house and month of the period."""
    return (
        with_house_id(clicks.filter(in_period("event_ts", period)), houses, aliases)
        .groupBy("house_id", month_start("event_ts").alias("click_month"))
        .agg(*aliased_columns(clicks="count(*)", last_click_ts="max(event_ts)"))
        .withColumn("click_month", month_of("click_month"))
    )
