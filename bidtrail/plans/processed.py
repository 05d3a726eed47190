"""Processed layer: tracked bids joined to lots, users, traffic sources and wins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidtrail.operators import attribution, listings, lists, matching, sales, wins
from bidtrail.operators.columns import LOT_BID_COLUMNS
from bidtrail.operators.ranges import LotRanges
from bidtrail.operators.relational import broadcast_if_small, lookup, union_by_name
from bidtrail.plans import raw
from bidtrail.plans.run import Run, table


@table(cluster_by=["lot_id", "house_id"], in_ranges=True)
def lots_with_tracked_bids(run: Run) -> DataFrame:
    """Tracked or sold lots in the period, with one row per tracked bid."""
    lots, bids = run.all_shared(raw.extract_auction_lots, raw.clean_tracked_bids)
    lots_with_house = lookup(
        lots, run.for_lookup(raw.houses).drop("is_client"), ["house_id"]
    )
    return matching.join_lots_to_bids(
        lots_with_house, bids.drop("house_name")
    ).selectExpr(*LOT_BID_COLUMNS)


def get_recorded_bids(run: Run) -> DataFrame:
    """Return entered bids without building the extract, for callers that join them to the period's lots anyway."""
    if run.has(raw.extract_entered_bids):
        return run.rows(raw.extract_entered_bids)
    return sales.filter_timestamped_bids(run.read_for_period("entered_bids"))


def _match_bids(
    run: Run, tracked_bids: DataFrame, recorded_bids: DataFrame
) -> DataFrame:
    return matching.match_bids(
        tracked_bids, recorded_bids, run.settings.match_tolerance_seconds
    )


@table()
def matched_bids(run: Run) -> DataFrame:
    """Bids tracked on the pages of the period's lots, matched to the house's own bid records."""
    matches = _match_bids(run, raw.get_reusable_first_bids(run), get_recorded_bids(run))
    return matching.join_bids_to_lots(
        matches.filter("url IS NOT NULL"), run.rows(raw.extract_auction_lots)
    )


@table()
def identified_bids(run: Run) -> DataFrame:
    """Tracked bids and untracked sales, with the user where known."""
    lots, currencies = run.together(
        lambda: run.shared(raw.extract_auction_lots),
        lambda: broadcast_if_small(
            matching.get_house_currencies(raw.get_reusable_first_bids(run))
        ),
    )
    tracked_bids = raw.get_reusable_first_bids(run)
    recorded_bids = get_recorded_bids(run)
    ranges = LotRanges(tracked_bids, recorded_bids, lots)
    matches = _match_bids(
        run, ranges.gather(tracked_bids), ranges.gather(recorded_bids)
    )
    bids = union_by_name(
        matching.join_bids_to_lots(matches, lots, ranges),
        matching.find_untracked_sales(lots, tracked_bids),
    )
    return matching.impute_bids_from_sales(
        bids, currencies, run.settings.default_currency
    ).select(*matching.IDENTIFIED_COLUMNS)


@table()
def lot_listings(run: Run) -> DataFrame:
    """The portal category of each listing under which a lot's bids are reported."""
    listings_df = run.rows(raw.combine_listings)
    if run.settings.latest_listing_only:
        listings_df = listings.get_latest_per_lot(listings_df)
    return listings.get_listed_categories(listings_df)


@table(cluster_by=["lot_id", "house_id"], in_ranges=True)
def attributed_bids(run: Run) -> DataFrame:
    """Tracked bids and untracked sales with their user, each attributed to a traffic source."""
    bids, listing_categories = run.together(
        lambda: run.shared(identified_bids), lambda: run.rows(lot_listings)
    )
    lots = run.shared(raw.extract_auction_lots)
    houses = run.for_lookup(raw.houses)
    rates = run.for_lookup(raw.currency_rates)
    ranges = LotRanges(bids, lots)
    bids_with_rate = lists.with_euro_rate(bids, rates)
    bids_with_source = attribution.attribute_sources(
        bids_with_rate, run.settings.traffic, run.settings.users_per_house, ranges
    )
    return attribution.with_lot_details(
        bids_with_source, lots, houses, listing_categories, ranges
    )


@table(cluster_by=["lot_id", "house_id"], in_ranges=True)
def winning_bids(run: Run) -> DataFrame:
    """Bids on sold lots, with exactly one winning bid per lot and its commissions."""
    return _build_winning_bids(run, run.shared(attributed_bids))


def _build_winning_bids(run: Run, bids: DataFrame) -> DataFrame:
    return wins.winning_bids(
        bids, run.for_lookup(raw.currency_rates), run.settings.house_commission_rate
    )


@table()
def lean_bids(run: Run) -> DataFrame:
    """Attributed bids without the descriptive columns, which no report uses."""
    return run.rows(attributed_bids).drop(*wins.DESCRIPTIVE_COLUMNS)


def get_reusable_bids(run: Run) -> DataFrame:
    """Return `lean_bids` for reuse, checkpointing it unless `attributed_bids` is already materialized."""
    return run.rows(lean_bids) if run.has(attributed_bids) else run.shared(lean_bids)


@table()
def bid_outcomes(run: Run) -> DataFrame:
    """Winning bids projected to the columns used in aggregations."""
    winning_bids_df = (
        run.rows(winning_bids)
        if run.has(winning_bids)
        else _build_winning_bids(run, get_reusable_bids(run))
    )
    return winning_bids_df.selectExpr(*wins.OUTCOME_COLUMNS)


def get_reusable_outcomes(run: Run) -> DataFrame:
    """Return `bid_outcomes` for reuse, checkpointing it unless `winning_bids` is already materialized."""
    return run.rows(bid_outcomes) if run.has(winning_bids) else run.shared(bid_outcomes)
