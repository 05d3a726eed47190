"""Raw layer: inputs filtered to the period and houses in scope, and deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidtrail.functions.times import in_period
from bidtrail.operators import listings, lists, sales, tracking
from bidtrail.operators.ranges import LotRanges
from bidtrail.plans.run import Run, table
from bidtrail.settings import Period


@table(bounded_by="houses")
def houses(run: Run) -> DataFrame:
    """Auction houses in scope, one row per house."""
    return lists.clean_houses(run.read_list("houses"))


@table(bounded_by="currency_rates")
def currency_rates(run: Run) -> DataFrame:
    """Annual average exchange rates, in euros per unit of each currency."""
    return lists.clean_rates(run.read_list("currency_rates"))


@table(bounded_by="house_pricing")
def house_pricing(run: Run) -> DataFrame:
    """Fee terms per house, with the minimum and fixed fees in euros."""
    return lists.clean_pricing(
        run.read_list("house_pricing"), run.for_lookup(currency_rates)
    )


@table(bounded_by="categories")
def categories(run: Run) -> DataFrame:
    """House and portal category names."""
    return run.read("categories")


@table()
def period_lots(run: Run) -> DataFrame:
    """Lots from auctions that end in the period."""
    return sales.get_lots_in_period(
        *map(run.read_for_period, ["auctions", "inventory"]), run.settings.period
    )


@table()
def extract_auction_lots(run: Run) -> DataFrame:
    """Lots from the period's auctions, with category, opening price, sale result and charges."""
    sale_results = map(run.read_for_period, ["lot_wins", "bid_audit"])
    return sales.with_sale_results(
        run.rows(period_lots), run.for_lookup(categories), *sale_results
    )


@table()
def extract_entered_bids(run: Run) -> DataFrame:
    """Bids recorded by the houses on lots from the period's auctions."""
    return sales.get_bids_on_lots(
        run.read_for_period("entered_bids"), run.rows(period_lots)
    )


def _read_listings(run: Run, **store_periods: Period) -> DataFrame:
    return listings.extract_store_listings(
        run.read("listings"),
        run.for_lookup(categories),
        run.for_lookup(houses),
        store_periods,
    )


@table()
def extract_archive_listings(run: Run) -> DataFrame:
    """House listings from the portal's archive store."""
    return _read_listings(run, archive=run.settings.archive_period)


@table()
def extract_live_listings(run: Run) -> DataFrame:
    """House listings from the portal's live store."""
    return _read_listings(run, live=run.settings.live_period)


@table(cluster_by=["lot_ref", "category_id"])
def combine_listings(run: Run) -> DataFrame:
    """Distinct listings from both portal stores; a relisted lot has multiple rows."""
    extracts = extract_archive_listings, extract_live_listings
    if any(map(run.has, extracts)):
        return listings.union_distinct(*map(run.rows, extracts))
    return listings.union_distinct(
        _read_listings(
            run, archive=run.settings.archive_period, live=run.settings.live_period
        )
    )


def extract_run_bids(run: Run, events: DataFrame) -> DataFrame:
    """Extract the placed bids that match the run's settings from a batch or stream of events."""
    settings = run.settings
    return tracking.extract_placed_bids(
        events, run.for_lookup(houses), settings.aliases, settings.tracked_bid_period
    )


@table()
def placed_bids(run: Run) -> DataFrame:
    """Bids from the event log, with the lot ID parsed from each bid's URL."""
    return extract_run_bids(run, run.read("tracking_events"))


@table()
def extract_tracked_bids(run: Run) -> DataFrame:
    """Tracked bids with house, lot and amount, including duplicates."""
    return tracking.fill_missing_lot_ids(run.shared(placed_bids))


@table()
def correct_bid_currency(run: Run) -> DataFrame:
    """Tracked bids with per-house currency corrections applied."""
    return tracking.correct_currency(
        run.rows(extract_tracked_bids), run.settings.currency_corrections
    )


@table()
def first_tracked_bids(run: Run) -> DataFrame:
    """The earliest tracked bid per house, lot and amount."""
    return tracking.first_bids(run.rows(correct_bid_currency))


@table(cluster_by=["lot_id", "house_id"], in_ranges=True)
def clean_tracked_bids(run: Run) -> DataFrame:
    """The earliest tracked bid per house, lot and amount, with house name and portal category."""
    listing_categories = listings.get_listed_categories(run.rows(combine_listings))
    tracked_bids = run.rows(correct_bid_currency)
    ranges = LotRanges(tracked_bids, listing_categories)
    first_bids = tracking.first_bids(
        ranges.gather(tracked_bids) if run.is_broadcast(houses) else tracked_bids
    )
    return tracking.with_house_and_category(
        first_bids, run.for_lookup(houses), listing_categories, ranges
    )


def get_reusable_first_bids(run: Run) -> DataFrame:
    """Return `first_tracked_bids` for reuse, checkpointing it unless `clean_tracked_bids` is already materialized."""
    if run.has(clean_tracked_bids):
        return run.rows(clean_tracked_bids).drop(
            "house_name", "is_client", "category_name"
        )
    return run.shared(first_tracked_bids)


@table()
def extract_registrations(run: Run) -> DataFrame:
    """Registrations completed at the houses during the period."""
    events = run.read("tracking_events").filter(
        in_period("event_ts", run.settings.period)
    )
    return tracking.registrations(events, run.for_lookup(houses), run.settings.aliases)


def preload_bids_and_registrations(run: Run) -> None:
    """Load bids and registrations in a single scan of the event log, unless either is already materialized."""
    tables = (placed_bids, extract_registrations)
    settings = run.settings
    if any(map(run.has, tables)):
        return
    events = run.read("tracking_events")
    periods = (settings.tracked_bid_period, settings.period)
    bids, registrations = tracking.extract_bids_and_registrations(
        events, run.for_lookup(houses), settings.aliases, *periods
    )
    run.adopt(placed_bids, bids)
    run.adopt(extract_registrations, registrations)


@table()
def monthly_clicks(run: Run) -> DataFrame:
    """Portal clicks per house and month."""
    clicks = run.read("tracking_clicks")
    settings = run.settings
    clicks_by_month = tracking.monthly_clicks(
        clicks, run.for_lookup(houses), settings.aliases, settings.period
    )
    return clicks_by_month.drop("last_click_ts")
