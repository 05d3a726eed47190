"""Analytics layer: price tiers, price increments, funnel metrics and fees."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidtrail.operators import fees, funnel, increments, tiers
from bidtrail.plans import processed, raw
from bidtrail.plans.run import Run, table


@table()
def lot_prices(run: Run) -> DataFrame:
    """The price used to assign each lot to a tier."""
    return tiers.compute_lot_prices(run.rows(processed.lean_bids))


@table()
def lot_price_tiers(run: Run) -> DataFrame:
    """Price tier (Low, Mid or High) per lot, based on exact percentiles across all lots."""
    prices = run.shared(lot_prices)
    percentiles = run.settings.price_tiers
    return tiers.assign_tiers(
        prices, tiers.compute_exact_thresholds(prices, percentiles), percentiles
    )


@table()
def lot_price_tiers_approx(run: Run) -> DataFrame:
    """Price tier (Low, Mid or High) per lot, based on approximate percentiles across all lots."""
    prices = run.shared(lot_prices)
    percentiles = run.settings.price_tiers
    tiered_lots = tiers.assign_tiers(
        prices, tiers.compute_approx_thresholds(prices, percentiles), percentiles
    )
    return tiered_lots.drop("house_name", "tier_range", "percentile_range")


@table(cluster_by=["price_tier", "bidder_source"])
def bids_with_price_tier(run: Run) -> DataFrame:
    """Attributed bids enriched with the lot's price tier."""
    return tiers.build_tiered_bids(
        run.shared(processed.attributed_bids), run.rows(lot_price_tiers)
    )


@table(cluster_by=["price_tier", "bidder_source"])
def winning_bids_with_price_tier(run: Run) -> DataFrame:
    """Bids on sold lots, with a win flag and the lot's price tier."""
    return tiers.build_tiered_winning_bids(
        run.rows(processed.winning_bids), run.rows(lot_price_tiers)
    )


@table()
def measured_increments(run: Run) -> DataFrame:
    """Price increment per sold lot, before the join to price tiers."""
    return increments.compute_increments(
        processed.get_reusable_outcomes(run),
        run.for_lookup(raw.currency_rates),
        run.settings.traffic,
    )


@table(cluster_by=["lot_id"], in_ranges=True)
def lot_focus_increment(run: Run) -> DataFrame:
    """Price increment from focus-source bidders per sold lot, and whether one of them won."""
    # Materialize the attributed bids first so the two branches don't each recompute them.
    processed.get_reusable_bids(run)
    return increments.join_price_tiers(
        *run.all_shared(measured_increments, lot_price_tiers)
    )


def get_lot_increments(run: Run) -> DataFrame:
    """Return lot increments without computing percentiles, for callers that don't need price tiers."""
    return run.rows(
        lot_focus_increment if run.has(lot_focus_increment) else measured_increments
    )


def _get_activity_tables(run: Run) -> tuple[DataFrame, ...]:
    """Return the clicks, registrations, bids, wins and increments aggregated by the funnel and fee reports."""

    def load_outcomes() -> DataFrame:
        raw.preload_bids_and_registrations(run)
        return processed.get_reusable_outcomes(run)

    clicks, wins = run.together(lambda: run.shared(raw.monthly_clicks), load_outcomes)
    return (
        clicks,
        run.shared(raw.extract_registrations),
        processed.get_reusable_bids(run),
        wins,
        get_lot_increments(run),
    )


@table()
def funnel_by_source(run: Run) -> DataFrame:
    """Click, registration, bid and win metrics per house and traffic source."""
    return funnel.compute_metrics_by_source(
        *_get_activity_tables(run), run.settings.excluded_months
    )


@table()
def funnel_stats(run: Run) -> DataFrame:
    """Funnel metrics per house and traffic source, with totals per house, per source and overall."""
    return funnel.with_totals(run.rows(funnel_by_source))


@table()
def funnel_long(run: Run) -> DataFrame:
    """Funnel metrics unpivoted to one row per metric, for charting."""
    return funnel.unpivot_metrics(run.rows(funnel_stats), run.settings.traffic)


@table()
def funnel_report(run: Run) -> DataFrame:
    """Funnel metrics with their totals, and the focus source's values as a share of the total and of its clicks."""
    return funnel.report(
        run.rows(funnel_long), run.for_lookup(raw.houses), run.settings.traffic
    )


@table()
def monthly_fee(run: Run) -> DataFrame:
    """Platform fee per house for each month with sales."""
    return fees.compute_monthly_fees(
        run.rows(processed.bid_outcomes), run.for_lookup(raw.house_pricing)
    )


@table()
def fee_calendar_gaps(run: Run) -> DataFrame:
    """Billable months in which a house had no sales."""
    billable_months = fees.get_billable_months(
        run.rows(raw.house_pricing), run.settings.period, run.settings.fee_calendar
    )
    return fees.find_calendar_gaps(
        run.in_scope(billable_months),
        run.shared(monthly_fee),
        run.for_lookup(raw.house_pricing),
    )


@table()
def monthly_focus_metrics(run: Run) -> DataFrame:
    """Metrics attributed to the focus source per house and month."""
    return fees.compute_focus_metrics(*_get_activity_tables(run), run.settings.traffic)


@table()
def house_value_tier(run: Run) -> DataFrame:
    """Value tier per billed house, based on the price increment attributed to the focus source."""
    lot_increments = get_lot_increments(run)
    billed_months = run.shared(monthly_fee).unionByName(run.rows(fee_calendar_gaps))
    return fees.value_tiers(
        billed_months,
        lot_increments,
        run.settings.excluded_months,
        run.settings.value_tiers,
    )


@table()
def fee_report(run: Run) -> DataFrame:
    """Platform fee and focus-source metrics per house and month."""
    metrics = run.rows(monthly_focus_metrics)
    gaps = run.rows(fee_calendar_gaps)
    settings = run.settings
    return fees.build_report(
        run.shared(monthly_fee),
        gaps,
        metrics,
        settings.excluded_months,
        settings.value_tiers,
    )
