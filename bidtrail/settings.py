"""Run configuration: periods, houses, business rules and output locations."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must start before it ends, not {self.start} to {self.end}"
            )

    def months(self) -> list[str]:
        """Return every month that overlaps the period, formatted as yyyy-MM."""
        days = (
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days)
        )
        return sorted({f"{day:%Y-%m}" for day in days})


@dataclass(frozen=True)
class HouseAlias:
    """A mapping from a tracker program to a house, optionally restricted to pages under `url_prefix`."""

    program: str
    house_id: int
    url_prefix: str | None = None


@dataclass(frozen=True)
class TrafficSources:
    """The tracker's names for the source being analyzed and for all other known traffic."""

    focus: str = "focus"
    other: str = "other"


@dataclass(frozen=True)
class PriceTiers:
    """Lower bounds of the Mid and High price tiers, as percentiles of all lot prices."""

    mid_from: int = 50
    high_from: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.mid_from <= self.high_from < 100:
            raise ValueError(
                "tier percentiles must be in order and lie between 0 and 100"
            )


@dataclass(frozen=True)
class ValueTiers:
    """Lower bounds of the Mid and High house value tiers, as annual price increments in euros."""

    mid_from: Decimal = Decimal(10_000)
    high_from: Decimal = Decimal(100_000)

    def __post_init__(self) -> None:
        if self.mid_from > self.high_from:
            raise ValueError("the Mid value tier cannot begin above the High one")


@dataclass(frozen=True)
class FeeCalendar:
    """Exceptions to the rule that Fixed and Hybrid houses are billed every month.

    `late_joiners` are exempt from the Hybrid minimum in months without sales. So are `seasonal` houses, except in
    the months listed for them.
    """

    late_joiners: tuple[int, ...] = (118, 125, 131)
    seasonal: Mapping[int, tuple[str, ...]] = field(
        default_factory=lambda: {119: ("2025-03", "2025-05", "2025-07")}
    )


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger options for a file stream. Without an `interval`, it processes the available files and stops."""

    interval: str | None = None
    max_files_per_batch: int = 1000


@dataclass(frozen=True)
class Settings:
    """The configuration of a run. The defaults describe the 2025 analysis."""

    # Output folder for stored tables. Defaults to a session-scoped scratch folder.
    target: str | None = None
    # Catalog database in which stored tables are also registered, for dashboards and SQL users.
    database: str | None = None
    # Number of a job's versions to retain per table, including the current one.
    keep_versions: int = 5
    # Partition count for tables that streams or merges update by key. Existing tables keep their original count.
    key_buckets: int = 32
    # Delay before retrying a house after a connection failure.
    retry_pause_seconds: int = 10

    # Restricts the whole run to these houses.
    house_ids: tuple[int, ...] | None = None
    aliases: tuple[HouseAlias, ...] = (
        HouseAlias("quillhall", 101),
        HouseAlias("brennmart", 102),
        HouseAlias("77", 112),
        HouseAlias("platform", 105, "https://www.h105.example"),
        HouseAlias("platform", 108, "https://www.h108.example"),
    )

    # Reporting period for sales, clicks and registrations. Bids and listings start earlier, as they precede the sale.
    period: Period = Period(date(2025, 1, 1), date(2026, 1, 1))
    tracked_bid_period: Period = Period(date(2024, 12, 1), date(2026, 1, 1))
    archive_period: Period = Period(date(2024, 11, 1), date(2025, 5, 31))
    live_period: Period = Period(date(2025, 6, 1), date(2025, 12, 31))
    # Point-in-time cutoff: tracker rows loaded on or after this date are excluded.
    loaded_before: date | None = None
    # Months with tracker outages, excluded from all comparisons between traffic sources.
    excluded_months: tuple[str, ...] = ("2025-06", "2025-07")

    traffic: TrafficSources = TrafficSources()
    match_tolerance_seconds: int = 1
    # Enable if user IDs are only unique within a house.
    users_per_house: bool = False
    # Enable to avoid duplicating a relisted lot's bids for each listing.
    latest_listing_only: bool = False
    # A browser with more users than this is treated as a public terminal and is not used to link users.
    max_users_per_browser: int = 5
    # Number of hashed features for event types and URL parameters in the session model.
    session_features: int = 2**15

    # Currency overrides for houses whose tracker reports the wrong currency.
    currency_corrections: Mapping[int, str] = field(
        default_factory=lambda: {103: "DKK", 106: "EUR"}
    )
    default_currency: str = "SEK"
    house_commission_rate: Decimal = Decimal("0.015")
    price_tiers: PriceTiers = PriceTiers()
    value_tiers: ValueTiers = ValueTiers()
    fee_calendar: FeeCalendar = field(default_factory=FeeCalendar)

    stream: StreamTrigger = StreamTrigger()

    def digest(self) -> str:
        """Return a hash used to check whether a stored table was built with these settings."""
        return hashlib.sha256(repr(self).encode()).hexdigest()


DEFAULTS = Settings()
