"""Date and time expressions for UTC timestamps stored as TIMESTAMP_NTZ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from bidtrail.settings import Period


def in_period(timestamp: str, period: Period) -> Column:
    """Check whether the timestamp is in the period. Supports predicate pushdown to file and database scans."""
    return expr(
        f"{timestamp} >= TIMESTAMP_NTZ '{period.start}' AND {timestamp} < TIMESTAMP_NTZ '{period.end}'"
    )


def month_of(timestamp: str) -> Column:
    """Format a timestamp or date as yyyy-MM."""
    return expr(f"date_format({timestamp}, 'yyyy-MM')")


def month_start(timestamp: str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key for large tables than a formatted string."""
    return expr(f"trunc(CAST({timestamp} AS DATE), 'MONTH')")


def not_in_months(month_col: str, excluded_months: Sequence[str]) -> Column:
    """Check that a yyyy-MM column is not one of the excluded months."""
    return ~col(month_col).isin(list(excluded_months))


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds elapsed. Unlike `timestampdiff`, subtraction ignores DST in the session time zone."""
    return expr(f"CAST({end} - {start} AS BIGINT)")


def to_absolute_seconds(timestamp: str) -> Column:
    """Return whole seconds since 0001-01-01, an epoch chosen so that truncation always rounds down."""
    return seconds_between("TIMESTAMP_NTZ '0001-01-01'", timestamp)
