"""Expressions that extract page and lot identifiers from URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Skips, without backtracking, to the last non-digit before any '?'; what remains must be 1 to 18 digits.
_TRAILING_NUMBER = r"^(?:[^?]*[^?0-9])?+([0-9]{1,18})(?:\?|\z)"


def strip_query_string(url: str) -> Column:
    """Return the URL without its query string."""
    return expr(f"substring_index({url}, '?', 1)")


def last_segment(url: str) -> Column:
    """Return the substring after the last '/', or the whole URL if it has none."""
    return expr(f"substring_index({url}, '/', -1)")


def lot_in_url(url: str) -> Column:
    """Extract the lot ID from the trailing digits before any query string; null if absent or over 18 digits."""
    return expr(
        f"CAST(nullif(regexp_extract({url}, r'{_TRAILING_NUMBER}', 1), '') AS BIGINT)"
    )
