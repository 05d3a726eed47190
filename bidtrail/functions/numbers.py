"""Expressions for monetary amounts and ratios. Amounts are always decimals, and ties round away from zero.

String arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def parse_amount(text: str) -> Column:
    """Parse an unsigned amount of up to 12 digits and 2 decimals, ignoring surrounding spaces; null if invalid."""
    pattern = r"^ *[0-9]{1,12}(\.[0-9]{1,2})? *\z"
    return expr(
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN CAST({text} AS DECIMAL(14, 2)) END"
    )


def parse_id(text: str) -> Column:
    """Parse a canonical integer string as a BIGINT ID; null for anything else, such as '007' or ' 7'."""
    parsed_id = (
        f"CASE WHEN {text} RLIKE '^-?[0-9]+$' THEN TRY_CAST({text} AS BIGINT) END"
    )
    return expr(
        f"CASE WHEN CAST({parsed_id} AS STRING) = {text} THEN CAST({text} AS BIGINT) END"
    )


def to_euros(amount: str, digits: int = 24, decimals: int = 4) -> Column:
    """Convert an amount to euros using the row's `euro_rate`; null if either is null."""
    return expr(
        f"CAST(round(({amount}) * euro_rate, {decimals}) AS DECIMAL({digits}, {decimals}))"
    )


def money_sum(amount: str, where: str = "true") -> Column:
    """Return the exact sum of `amount` over rows matching `where`, or 0 if there are no non-null values."""
    return expr(
        f"CAST(coalesce(sum(CASE WHEN {where} THEN {amount} END), 0) AS DECIMAL(38, 4))"
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Return `numerator / denominator` as an exactly rounded double, or null if the denominator is zero.

    Floating-point error can put a quotient just below a tie and round it the wrong way, so this uses integer
    division with one extra digit of precision before rounding.
    """
    scale = 10 ** (decimals + 1)
    quotient = f"CAST({numerator} AS DECIMAL(28, 4)) * {scale} DIV nullif(CAST({denominator} AS DECIMAL(28, 4)), 0)"
    return expr(f"round({quotient}, -1) / {scale}")
