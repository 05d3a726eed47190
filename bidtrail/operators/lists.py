"""Manually maintained lookup tables, deduplicated to one row per key to prevent join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidtrail.functions.expressions import aliased_columns
from bidtrail.functions.numbers import to_euros
from bidtrail.operators.relational import lookup


def clean_houses(houses: DataFrame) -> DataFrame:
    """Deduplicate houses, keeping the lexicographically greatest name and setting `is_client` if any row does."""
    return (
        houses.filter("house_id IS NOT NULL")
        .groupBy("house_id")
        .agg(
            *aliased_columns(
                house_name="max(nullif(house_name, ''))", is_client="max(is_client)"
            )
        )
    )


def clean_rates(rates: DataFrame) -> DataFrame:
    """Return one exchange rate per currency. Currencies with conflicting rates are ambiguous and are dropped."""
    return (
        rates.filter("currency <> ''")
        .groupBy("currency")
        .agg(
            *aliased_columns(
                euro_rate="CASE WHEN min(euro_rate) = max(euro_rate) THEN min(euro_rate) END"
            )
        )
        .filter("euro_rate IS NOT NULL")
    )


def clean_pricing(pricing: DataFrame, rates: DataFrame) -> DataFrame:
    """Deduplicate pricing terms per house and add the fees in euros. Houses with conflicting terms are dropped."""
    terms_struct = """struct(
        nullif(pricing_type, '') AS pricing_type, rate, min_fee, fixed_fee, nullif(currency, '') AS currency
    )"""
    consistent_pricing = (
        pricing.filter("house_id IS NOT NULL")
        .groupBy("house_id")
        .agg(
            *aliased_columns(
                terms=f"min({terms_struct})", other_terms=f"max({terms_struct})"
            )
        )
        .filter("terms = other_terms")
        .select("house_id", "terms.*")
    )
    return with_euro_rate(consistent_pricing, rates).select(
        "house_id",
        "pricing_type",
        "rate",
        "min_fee",
        to_euros("min_fee", digits=20, decimals=2).alias("min_fee_eur"),
        "fixed_fee",
        *aliased_columns(
            fixed_fee_eur=to_euros("fixed_fee", digits=20, decimals=2),
            fee_currency="currency",
        ),
    )


def with_euro_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the `euro_rate` for each row's currency, or null if no rate exists."""
    return lookup(df, rates, ["currency"])
