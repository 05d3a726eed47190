"""Exact quantiles for groups of any size.

Spark's built-in exact percentiles collect all of a group's values in one task. This module instead builds a
histogram of ordered bins, locates the bin containing the target rank from the counts alone, and refines only
that bin until it holds a single value.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from bidtrail.functions.expressions import aliased_columns
from bidtrail.operators.relational import lookup

# Logarithmic bins: a coarse bin's width is about 1/4096 of its value, so values up to a million fill at most 57,000.
_COARSE, _FINE = (
    f"signum(value) * floor(log1p(abs(value)) * {resolution})"
    for resolution in (2**12, 2**28)
)


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, **percentiles: int
) -> DataFrame:
    """Return one column per named percentile p for each key: the value at rank max(1, ceil(n * p / 100)).

    Ranks are over a group's n non-null values in ascending order. Groups with only nulls are omitted; with no
    keys, the result always has one row.
    """
    value_counts = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*keys, *aliased_columns(value=column))
        .count()
    )
    # A coarse bin holds few distinct integers or monetary amounts, but any number of floating-point values.
    is_floating = dict(df.dtypes)[column] in ("float", "double")
    bin_exprs = [_COARSE, _FINE, "value"] if is_floating else [_COARSE, "value"]

    partition_by = ", ".join([*keys, "percent"])
    histogram = value_counts.groupBy(*keys, *aliased_columns(band=bin_exprs[0])).agg(
        *aliased_columns(size="sum(count)")
    )
    percentile_bins = histogram.withColumn(
        "percent", explode(lit(sorted(set(percentiles.values()))))
    )
    target_rank = f"greatest(1, (percent * sum(size) OVER (PARTITION BY {partition_by}) + 99) DIV 100)"
    target_bins = _locate_quantile_bins(
        percentile_bins.select("*", *aliased_columns(position=target_rank)), keys
    )

    for bin_expr, finer_bin_expr in pairwise(bin_exprs):
        bin_values = lookup(
            value_counts.select("*", *aliased_columns(band=bin_expr)),
            target_bins,
            [*keys, "band"],
            "inner",
        )
        histogram = bin_values.groupBy(
            *keys, "percent", "position", *aliased_columns(band=finer_bin_expr)
        )
        target_bins = _locate_quantile_bins(
            histogram.agg(*aliased_columns(size="sum(count)")), keys
        )

    agg_exprs = {
        name: f"max(band) FILTER (WHERE percent = {percent:d})"
        for name, percent in percentiles.items()
    }
    return target_bins.groupBy(*keys).agg(*aliased_columns(**agg_exprs))


def _locate_quantile_bins(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key and percentile, return the bin containing the target rank and the rank within that bin."""
    preceding_count = f"sum(size) OVER (PARTITION BY {', '.join([*keys, 'percent'])} ORDER BY band) - size"
    bin_ranks = histogram.selectExpr(
        *keys, "percent", "band", "size", f"position - ({preceding_count}) AS position"
    )
    return bin_ranks.filter("position BETWEEN 1 AND size").drop("size")
