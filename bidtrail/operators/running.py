"""Running maxima and totals per group, including skewed groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, spark_partition_id

from bidtrail.operators.relational import semi_join, lookup, anti_join

MAX_ROWS_PER_WINDOW = 100_000


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    output_column: str,
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Add `output_column`, the maximum of `column` over the key's preceding rows. `order_by` must have no ties.

    Groups of up to `max_rows_per_window` rows use a single window. Larger groups are range-partitioned, and each
    partition's running maximum is combined with the maximum of the preceding partitions.
    """
    group_sizes = df.groupBy(*keys).count()
    skewed_keys = (
        group_sizes.filter(col("count") > max_rows_per_window)
        .select(*keys)
        .checkpoint()
    )
    running_max = _preceding_max(column, keys, order_by)
    if skewed_keys.isEmpty():
        return df.withColumn(output_column, running_max)

    # Range boundaries are sampled, so checkpoint to ensure both uses see the same partitions.
    partitioned_df = (
        semi_join(df, skewed_keys, keys)
        .repartitionByRange(*keys, *order_by)
        .withColumn("slice", spark_partition_id())
        .checkpoint()
    )
    partition_keys = [*keys, "slice"]
    preceding_maxima = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.max(column).alias(column))
        .select(
            *partition_keys,
            _preceding_max(column, keys, ["slice"]).alias(output_column),
        )
    )
    combined_max = greatest(
        output_column, _preceding_max(column, partition_keys, order_by)
    )
    skewed_df = (
        lookup(partitioned_df, preceding_maxima, partition_keys)
        .withColumn(output_column, combined_max)
        .drop("slice")
    )
    return (
        anti_join(df, skewed_keys, keys)
        .withColumn(output_column, running_max)
        .unionByName(skewed_df)
    )


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tie_breakers: Sequence[str] = (),
    **totals: str,
) -> DataFrame:
    """For each `name=column`, add the sum of that column over the key's preceding rows.

    Rows are range-partitioned by `keys` and `order_by`. Each partition's running sums are offset by the totals of the
    preceding partitions, so a key may span many tasks. `tie_breakers` only order rows within a partition.
    """
    partitioned_df = (
        df.repartitionByRange(*keys, *order_by)
        .withColumn("slice", spark_partition_id())
        .checkpoint()
    )
    partition_keys = [*keys, "slice"]
    offsets = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .select(
            *partition_keys,
            *(_preceding_sum(name, keys, ["slice"]).alias(name) for name in totals),
        )
    )
    local_sums = {
        name: _preceding_sum(column, partition_keys, [*order_by, *tie_breakers])
        for name, column in totals.items()
    }
    summed_df = lookup(partitioned_df, offsets, partition_keys).withColumns(
        {name: col(name) + local_sums[name] for name in totals}
    )
    return summed_df.drop("slice")


def _preceding_max(column: str, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.max(column).over(_preceding_rows_window(keys, order_by))


def _preceding_sum(column: str, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return coalesce(F.sum(column).over(_preceding_rows_window(keys, order_by)), lit(0))


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
