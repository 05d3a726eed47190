"""Joins and per-key deduplication that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from bidtrail.operators.columns import TOTAL_LABEL

BROADCAST_LIMIT_ROWS = 2000


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *measures: Column
) -> DataFrame:
    """Return the first row per key by the `order_by` expressions (nulls first), plus any aggregate `measures`.

    Uses an aggregate rather than a window, so each task reduces its own rows before the shuffle. The remaining
    columns break ties, so a retried task picks the same row.
    """
    return _keep("min", rows, keys, order_by, measures)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *measures: Column
) -> DataFrame:
    """Return the last row per key, using the same ordering as `keep_first`."""
    return _keep("max", rows, keys, order_by, measures)


def _keep(
    agg_func: str,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    columns = rows.columns
    fields = [
        *order_by,
        *(name for name in columns if name not in keys and name not in order_by),
    ]
    deduplicated_df = rows.groupBy(*keys).agg(
        expr(f"{agg_func}(struct({', '.join(fields)})) AS kept"), *measures
    )
    measure_names = deduplicated_df.columns[len(keys) + 1 :] if measures else []
    return deduplicated_df.selectExpr(
        *(name if name in keys else f"kept.{name}" for name in columns), *measure_names
    )


def lookup(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `facts` on `keys` using null-safe equality.

    Use this whenever `facts` is aggregated by the same keys. Spark splits a skewed join partition only if both
    sides come directly from a shuffle; a plain join would reuse the aggregate's partitioning and process a
    hot key in a single task. Null-safe join keys force a new shuffle on each side.
    """
    key_aliases = {key: f"looked_up_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(facts.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `right_df`, using null-safe equality as in `lookup`."""
    return lookup(rows, right_df.selectExpr(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `right_df`, using null-safe equality as in `lookup`."""
    return lookup(rows, right_df.selectExpr(*keys), keys, "left_anti")


def fill_missing(
    rows: DataFrame, column: str, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill nulls in `column` from `facts`. Rows that already have a value skip the join and its shuffle."""
    filled_df = lookup(rows.filter(f"{column} IS NULL").drop(column), facts, keys)
    return rows.filter(f"{column} IS NOT NULL").unionByName(filled_df)


def fan_out(rows: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a one-to-many left join from `rows`, whose keys must be unique, to `right_df`.

    Spark cannot split skewed partitions on the right side of a left join, so this uses an inner join, which it
    can split, and appends the unmatched rows.
    """
    unmatched_df = rows.join(right_df.select(*keys).distinct(), list(keys), "left_anti")
    return union_by_name(rows.join(right_df, list(keys)), unmatched_df)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize and broadcast a derived lookup table if it is small; otherwise return it unchanged."""
    json_rows = [
        json_row
        for (json_row,) in rows.select(to_json(struct("*"))).take(
            BROADCAST_LIMIT_ROWS + 1
        )
    ]
    is_small = len(json_rows) <= BROADCAST_LIMIT_ROWS
    return (
        broadcast(create_df_from_json(rows.sparkSession, json_rows, rows.schema))
        if is_small
        else rows
    )


def create_df_from_json(
    spark: SparkSession, json_rows: Iterable[str], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from JSON objects. Unlike `createDataFrame`, this needs no Python on the executors."""
    parsed_array = from_json(lit(f"[{','.join(json_rows)}]"), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(parsed_array))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union DataFrames and sum each non-key column per key, defaulting to 0.

    This replaces a chain of full outer joins with a single shuffle.
    """
    unioned_df = union_by_name(*dfs)
    sums = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in unioned_df.columns
        if name not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*sums)


def cast_columns(rows: DataFrame, **column_types: str) -> DataFrame:
    """Cast columns to the given types. Failed casts yield null, and casts to bigint round rather than truncate."""
    casts = {}
    for name, data_type in column_types.items():
        value = (
            f"round(TRY_CAST({name} AS DECIMAL(38, 18)))"
            if data_type == "bigint"
            else name
        )
        casts[name] = expr(f"TRY_CAST({value} AS {data_type})")
    return rows.withColumns(casts)


def label_total_rows(dimension: str) -> Column:
    """Cast a `cube` dimension to string, with 'Total' on its subtotal rows. It must have no nulls before the cube."""
    return expr(f"coalesce(CAST({dimension} AS STRING), '{TOTAL_LABEL}')")
