"""DataFrame and Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
    transform,
)

from bidtrail.operators.relational import lookup

WHITE_SPACE = r"[\x20\x09-\x0D]"
MAX_BROADCAST_BYTES = 8 << 20


def string_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row. Inlining it in a lambda would evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **new_columns: Column | str) -> DataFrame:
    """Expand the `row` struct and append `new_columns`, which replace any fields of the same name."""
    row_cols = [
        col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    added_cols = [
        (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in new_columns.items()
    ]
    return df.select(*row_cols, *added_cols)


def skew_safe_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join on a possibly skewed key. Broadcast `lookup_df` if it is small, otherwise use a splittable join."""
    lookup_df = lookup_df.checkpoint()
    size_bytes = (
        lookup_df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return lookup(
        df,
        broadcast(lookup_df) if size_bytes <= max_broadcast_bytes else lookup_df,
        [key],
    )
