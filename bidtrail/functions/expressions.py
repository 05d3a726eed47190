"""Helpers for building named column expressions from keyword arguments.

Static logic is written as SQL strings, which are readable and need only one JVM call. Values from the
settings are always passed as `Column` literals, never interpolated into SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str | Column) -> list[Column]:
    """Build aliased columns for `select` and `agg`, e.g. `aliased_columns(bids="count(*)")`."""
    return [
        (
            expr(f"{expression} AS {name}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def column_map(**expressions: str | Column) -> dict[str, Column]:
    """Build a name-to-column mapping for `withColumns`, e.g. `column_map(amount="hammer_price")`."""
    return {
        name: expr(expression) if isinstance(expression, str) else expression
        for name, expression in expressions.items()
    }
