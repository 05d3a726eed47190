"""Joins range-partitioned by lot id, so their output already matches the layout of the stored tables."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, pmod, sequence

from bidtrail.operators.relational import union_by_name

RANGE_COLUMN = "lot_range"
ROWS_PER_RANGE = 250_000
# Small tables get smaller ranges to keep all cores busy, down to this minimum size.
_MIN_ROWS_PER_RANGE = 20_000
_LOT_ID = f"coalesce(lot_id, {-(2**63)}L)"


def with_range_key(keys: Sequence[str], df: DataFrame) -> list[str]:
    """Append `RANGE_COLUMN` to the join or grouping keys if `df` has it, to avoid another shuffle after `gather`."""
    return [*keys, RANGE_COLUMN] if RANGE_COLUMN in df.columns else list(keys)


class LotRanges:
    """Range partitioner on lot id that balances the rows of the given tables, with one range per task.

    Once partitioned, rows support any number of lookups without another shuffle and can be written as is, clustered
    by lot. Skewed lots, listed in `crowded`, span several ranges. The tables' lot ids are scanned twice.
    """

    def __init__(self, *dfs: DataFrame):
        lot_ids = union_by_name(*(df.selectExpr(f"{_LOT_ID} AS id") for df in dfs))
        num_rows = lot_ids.count()
        num_cores = lot_ids.sparkSession.sparkContext.defaultParallelism
        num_ranges = max(
            math.ceil(num_rows / ROWS_PER_RANGE),
            min(num_cores, num_rows // _MIN_ROWS_PER_RANGE),
        )
        self.bounds: list[int] = []
        if num_ranges > 1:
            fractions = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))
            self.bounds = lot_ids.selectExpr(
                f"percentile_approx(id, array({fractions}), {20 * num_ranges})"
            ).first()[0]
        self.crowded = {
            lot_id: width for lot_id, width in Counter(self.bounds).items() if width > 1
        }

    def deal(self, df: DataFrame, salt_columns: Sequence[str] = ()) -> DataFrame:
        """Repartition by lot range, salting skewed lots. A lot's rows with equal `salt_columns` share a partition."""
        salt = (
            pmod(F.hash(*(salt_columns or df.columns)), self._width())
            if self.crowded
            else 0
        )
        return self._moved(df, self._first() + salt)

    def gather(self, df: DataFrame) -> DataFrame:
        """Co-locate each lot's rows in one range. If any lot is skewed, leave `df` to Spark's skew join handling."""
        return df if self.crowded else self.deal(df)

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Like `relational.lookup`, for few lookup rows per lot. Partition `df` if it lacks `RANGE_COLUMN`, which is kept."""
        first_range = self._first()
        range_ids = (
            explode(sequence(first_range, first_range + self._width() - 1))
            if self.crowded
            else first_range
        )
        key_aliases = {key: f"looked_up_{key}" for key in (*keys, RANGE_COLUMN)}
        conditions = [
            *(f"{key} <=> {key_aliases[key]}" for key in keys),
            f"{RANGE_COLUMN} = {key_aliases[RANGE_COLUMN]}",
        ]
        # Force a sort-merge join: broadcasting `df` would lose its partitioning and add a shuffle to the next step.
        replicated_df = (
            self._moved(lookup_df, range_ids)
            .withColumnsRenamed(key_aliases)
            .hint("merge")
        )
        partitioned_df = df if RANGE_COLUMN in df.columns else self.deal(df)
        return partitioned_df.join(
            replicated_df, expr(" AND ".join(conditions)), how
        ).drop(*key_aliases.values())

    def fan_out(
        self, df: DataFrame, right_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Like `relational.fan_out`. Unmatched keys get a null-padded right row, so one join produces all rows."""
        right_df = right_df.dropna(subset=list(keys))
        unmatched_keys = (
            df.select(*keys)
            .distinct()
            .join(right_df.select(*keys).distinct(), list(keys), "left_anti")
        )
        return self.lookup(
            union_by_name(right_df, unmatched_keys), df, keys, "inner"
        ).drop(RANGE_COLUMN)

    def _moved(self, df: DataFrame, range_id: Column) -> DataFrame:
        # Use at least two partitions, as Spark does not treat a single partition as partitioned by a key.
        return df.withColumn(RANGE_COLUMN, range_id).repartitionById(
            max(2, len(self.bounds) + 1), RANGE_COLUMN
        )

    def _first(self) -> Column:
        """Return the index of the lot's first range, found by binary search."""
        if not self.bounds:
            # A literal would be constant-folded, and the partitioning on it would be lost.
            return expr(f"int({_LOT_ID} > {2**63 - 1}L)")
        bounds = ", ".join(f"{bound:d}L" for bound in self.bounds)
        steps = ", ".join(
            str(2**power) for power in reversed(range(len(self.bounds).bit_length()))
        )
        next_index = f"IF(get(array({bounds}), below + step - 1) < {_LOT_ID}, below + step, below)"
        return expr(
            f"coalesce(aggregate(array({steps}), 0, (below, step) -> {next_index}), 0)"
        )

    def _width(self) -> Column:
        widths = ", ".join(
            f"{lot_id:d}L, {width}" for lot_id, width in self.crowded.items()
        )
        return expr(f"coalesce(try_element_at(map({widths}), {_LOT_ID}), 1)")
