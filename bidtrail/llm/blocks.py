"""Hash-partition a corpus into blocks of a few megabytes, for operators that make several passes over the texts.

The texts are shuffled once, and every pass reuses that shuffle output. Only intermediate results move between passes,
keyed by block and by position within the block. A block always sorts its documents the same way, so positions are
stable across passes and task retries.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from bidtrail.llm.arrays import get_bytes_and_offsets
from bidtrail.llm.frames import string_or_empty
from bidtrail.llm.workers import prepare_workers

BLOCK_BYTES = 4 << 20
_MAX_BLOCKS_PER_TASK = 16
_BYTES_PER_ROW = 32


class Block:
    """One block's `rows`, sorted by `doc_id` (nulls first) and then text, with their text bytes concatenated."""

    def __init__(self, rows: pa.Table):
        self.number: int = rows["block"][0].as_py()
        sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
        self.rows = rows.take(
            pc.sort_indices(rows, sort_keys, null_placement="at_start")
        )
        self.data, self.offsets = get_bytes_and_offsets(self.rows["text"])


class Blocks:
    """Documents (`doc_id`, `text`) partitioned into blocks. All columns except `text` are kept in the `row` struct."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        spark = docs.sparkSession
        prepare_workers(spark)
        text = string_or_empty("text").cast("binary")
        total_bytes = (
            docs.select(F.sum(octet_length(text) + _BYTES_PER_ROW)).first()[0] or 0
        )
        self.count = max(
            total_bytes // block_bytes + 1, spark.sparkContext.defaultParallelism
        )
        self._tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            self.count // _MAX_BLOCKS_PER_TASK,
        )
        self._rows = docs.select(
            pmod(xxhash64("doc_id", text), lit(self.count)).alias("block"),
            col("doc_id").cast("long"),
            text.alias("text"),
            struct("*").dropFields("text").alias("row"),
        ).repartition(self._tasks, "block")

    def with_row(self, schema: str) -> StructType:
        """Return `schema` with the `row` field prepended, for results that pass it through."""
        return StructType([self._rows.schema["row"], *StructType.fromDDL(schema)])

    def visit(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        return self._rows.groupBy("block").applyInArrow(
            lambda rows: func(Block(rows)), schema
        )

    def revisit(
        self,
        results: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply `func` to each block and its rows of `results`, cogrouped on the `block` column."""
        # Both sides share the same lineage, so rename the key to avoid an ambiguous column reference.
        keyed_results = results.withColumnRenamed("block", "to_block").repartition(
            self._tasks, "to_block"
        )
        cogrouped = self._rows.groupBy("block").cogroup(
            keyed_results.groupBy("to_block")
        )
        return cogrouped.applyInArrow(
            lambda rows, block_results: func(Block(rows), block_results), schema
        )

    def exchange(
        self, partials: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle `partials` by `bucket` and apply `func` to each bucket. There are as many buckets as blocks."""
        buckets = partials.repartition(self._tasks, "bucket").groupBy("bucket")
        return buckets.applyInArrow(lambda bucket_rows: func(bucket_rows), schema)
