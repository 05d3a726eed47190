"""Write streaming micro-batches to a warehouse table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidtrail.operators.relational import anti_join
from bidtrail.sources.warehouse import Warehouse


def upsert(
    warehouse: Warehouse, name: str, keys: Sequence[str], rows: DataFrame, batch: int
) -> None:
    """Upsert rows into a partitioned table. Expects at most one row per key.

    Only partitions with a changed key are read and rewritten, and the batch is visible to all readers as soon as
    this returns. Replaying a batch is idempotent.
    """
    current = warehouse.get(name)
    if current.partitions:
        rows = rows.checkpoint()
        rows = anti_join(
            current.read(current.spec.partitions_of(rows)), rows, keys
        ).unionByName(rows)
    with warehouse.amended(current, last_batch=batch) as table:
        table.replace_partitions(rows)
