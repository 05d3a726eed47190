"""Helpers for starting streaming queries that checkpoint alongside their target table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bidtrail.plans.run import Run
from bidtrail.session import is_local_mode, set_default_options

_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamHandle:
    """A running streaming query and a callable that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output."""
        self.query.awaitTermination()
        return self.read()


def read_input_stream(run: Run, table: str) -> DataFrame:
    """Read an input table as a stream, filtered to the run's scope."""
    return run.in_scope(
        run.sources.stream(table, run.settings.stream.max_files_per_batch)
    )


def start(
    run: Run,
    name: str,
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query or resume it from its checkpoint. After a crash, the last batch is replayed to `write_batch`."""
    interval = run.settings.stream.interval
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (run.warehouse.root / name / "checkpoint").path)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(write_batch)
    )
    with _stream_defaults(run.spark):
        return writer.start()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Set defaults for a query to copy at startup, then unset them so other queries do not inherit them."""
    options = dict(_ROCKSDB_STATE_OPTIONS)
    if is_local_mode(spark):
        # Spark never coalesces state partitions, and the default of 200 only adds overhead in local mode.
        options["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    changed_keys = set_default_options(spark, options)
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.unset(key)
