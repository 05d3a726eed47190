"""Spark session setup and shared scratch storage for intermediate data."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from bidtrail.sources.folders import Folder

# A single lot, user or label can account for a third of a table. By default, AQE splits a skewed join partition
# only at five times the median size, and not at all if that would add a shuffle downstream.
SKEW_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}
_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_session_builder(app_name: str = "bidtrail") -> SparkSession.Builder:
    """Return a builder with the options that must be set before Spark starts. The caller sets master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.checkpoint.compress", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


def set_default_options(spark: SparkSession, options: Mapping[str, str]) -> list[str]:
    """Apply SQL options without overriding cluster or caller settings, and return the keys that were set."""
    missing_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, options[key])
    return missing_keys


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def configure_session(spark: SparkSession) -> None:
    """Apply the skew join defaults and ensure the session has a checkpoint directory."""
    set_default_options(spark, SKEW_DEFAULTS)
    _ensure_checkpoint_dir(spark)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder under the session's shared checkpoint directory, deleted when the application exits."""
    folder = (
        Folder(spark, _ensure_checkpoint_dir(spark)) / f"bidtrail-{uuid.uuid4().hex}"
    )
    folder.create()
    folder.delete_on_exit()
    return folder


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = Path(tempfile.mkdtemp(prefix="bidtrail-")).as_uri()
        Folder(spark, checkpoint_dir).delete_on_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, to truncate lineage in iterative jobs.

    `checkpoint()` would retain Spark's size estimate, which every join multiplies. After a dozen iterations the
    estimate has millions of digits and query planning stalls. Reading from files resets it to the actual size.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark).path
    df.write.parquet(path, "append")
    return spark.read.schema(df.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs in parallel in the caller's job group, raising the first error in input order."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
