"""Operators give the same rows when each of their Python tasks is lost after doing its work, and runs again."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from inspect import isgenerator
from multiprocessing import get_context

import pytest
from pyspark import Accumulator, TaskContext

import corpus_pipeline
from bidtrail.llm import jobs
from bidtrail.llm.workers import prepare_workers
from bidtrail.session import run_in_parallel, create_session_builder
from tests.support import collect_sorted_rows

JOBS = [
    corpus_pipeline.run,
    jobs.embedding_near_duplicates,
    jobs.packed_pieces,
    jobs.bpe_round_trip,
    jobs.repeated_bytes,
    jobs.token_file_index,
    jobs.simhash_near_duplicates,
    jobs.repeated_passages,
]


def fail_first_attempts(method: Callable, repeats: Accumulator) -> Callable:
    """`mapInArrow` or `applyInArrow`, with a made-up failure once the function has run in a task's first attempt."""

    def end_attempt() -> None:
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")
        repeats.add(1)

    def to_the_end(batches):
        yield from batches
        end_attempt()

    def patched(rows, work, schema):
        def unlucky(*tables):
            if isgenerator(result := work(*tables)):
                return to_the_end(result)
            end_attempt()
            return result

        if method.__name__ == "applyInArrow" and not hasattr(rows, "cogroup"):
            return method(rows, lambda left, right: unlucky(left, right), schema)
        return method(rows, lambda group: unlucky(group), schema)

    return patched


def with_and_without_losses(data_dir: str) -> tuple[list, list, int]:
    """Runs in a process of its own, since an ordinary local session retries no task."""
    spark = (
        create_session_builder("bidtrail-lost-tasks")
        .master("local[6, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        )
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.default.parallelism", "2")
        .getOrCreate()
    )
    with spark:
        spark.sparkContext.setLogLevel("OFF")
        prepare_workers(spark)
        undisturbed = run_in_parallel(
            spark, lambda job: collect_sorted_rows(job(spark, data_dir)), JOBS
        )

        repeats = spark.sparkContext.accumulator(0)
        rows = spark.range(0)
        groups = rows.groupBy("id")
        for sample, name in [
            (rows, "mapInArrow"),
            (groups, "applyInArrow"),
            (groups.cogroup(groups), "applyInArrow"),
        ]:
            setattr(
                type(sample),
                name,
                fail_first_attempts(getattr(type(sample), name), repeats),
            )
        return (
            undisturbed,
            run_in_parallel(
                spark, lambda job: collect_sorted_rows(job(spark, data_dir)), JOBS
            ),
            repeats.value,
        )


@pytest.fixture(scope="module")
def results(small_dir) -> dict[Callable, tuple[list, list]]:
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        undisturbed, disturbed, repeats = pool.submit(
            with_and_without_losses, small_dir
        ).result()
    assert repeats >= len(JOBS)
    return dict(zip(JOBS, zip(undisturbed, disturbed)))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_repeated_tasks_lose_and_double_nothing(results, job):
    undisturbed, disturbed = results[job]
    assert undisturbed
    assert disturbed == undisturbed
