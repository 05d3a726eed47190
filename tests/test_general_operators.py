"""Test the general-purpose operators against brute-force Python reference implementations."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest

from bidtrail.operators.engagement import summarize_bidding
from bidtrail.operators.quantiles import compute_exact_quantiles
from bidtrail.operators.relational import (
    fan_out,
    fill_missing,
    keep_first,
    keep_last,
    cast_columns,
    union_and_sum,
)
from bidtrail.operators.running import with_preceding_max
from bidtrail.sources.files import FileSources
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    sql_options,
)


def test_deduplication_sorts_nulls_first_and_breaks_ties_on_remaining_columns(spark):
    df = create_df(
        spark,
        "name STRING, key BIGINT, place BIGINT",
        [("b", 1, None), ("a", 1, None), ("c", 1, 5), ("e", None, 2), ("d", None, 2)],
    )
    assert collect_sorted_rows(keep_first(df, ["key"], ["place"])) == [
        ("a", 1, None),
        ("d", None, 2),
    ]
    assert collect_sorted_rows(keep_last(df, ["key"], ["place"])) == [
        ("c", 1, 5),
        ("e", None, 2),
    ]


def test_fill_missing_fills_only_nulls_using_null_safe_keys(spark):
    schema = "key BIGINT, value BIGINT"
    df = create_df(
        spark, schema, [(1, 5), (1, None), (1, None), (None, None), (2, None)]
    )
    filled_df = fill_missing(
        df, "value", create_df(spark, schema, [(1, 7), (None, 8)]), ["key"]
    )
    assert collect_sorted_rows(filled_df) == [
        (None, 8),
        (1, 5),
        (1, 7),
        (1, 7),
        (2, None),
    ]


def test_fan_out_matches_left_join(spark):
    left_df = create_df(spark, "key BIGINT", [(1,), (2,)])
    right_df = create_df(
        spark,
        "key BIGINT, name STRING",
        [(1, "a"), (1, "a"), (1, None), (3, "b"), (None, "c")],
    )
    assert collect_sorted_rows(fan_out(left_df, right_df, ["key"])) == [
        (1, None),
        (1, "a"),
        (1, "a"),
        (2, None),
    ]


def test_union_and_sum_keeps_keys_from_all_inputs(spark):
    dfs = create_df(spark, "key BIGINT, a BIGINT", [(1, 2), (1, 3)]), create_df(
        spark, "key BIGINT, b BIGINT", [(2, 4)]
    )
    assert collect_sorted_rows(union_and_sum(["key"], *dfs)) == [(1, 5, 0), (2, 0, 4)]


def test_cast_columns_rounds_numeric_strings_and_nulls_invalid_values(spark):
    df = create_df(
        spark, "price STRING", [("12",), ("12.5",), ("abc",), ("1e30",), (None,)]
    )
    assert collect_sorted_rows(cast_columns(df, price="bigint")) == [
        (None,),
        (None,),
        (None,),
        (12,),
        (13,),
    ]


@pytest.mark.parametrize(
    ("kind", "draw"),
    [
        (
            "BIGINT",
            lambda rng: rng.choice(
                [0, 1, rng.randint(-(10**15), 10**15), 10**17 + rng.randint(0, 9)]
            ),
        ),
        (
            "DECIMAL(24, 4)",
            lambda rng: Decimal(rng.choice([0, -5000, 10**21]) + rng.randint(-99, 99))
            / 100,
        ),
        (
            "DOUBLE",
            lambda rng: rng.choice(
                [1.0, 1 + rng.random() * 1e-9, rng.gauss(0, 1e6), rng.random() * 1e-12]
            ),
        ),
    ],
)
def test_exact_quantiles_match_nearest_rank_reference(spark, kind, draw):
    rng = random.Random(5)
    groups = {
        key: [draw(rng) for _ in range(size)]
        for key, size in {None: 35, 1: 1, 2: 2, 3: 5, 4: 2000}.items()
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(5, None)]
    percentiles = {"least": 0, "middle": 50, "same": 50, "high": 80, "greatest": 100}

    def compute_percentile(values, percentile):
        return sorted(values)[
            max(1, math.ceil(Fraction(percentile, 100) * len(values))) - 1
        ]

    result_df = compute_exact_quantiles(
        create_df(spark, f"key BIGINT, number {kind}", rows),
        ["key"],
        "number",
        **percentiles,
    )
    assert collect_sorted_rows(result_df) == [
        (key, *(compute_percentile(values, p) for p in percentiles.values()))
        for key, values in groups.items()
    ]


@pytest.mark.parametrize("max_rows_per_window", [20, 10_000])
def test_preceding_max_is_independent_of_window_row_limit(spark, max_rows_per_window):
    rng = random.Random(2)
    groups = {
        key: [rng.randrange(step + 50) for step in range(size)]
        for key, size in {None: 90, 1: 3, 2: 900}.items()
    }
    rows = [
        (key, step, value)
        for key, values in groups.items()
        for step, value in enumerate(values)
    ]
    expected_maxima = [
        maximum
        for values in groups.values()
        for maximum in [None, *accumulate(values[:-1], max)]
    ]
    unordered_df = create_df(
        spark, "key BIGINT, step BIGINT, value BIGINT", rng.sample(rows, len(rows))
    )
    with sql_options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_preceding_max(
            unordered_df, ["key"], ["step"], "value", "best", max_rows_per_window
        )
        assert collect_sorted_rows(result_df) == [
            (*row, maximum) for row, maximum in zip(rows, expected_maxima)
        ]


def test_bidding_summary_matches_sql_when_lots_span_partitions(spark, awkward_dir):
    bids_df = FileSources(spark, awkward_dir).read("entered_bids")
    partition_options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "60",
    }
    with sql_options(spark, partition_options):
        assert_matches_sql(
            summarize_bidding(bids_df, max_rows_per_window=15),
            awkward_dir,
            "lot_bidding_summary",
        )
