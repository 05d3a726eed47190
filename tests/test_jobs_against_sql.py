"""Test that every job with a reference SQL query matches it on realistic, edge-case and empty inputs."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from bidtrail.jobs.catalog import JOBS
from bidtrail.jobs.sql import sql_for
from tests.support import assert_matches_sql, run_sql, write_tables


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_root, awkward_dir, tmp_path_factory
) -> Iterator[dict[str, list[Future]]]:
    """Run each selected job from scratch on each dataset and yield the comparison futures by job name.

    The runs share no state, so they execute concurrently.
    """
    data_dirs = [
        str(data_root / "sf0.01"),
        awkward_dir,
        write_tables(tmp_path_factory.mktemp("empty")),
    ]
    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]

    def run_and_compare(name: str, data_dir: str) -> None:
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, name)

    with ThreadPoolExecutor(8) as pool:
        yield {
            name: [
                pool.submit(run_and_compare, name, data_dir) for data_dir in data_dirs
            ]
            for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "column", "values"),
    [
        (
            "winning_bids",
            "match_type",
            {"strict", "relaxed", "unmatched", "winning", "synthetic"},
        ),
        ("mark_wins", "win_rule", {"bid_id", "amount"}),
        ("merge_listing_stores", "outcome", {"inserted", "kept", "updated"}),
        ("lot_price_tiers", "price_tier", {"Low", "Mid", "High"}),
        (
            "lot_focus_increment",
            "calculation_method",
            {"no_focus", "none_valid", "focus_first", "prior_bid", "initial_price"},
        ),
        (
            "tracked_bid_intake_audit",
            "outcome",
            {
                "no_time",
                "out_of_period",
                "blank_value",
                "unknown_house",
                "own_lot",
                "filled_lot",
                "no_lot",
            },
        ),
    ],
)
def test_edge_case_inputs_cover_every_branch(awkward_dir, name, column, values):
    assert set(run_sql(awkward_dir, sql_for(name))[column].to_pylist()) == values
