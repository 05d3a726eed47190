from __future__ import annotations

import pytest

from bidtrail.jobs import upkeep
from bidtrail.operators.matching import MATCH_COLUMNS
from bidtrail.settings import Settings
from bidtrail.sources.files import FileSources
from tests.support import assert_matches_sql


class FlakySources(FileSources):
    """File source that raises a house's configured errors, one per attempt, when its bids are read."""

    def __init__(self, spark, data_dir, errors):
        super().__init__(spark, data_dir)
        self.errors = {
            house_id: list(house_errors) for house_id, house_errors in errors.items()
        }
        self.reads = []

    def read_houses(self, table, house_ids):
        if table == "entered_bids" and house_ids:
            self.reads.append(list(house_ids))
            for house_id in house_ids:
                if self.errors.get(house_id):
                    raise self.errors[house_id].pop(0)
        return super().read_houses(table, house_ids)

    def attempts(self, house_id):
        return sum(house_id in batch for batch in self.reads)


@pytest.fixture
def settings(warehouse):
    return Settings(target=warehouse.root.path, retry_pause_seconds=0)


def test_retries_transient_failures_without_duplicating_rows(
    spark, awkward_dir, settings
):
    sources = FlakySources(
        spark, awkward_dir, {105: [ConnectionResetError(), TimeoutError()]}
    )
    assert_matches_sql(
        upkeep.ingest_all_houses(spark, sources, settings),
        awkward_dir,
        "ingest_all_houses",
    )
    assert sources.attempts(105) == 3


def test_identifies_failing_house_when_error_has_no_house_id(
    spark, awkward_dir, settings
):
    sources = FlakySources(spark, awkward_dir, {101: [ConnectionError()] * 99})
    with pytest.raises(ConnectionError, match=r"houses \[101\]"):
        upkeep.ingest_all_houses(spark, sources, settings)
    assert sources.reads.count([101]) == 3
