"""Test each document operator with empty tables, null and duplicate IDs, and conflicting column names."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from bidtrail.llm import jobs
from tests.llm.corpus import generate_text, table
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
ONE = generate_text(1, 60)
OTHER = generate_text(2, 60)
EXPECTED = {
    jobs.host_quality_rules: (
        ["kept"],
        [(None, True), (5, True), (5, True), (5, True)],
    ),
    jobs.packed_pieces: (["piece"], [(None, 0), (5, 0), (5, 0), (5, 0)]),
    jobs.bpe_round_trip: ([], [(None,), (5,), (5,), (5,)]),
    jobs.repeated_bytes: (["n_spans"], [(None, 0), (5, 0), (5, 1), (5, 1)]),
    jobs.token_file_index: ([], [(None,), (5,), (5,), (5,)]),
    jobs.simhash_near_duplicates: (
        ["component_id", "kept"],
        [(None, 5, False), (5, 5, False), *[(5, 5, True)] * 2],
    ),
    jobs.repeated_passages: (["n_removed"], [(None, 60), (5, 0), (5, 60), (5, 60)]),
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_each_row_is_treated_as_separate_document(spark, tmp_path, job):
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(5, ONE, "a"), (5, ONE, "a"), (5, OTHER, None), (None, ONE, None)],
    )
    conflicting_df = docs_df.withColumns(
        {
            name: lit("x")
            for name in ("n_words", "row", "block", "fingerprint", "length")
        }
    )
    conflicting_df.write.parquet(str(tmp_path / "documents.parquet"))
    columns, expected = EXPECTED[job]
    assert (
        collect_sorted_rows(job(spark, str(tmp_path)), "doc_id", *columns) == expected
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert job(spark, str(tmp_path)).collect() == []
