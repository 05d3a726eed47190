from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def texts(spark, small_dir) -> list[str | None]:
    """Return the sample dataset's document texts, followed by the edge cases."""
    sample_rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    )
    return [row.text for row in sample_rows] + EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(spark, texts, tmp_path_factory) -> str:
    """Write `texts` as an unsorted `documents` table with zero-based IDs and return the data directory."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, f"src{doc_id % 3}") for doc_id, text in enumerate(texts)]
    docs_df = spark.createDataFrame(
        rows[::-1], "doc_id long, text string, source string"
    )
    docs_df.repartition(3).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)
