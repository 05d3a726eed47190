"""Helpers for building test data and comparing results."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from bidtrail.jobs.sql import sql_for
from bidtrail.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows given as tuples or dicts.

    Missing dict keys become nulls. Dates and timestamps may be ISO strings, and decimals may be plain numbers.
    """
    columns = {}
    for position, (name, type_name, precision, scale) in enumerate(
        re.findall(r"(\w+) (\w+)(?:\((\d+), (\d+)\))?", schema)
    ):
        values = [
            row.get(name) if isinstance(row, Mapping) else row[position] for row in rows
        ]
        parse = {
            "DECIMAL": Decimal,
            "TIMESTAMP_NTZ": datetime.fromisoformat,
            "DATE": date.fromisoformat,
        }.get(type_name)
        if parse:
            values = [None if value is None else parse(str(value)) for value in values]
        columns[name] = pa.array(
            values,
            _ARROW_TYPES.get(type_name) or pa.decimal128(int(precision), int(scale)),
        )
    return pa.table(columns)


def create_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def append_input_file(
    data_dir: Path | str, table: str, rows: Sequence[Mapping | tuple]
) -> None:
    """Append a Parquet file to an input table. The file is hidden until complete so streams never read a partial write."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(SCHEMAS[table], rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping | tuple]) -> str:
    """Write every input table to `data_dir` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_input_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, including duplicates. Only floats are compared with a tolerance."""
    actual = result_df.toArrow()
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-10) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(
    result_df: DataFrame, data_dir: Path | str, job_name: str
) -> None:
    try:
        assert_tables_equal(result_df, run_sql(data_dir, sql_for(job_name)))
    except AssertionError as error:
        error.add_note(f"comparing {job_name} on {data_dir}")
        raise


@contextmanager
def sql_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
