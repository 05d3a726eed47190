from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from bidtrail.jobs import extracts
from bidtrail.operators.sales import with_plain_numbers
from bidtrail.session import create_scratch_folder
from bidtrail.settings import Settings
from bidtrail.sources.batches import BatchTable
from bidtrail.sources.files import FileSources, write_csv
from bidtrail.sources.folders import Folder
from bidtrail.sources.schemas import MANUAL_TABLES, SCHEMAS
from bidtrail.sources.warehouse import TableSpec, Warehouse
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    sql_options,
)

NUMBERS = TableSpec("numbers", 'It\'s a "test" table.')
BY_HOUSE = TableSpec("by_house", "Rows per house.", partition_by="house_id")
HOUSE_SCHEMA = "house_id BIGINT, name STRING"
SPARK_ERRORS = (Py4JJavaError, PySparkException)


def replace_houses(warehouse, df, house_ids_to_clear):
    with warehouse.amended(warehouse.get("by_house")) as table:
        table.replace_partitions(df, house_ids_to_clear)


def test_replace_overwrites_entire_table(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(5))
    warehouse.replace(NUMBERS, spark.range(7, 9))
    reopened_warehouse = Warehouse(warehouse.root)
    assert collect_sorted_rows(reopened_warehouse.read("numbers")) == [(7,), (8,)]
    assert reopened_warehouse.get("numbers").spec.description == NUMBERS.description


def test_cleanup_deletes_only_versions_written_by_current_run(spark, warehouse):
    Warehouse(warehouse.root).replace(NUMBERS, spark.range(1))
    for size in range(2, 9):
        warehouse.replace(NUMBERS, spark.range(size, numPartitions=1))
    assert [int(name[1:]) for name in (warehouse.root / "numbers").names()] == [
        1,
        4,
        5,
        6,
        7,
        8,
    ]


def test_rows_can_be_appended(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(1))
    warehouse.get("numbers").append(spark.range(2))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (0,), (1,)]


def test_failed_rewrite_leaves_table_readable_and_can_be_retried(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(3))
    with pytest.raises(SPARK_ERRORS):
        warehouse.rewrite("numbers", lambda df: df.selectExpr("1 / (id - 2) AS id"))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,), (2,)]
    warehouse.rewrite("numbers", lambda df: df.selectExpr("string(id) AS id"))
    assert collect_sorted_rows(warehouse.read("numbers")) == [("0",), ("1",), ("2",)]


def test_currency_corrections_update_stored_bids_without_reading_event_log(
    spark, awkward_dir, warehouse, tmp_path
):
    extracts.extract_tracked_bids(
        spark, awkward_dir, Settings(target=warehouse.root.path)
    )
    extracts.correct_bid_currency(
        spark, str(tmp_path / "nothing"), Settings(target=warehouse.root.path)
    )
    assert_matches_sql(
        warehouse.read("extract_tracked_bids"), awkward_dir, "correct_bid_currency"
    )


def test_clustered_write_evaluates_input_once(spark, warehouse):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: call_count.add(1) or value, "long")
    df = spark.range(100).select(counting_udf("id").alias("key"))
    warehouse.replace(TableSpec("clustered", "", cluster_by=["key"]), df)
    assert call_count.value == 100


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="numbers"):
        warehouse.read("numbers")


def test_numeric_cast_rounds_half_away_from_zero_and_is_idempotent(spark):
    columns = ["hammer_price", "initial_price", "buyers_premium", "commission"]
    lots = create_df(
        spark,
        ", ".join(f"{name} DECIMAL(14, 2)" for name in columns),
        [(12.5, -12.5, 0.25, None)],
    )
    converted = with_plain_numbers(lots)
    assert (
        collect_sorted_rows(converted)
        == collect_sorted_rows(with_plain_numbers(converted))
        == [(13, -13, 0.25, None)]
    )


def test_clustered_write_sorts_across_files_and_splits_skewed_key(spark, warehouse):
    df = spark.range(8000).selectExpr("IF(id % 2 = 0, 500, id % 1000) AS key", "id")
    with sql_options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.replace(TableSpec("clustered", "", cluster_by=["key"]), df)
    files = sorted(Path(warehouse.get("clustered").folder.path).glob("*.parquet"))
    keys_per_file = [pq.read_table(file)["key"].to_pylist() for file in files]
    all_keys = [key for file_keys in keys_per_file for key in file_keys]
    assert all_keys == sorted(all_keys)
    assert max(map(len, keys_per_file)) < 2000


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, warehouse
):
    warehouse.replace(
        BY_HOUSE, create_df(spark, HOUSE_SCHEMA, [(1, "old"), (2, "old"), (3, "old")])
    )
    untouched_partition = Path(warehouse.get("by_house").path_of(3))
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in untouched_partition.iterdir()
    }
    for _ in range(2):
        replace_houses(
            warehouse, create_df(spark, HOUSE_SCHEMA, [(1, "new")]), [1, 2, 4]
        )
        assert collect_sorted_rows(warehouse.read("by_house")) == [
            (1, "new"),
            (3, "old"),
        ]
    assert {
        file: file.stat().st_mtime_ns for file in untouched_partition.iterdir()
    } == original_mtimes


def test_cleanup_preserves_shared_partitions_and_those_from_earlier_runs(
    spark, warehouse
):
    warehouse.replace(
        BY_HOUSE,
        create_df(spark, HOUSE_SCHEMA, [(1, "earlier run"), (3, "earlier run")]),
    )
    reopened_warehouse = Warehouse(warehouse.root, keep_versions=1)
    for rows in ([(1, "a"), (2, "a")], [(1, "b")], [(1, "c")]):
        replace_houses(reopened_warehouse, create_df(spark, HOUSE_SCHEMA, rows), [])
    on_disk = spark.read.option("recursiveFileLookup", True).parquet(
        (warehouse.root / "by_house").path
    )
    assert collect_sorted_rows(reopened_warehouse.read("by_house")) == [
        (1, "c"),
        (2, "a"),
        (3, "earlier run"),
    ]
    assert collect_sorted_rows(on_disk) == [
        (1, "c"),
        (1, "earlier run"),
        (2, "a"),
        (3, "earlier run"),
    ]
    assert reopened_warehouse.superseded("by_house") == []


def test_catalog_stays_in_sync_with_stored_tables(spark, tmp_path):
    warehouse = Warehouse(Folder(spark, tmp_path), database="published")
    warehouse.replace(NUMBERS, spark.range(5))
    warehouse.rewrite(
        "numbers", lambda df: df.selectExpr("max(string(id)) AS greatest")
    )
    assert collect_sorted_rows(spark.table("published.numbers")) == [("4",)]
    assert (
        spark.catalog.getTable("published.numbers").description == NUMBERS.description
    )

    warehouse.replace(BY_HOUSE, create_df(spark, HOUSE_SCHEMA, [(1, "a")]))
    replace_houses(warehouse, create_df(spark, HOUSE_SCHEMA, [(2, "b")]), [2])
    assert collect_sorted_rows(
        spark.table("published.by_house"), "house_id", "name"
    ) == [(1, "a"), (2, "b")]


def test_existing_managed_table_is_not_dropped(spark, tmp_path):
    spark.sql("CREATE DATABASE taken")
    spark.range(1).write.saveAsTable("taken.numbers")
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(Folder(spark, tmp_path), database="taken").replace(
            NUMBERS, spark.range(5)
        )
    assert spark.table("taken.numbers").count() == 1


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    table = BatchTable(Folder(spark, tmp_path / "log"), spark.range(0).schema)
    assert collect_sorted_rows(table.read()) == []
    table.put(9, spark.range(1))
    spark.range(50).write.parquet(str(tmp_path / "log" / "batch=10"))
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.put(10, spark.range(1, 2))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir in create_scratch_folder(spark).path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [" padded ", 'say "hi", then', '"', "\\", 'end\\"', "#1", "null"]
    names += ["two\nlines", "a\r\nb", "a\rb", "Å😀", "\t"]
    houses = create_df(
        spark,
        SCHEMAS["houses"],
        [(house_id, name, True) for house_id, name in enumerate(names)],
    )
    write_csv(houses, str(tmp_path / "houses.csv"))
    assert collect_sorted_rows(
        extracts.load_houses(spark, str(tmp_path))
    ) == collect_sorted_rows(houses)


def test_lookup_tables_loaded_from_csv_match_reference_sql(
    spark, awkward_dir, tmp_path
):
    for table in MANUAL_TABLES:
        write_csv(
            FileSources(spark, awkward_dir).read(table), str(tmp_path / f"{table}.csv")
        )
    for job in (
        extracts.load_houses,
        extracts.load_currency_rates,
        extracts.load_house_pricing,
    ):
        assert_matches_sql(job(spark, str(tmp_path)), awkward_dir, job.__name__)


def test_reads_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "currency_rates.csv").write_bytes(
        "currency,euro_rate\r\nSEK,0.09\r\n".encode("utf-8-sig")
    )
    assert collect_sorted_rows(
        extracts.load_currency_rates(spark, str(tmp_path)), "currency"
    ) == [("SEK",)]


@pytest.mark.parametrize(
    "text", ["code,euro_rate\nSEK,0.09\n", "currency,euro_rate\nSEK,cheap\n"]
)
def test_rejects_csv_with_invalid_header_or_value(spark, tmp_path, text):
    (tmp_path / "currency_rates.csv").write_text(text)
    with pytest.raises(SPARK_ERRORS):
        extracts.load_currency_rates(spark, str(tmp_path))
