"""File-based input tables: `<table>.parquet`, or `<table>.csv` for manually maintained tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bidtrail.settings import Period
from bidtrail.sources.folders import Folder
from bidtrail.sources.schemas import MANUAL_TABLES, SCHEMAS

# Spreadsheet-style CSV (RFC 4180): quotes escaped by doubling, multiline quoted fields, whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an uploaded CSV. Fail on a header mismatch or malformed value instead of silently producing nulls."""
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema=schema, mode="FAILFAST", enforceSchema=False
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory in a format that round-trips through `read_csv`."""
    df.write.options(**CSV_DIALECT).csv(path, quoteAll=True)


class FileSources:
    """Reader for the input tables in a directory. Each table may be a single file or a directory of files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, data_dir)

    def read(self, table: str) -> DataFrame:
        path = (self.folder / self._file_name(table)).path
        if path.endswith(".csv"):
            return read_csv(self.spark, path, SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)

    def read_houses(self, table: str, house_ids: Sequence[int]) -> DataFrame:
        """Read a table filtered to the given house IDs."""
        return self.read(table).filter(col("house_id").isin(list(house_ids)))

    def for_period(self, period: Period) -> FileSources:
        """Return sources for the period's extracts, which may omit other lots and all but opening prices."""
        return self

    def stream(self, table: str, max_files_per_batch: int) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        name = f"{table}.parquet"
        if not self.folder.holds_folder(name):
            # The streaming file source rejects a single-file path but accepts a glob matching only that file.
            name = f"{{{name}}}"
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(
            (self.folder / name).path
        )

    def size(self, table: str) -> int | None:
        """Return the table size in bytes, or None if the source cannot report it."""
        return self.folder.size_of(self._file_name(table))

    def fingerprint(self, tables: Sequence[str]) -> str | None:
        """Hash file paths, sizes and mtimes without reading rows. Return None unless all tables are file-based."""
        if any(self.size(table) is None for table in tables):
            return None
        paths = [(self.folder / self._file_name(table)).path for table in tables]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files_df.selectExpr(
            "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()[0]

    def _file_name(self, table: str) -> str:
        is_csv = table in MANUAL_TABLES and self.folder.holds(f"{table}.csv")
        return f"{table}.csv" if is_csv else f"{table}.parquet"
