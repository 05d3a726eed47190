"""Versioned table storage.

Tables are plain Parquet in `<root>/<table>/v<number>/`. An overwrite writes the next version and then commits it
by adding a `_table.json` manifest; the highest committed version is current. This keeps the old data readable
after a failed write, lets a table be rewritten from its own rows, and avoids directory renames, which are not
atomic on object stores. For partitioned tables the manifest lists each partition's directory, so a new version
can reuse unchanged partitions in place.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from bidtrail.settings import DEFAULTS
from bidtrail.sources.folders import Folder

_COMPLETION_FILE = "_table.json"
_PART = "part"
# IDs increase over time, so the keys in one incremental load fall into only a few ranges.
_IDS_PER_RANGE = 4096


@dataclass(frozen=True)
class TableSpec:
    """A table's name, description and file layout.

    `partition_by` is a column or SQL expression that evaluates to an integer for every row. `in_ranges` declares
    that the input is already range-partitioned by `cluster_by`; it is not persisted with the table.
    """

    name: str
    description: str
    cluster_by: Sequence[str] = ()
    partition_by: str | None = None
    in_ranges: bool = field(default=False, compare=False)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct table partition IDs of the rows in `df`."""
        return [
            partition_id
            for (partition_id,) in df.selectExpr(self.partition_by).distinct().collect()
        ]


def key_bucket_expr(
    num_buckets: int, *columns: str, ranges_of: str | None = None
) -> str:
    """Build a `partition_by` expression that hashes keys into buckets, co-locating adjacent `ranges_of` IDs."""
    hash_inputs = (
        [*columns, f"{ranges_of} DIV {_IDS_PER_RANGE}"] if ranges_of else columns
    )
    return f"pmod(xxhash64({', '.join(hash_inputs)}), {num_buckets:d})"


@dataclass(frozen=True)
class StoredTable:
    """One version of a table.

    `notes` is writer-supplied metadata committed with the data. `partitions` maps each non-empty partition to its
    relative path, which starts with the name of the version that wrote it.
    """

    spec: TableSpec
    schema: StructType
    folder: Folder
    notes: Mapping[str, Any]
    partitions: dict[int, str] = field(default_factory=dict)

    def read(self, partition_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        paths = [self.folder.path]
        if self.spec.partition_by:
            selected_ids = (
                self.partitions.keys()
                if partition_ids is None
                else self.partitions.keys() & partition_ids
            )
            paths = [
                self.path_of(partition_id) for partition_id in sorted(selected_ids)
            ]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def path_of(self, partition_id: int) -> str:
        return (self.folder.parent / self.partitions[partition_id]).path

    def append(self, df: DataFrame) -> None:
        """Append rows to an unpartitioned table."""
        keys = self.spec.cluster_by
        if keys and not self.spec.in_ranges:
            # Narrow key ranges per file enable data skipping. Range partitioning samples the input, so checkpoint
            # to avoid computing it twice. The row number lets a skewed key span multiple files.
            numbered_df = df.withColumn(
                "row_number", monotonically_increasing_id()
            ).checkpoint()
            df = numbered_df.repartitionByRange(*keys, "row_number").drop("row_number")
        sorted_df = df.sortWithinPartitions(*keys) if keys else df
        sorted_df.write.parquet(self.folder.path, "append", compression=self._codec())

    def replace_partitions(
        self, df: DataFrame, partitions_to_drop: Iterable[int] = ()
    ) -> None:
        """Drop `partitions_to_drop` and overwrite the partitions present in `df`. For uncommitted versions only."""
        if self.spec.partition_by is None:
            raise ValueError(f"table {self.spec.name} is not partitioned")
        target = self.folder / uuid.uuid4().hex
        output_df = df.withColumn(_PART, expr(self.spec.partition_by))
        output_df.hint("rebalance", _PART).write.parquet(
            target.path, partitionBy=_PART, compression=self._codec()
        )
        for partition_id in partitions_to_drop:
            self.partitions.pop(partition_id, None)
        for name in target.names():
            if name.startswith(f"{_PART}="):
                self.partitions[int(name.removeprefix(f"{_PART}="))] = (
                    f"{self.folder.name}/{target.name}/{name}"
                )

    def _codec(self) -> str:
        """Return the session's compression codec if set, otherwise Zstandard for its smaller files."""
        return (
            self.folder.spark.conf.get("spark.sql.parquet.compression.codec", None)
            or "zstd"
        )


class Warehouse:
    """Versioned tables under a root directory. Concurrent writers are not supported.

    If `database` is set, each table is also registered there by name, with its description as the table comment.
    Retention applies only to versions written by this instance: it keeps the latest `keep_versions` per table and
    deletes the rest. Pre-existing versions are never deleted; `superseded` lists those that are no longer needed.
    """

    def __init__(
        self,
        root: Folder,
        database: str | None = None,
        keep_versions: int = DEFAULTS.keep_versions,
    ):
        if keep_versions < 1:
            raise ValueError(
                "keep_versions must be at least 1, for the current version"
            )
        self.root = root
        self.database = database
        self.keep_versions = keep_versions
        self._own_versions: dict[str, list[StoredTable]] = {}
        self._own_folders: set[str] = set()

    def versions(self, name: str) -> Iterator[StoredTable]:
        """Yield the table's committed versions, newest first."""
        for folder in reversed(self._version_folders(name)):
            if folder.holds(_COMPLETION_FILE):
                manifest = json.loads(folder.read_text(_COMPLETION_FILE))
                spec = TableSpec(**manifest["spec"])
                schema = StructType.fromJson(manifest["schema"])
                yield StoredTable(
                    spec,
                    schema,
                    folder,
                    manifest["notes"],
                    _resolve_partitions(manifest, folder),
                )

    def find(self, name: str) -> StoredTable | None:
        """Return the table's latest committed version, or None if there is none."""
        return next(self.versions(name), None)

    def get(self, name: str) -> StoredTable:
        table = self.find(name)
        if table is None:
            raise LookupError(f"no complete table {name} in {self.root.path}")
        return table

    def get_or_create(self, spec: TableSpec, schema: StructType) -> StoredTable:
        """Return the table, creating an empty one if it does not exist."""
        if table := self.find(spec.name):
            return table
        with self.next_version(spec, schema) as table:
            return table

    def read(self, name: str) -> DataFrame:
        return self.get(name).read()

    def replace(self, spec: TableSpec, df: DataFrame, **notes: Any) -> DataFrame:
        """Create or replace a table and return a DataFrame over the written data."""
        with self.next_version(spec, df.schema, **notes) as table:
            (table.replace_partitions if spec.partition_by else table.append)(df)
        return table.read()

    def rewrite(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite a table with `transform` applied to its rows, preserving its description and layout."""
        table = self.get(name)
        return self.replace(table.spec, transform(table.read()))

    @contextmanager
    def amended(self, current: StoredTable, **notes: Any) -> Iterator[StoredTable]:
        """Like `next_version`, but the new version inherits the partitions of `current`."""
        with self.next_version(current.spec, current.schema, **notes) as table:
            table.partitions.update(current.partitions)
            yield table

    @contextmanager
    def next_version(
        self, spec: TableSpec, schema: StructType, **notes: Any
    ) -> Iterator[StoredTable]:
        """Yield a new, empty version and commit it if the block exits without an exception."""
        last_version = max(
            (int(folder.name[1:]) for folder in self._version_folders(spec.name)),
            default=0,
        )
        folder = self.root / spec.name / f"v{last_version + 1:06d}"
        folder.create()
        self._own_folders.add(folder.path)
        table = StoredTable(spec, schema.toNullable(), folder, notes)
        yield table
        spec_dict = {
            key: value for key, value in asdict(spec).items() if key != "in_ranges"
        }
        manifest = {
            "spec": spec_dict,
            "schema": table.schema.jsonValue(),
            "notes": notes,
        }
        folder.write_text(
            _COMPLETION_FILE,
            json.dumps(manifest | {"partitions": table.partitions}, indent=2),
        )
        self._register(table)

        retained = self._own_versions.setdefault(spec.name, [])
        retained.append(table)
        if len(retained) > self.keep_versions:
            self._free(retained.pop(0), retained)

    def superseded(self, name: str) -> list[Folder]:
        """Return version directories that predate the latest `keep_versions` and are not referenced by them."""
        retained = list(self.versions(name))[: self.keep_versions]
        referenced = _get_referenced_folders(retained)
        older = (
            folder
            for folder in self._version_folders(name)
            if retained and folder.name < retained[-1].folder.name
        )
        return [folder for folder in older if folder.name not in referenced]

    def _free(self, expired: StoredTable, retained: Sequence[StoredTable]) -> None:
        """Delete an expired version's files if this instance wrote them and no retained version references them."""
        (expired.folder / _COMPLETION_FILE).delete()
        table_root = expired.folder.parent
        referenced = _get_referenced_folders(retained)
        orphaned = set(expired.partitions.values()).difference(
            *(table.partitions.values() for table in retained)
        )
        for path in orphaned | (_get_referenced_folders([expired]) - referenced):
            if (table_root / path.partition("/")[0]).path in self._own_folders:
                (table_root / path).delete()

    def _version_folders(self, name: str) -> list[Folder]:
        versions = (
            entry
            for entry in (self.root / name).names()
            if re.fullmatch(r"v\d{6,}", entry)
        )
        return [
            self.root / name / version
            for version in sorted(versions, key=lambda version: int(version[1:]))
        ]

    def _register(self, table: StoredTable) -> None:
        if self.database is None:
            return
        spark = self.root.spark
        name = f"{self.database}.{table.spec.name}"
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": self.database}
        )
        if spark.catalog.tableExists(name):
            # Dropping an external table only removes its metadata; dropping a managed table also deletes its data.
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} already exists and is not an external table")
            spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
        is_column = table.spec.partition_by in table.schema.names
        column = table.spec.partition_by if is_column else _PART
        partitioning = (
            f"PARTITIONED BY ({column}{'' if is_column else ' BIGINT'})"
            if table.spec.partition_by
            else ""
        )
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({table.schema.toDDL()}) USING parquet {partitioning} "
            "COMMENT :description LOCATION :path",
            {
                "name": name,
                "description": table.spec.description,
                "path": table.folder.path,
            },
        )
        if table.partitions:
            paths = {
                f"path{i}": table.path_of(partition_id)
                for i, partition_id in enumerate(table.partitions)
            }
            clauses = (
                f"PARTITION ({column} = {n}) LOCATION :{param}"
                for n, param in zip(table.partitions, paths)
            )
            # Until partition recovery has run once, Spark only looks for partitions under the table location.
            spark.catalog.recoverPartitions(name)
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD {' '.join(clauses)}",
                {"name": name, **paths},
            )


def _resolve_partitions(manifest: Mapping[str, Any], folder: Folder) -> dict[int, str]:
    """Return partition paths from the manifest, falling back to the version's `<column>=<number>` directories."""
    if "partitions" in manifest:
        return {
            int(partition_id): path
            for partition_id, path in manifest["partitions"].items()
        }
    return {
        int(name.partition("=")[2]): f"{folder.name}/{name}"
        for name in folder.names()
        if "=" in name
    }


def _get_referenced_folders(tables: Iterable[StoredTable]) -> set[str]:
    return {
        path.partition("/")[0]
        for table in tables
        for path in (table.folder.name, *table.partitions.values())
    }
