"""Table definitions, and the run in which they are computed."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from bidtrail.functions.traffic import resolve_program_id
from bidtrail.operators.relational import broadcast_if_small
from bidtrail.session import run_in_parallel, configure_session, create_scratch_folder
from bidtrail.settings import DEFAULTS, Settings
from bidtrail.sources.files import FileSources
from bidtrail.sources.folders import Folder
from bidtrail.sources.warehouse import TableSpec, Warehouse

# A list is broadcast only while its files are this small. Beyond that it is joined like any other table.
BROADCAST_LIMIT_BYTES = 2**20

Inputs = str | FileSources
Build = Callable[["Run"], DataFrame]


@dataclass(frozen=True)
class Table:
    """How to build a table and how to store it. `bounded_by` names an input that it never outgrows."""

    spec: TableSpec
    build: Build
    bounded_by: str | None = None

    @property
    def name(self) -> str:
        return self.spec.name


def table(
    cluster_by: Sequence[str] = (),
    bounded_by: str | None = None,
    in_ranges: bool = False,
) -> Callable[[Build], Table]:
    """Declare a table by the function that builds it, which also gives it its name and description."""

    def declare(build: Build) -> Table:
        description = (inspect.getdoc(build) or "").partition("\n")[0]
        return Table(
            TableSpec(
                build.__name__, description, tuple(cluster_by), in_ranges=in_ranges
            ),
            build,
            bounded_by,
        )

    return declare


class Run:
    """One pass over the inputs. It remembers the tables it has computed and takes over none from other runs.

    `inputs` is the folder of the input tables, or a sources object that reads them from elsewhere.
    """

    def __init__(
        self, spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULTS
    ):
        configure_session(spark)
        self.spark = spark
        self.sources = (
            inputs if isinstance(inputs, FileSources) else FileSources(spark, inputs)
        )
        self.settings = settings
        self._rows: dict[str, DataFrame] = {}
        self._computed: set[str] = set()
        self._locks: dict[str, RLock] = {}

    @cached_property
    def warehouse(self) -> Warehouse:
        target = self.settings.target
        root = (
            Folder(self.spark, target) if target else create_scratch_folder(self.spark)
        )
        return Warehouse(root, self.settings.database, self.settings.keep_versions)

    @cached_property
    def period_sources(self) -> FileSources:
        return self.sources.for_period(self.settings.period)

    def as_of(self, day: date | None) -> Run:
        """A new run into the same warehouse, which sees only the tracker's rows that arrived before the day."""
        earlier = Run(
            self.spark, self.sources, replace(self.settings, loaded_before=day)
        )
        earlier.warehouse = self.warehouse
        return earlier

    def read(self, name: str) -> DataFrame:
        """An input table, as far as the run is about it."""
        return self.in_scope(self.sources.read(name))

    def read_for_period(self, name: str) -> DataFrame:
        """A table of the houses, for a caller that wants only the period's lots and their opening prices."""
        return self.in_scope(self.period_sources.read(name))

    def read_list(self, name: str) -> DataFrame:
        """A hand-kept list. One that is measured to be small comes as one partition, and so needs no shuffle."""
        return self.read(name).coalesce(1) if self._is_small(name) else self.read(name)

    def in_scope(self, rows: DataFrame) -> DataFrame:
        """The rows that `house_ids` and `loaded_before` leave. Tracker rows of no listed house stay."""
        if self.settings.loaded_before and "load_date" in rows.columns:
            rows = rows.filter(col("load_date") < self.settings.loaded_before)
        if self.settings.house_ids is None:
            return rows
        is_chosen = col("house_id").isin(list(self.settings.house_ids))
        if "program_id" in rows.columns:
            others = (
                self.sources.read("houses")
                .filter(~is_chosen)
                .selectExpr("CAST(house_id AS STRING) AS program")
            )
            return rows.join(
                others,
                resolve_program_id(self.settings.aliases) == col("program"),
                "left_anti",
            )
        return rows.filter(is_chosen) if "house_id" in rows.columns else rows

    def rows(self, table: Table) -> DataFrame:
        """A table for a single use: as a plan that Spark can prune, unless it has been computed anyway."""
        with self._lock(table):
            if table.name not in self._rows:
                self._rows[table.name] = table.build(self)
            return self._rows[table.name]

    def for_lookup(self, table: Table) -> DataFrame:
        """A list to join large tables to: broadcast if it, or the input that bounds it, is measured to be small."""
        if self.sources.size(table.bounded_by) is None:
            return broadcast_if_small(self.rows(table))
        return (
            broadcast(self.rows(table))
            if self._is_small(table.bounded_by)
            else self.rows(table)
        )

    def is_broadcast(self, table: Table) -> bool:
        """Whether `for_lookup` is sure to broadcast the list, so that rows joined to it stay where they are."""
        return self._is_small(table.bounded_by)

    def shared(self, table: Table) -> DataFrame:
        """A table for several uses: computed once into the checkpoint folder, unless it is stored."""
        with self._lock(table):
            if not self.has(table):
                self.adopt(table, self.rows(table).checkpoint())
            return self.rows(table)

    def all_shared(self, *tables: Table) -> list[DataFrame]:
        """`shared` for several tables, computed side by side."""
        return run_in_parallel(self.spark, self.shared, tables)

    def together(self, *steps: Callable[[], DataFrame]) -> list[DataFrame]:
        """The results of independent steps, taken side by side."""
        return run_in_parallel(self.spark, lambda step: step(), steps)

    def store(self, table: Table, **notes: Any) -> DataFrame:
        """Create or replace the table in the warehouse, and use the stored rows from now on."""
        stored = self.warehouse.replace(table.spec, self.rows(table), **notes)
        self.adopt(table, stored)
        return stored

    def has(self, table: Table) -> bool:
        """Whether the table can be read without computing it."""
        return table.name in self._computed

    def adopt(self, table: Table, rows: DataFrame) -> None:
        """Use rows that already exist as the table."""
        self._rows[table.name] = rows
        self._computed.add(table.name)

    def _is_small(self, name: str) -> bool:
        size = self.sources.size(name)
        return size is not None and size <= BROADCAST_LIMIT_BYTES

    def _lock(self, table: Table) -> RLock:
        return self._locks.setdefault(table.name, RLock())
