"""Load settings and database connections from a TOML file."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from bidtrail.settings import (
    DEFAULTS,
    FeeCalendar,
    HouseAlias,
    Period,
    PriceTiers,
    Settings,
    StreamTrigger,
    TrafficSources,
    ValueTiers,
)
from bidtrail.sources.databases import Database, DatabaseSources

_SECTIONS = {
    "period": Period,
    "tracked_bid_period": Period,
    "archive_period": Period,
    "live_period": Period,
    "traffic": TrafficSources,
    "price_tiers": PriceTiers,
    "value_tiers": ValueTiers,
    "fee_calendar": FeeCalendar,
    "stream": StreamTrigger,
}


@dataclass(frozen=True)
class Config:
    """Job settings and the databases to read in place of files in the input directory."""

    settings: Settings = DEFAULTS
    house_databases: Mapping[int, Database] = field(default_factory=dict)
    portal_databases: Mapping[str, Database] = field(default_factory=dict)

    def sources(self, spark: SparkSession, data_dir: str) -> DatabaseSources:
        return DatabaseSources(
            spark, data_dir, self.house_databases, self.portal_databases
        )


def read_config(path: str | Path) -> Config:
    """Parse a TOML file of `Settings` fields and optional `[[databases]]` entries. Unknown keys raise an error."""
    values = _normalize_toml_value(
        tomllib.loads(Path(path).read_text(encoding="utf-8"), parse_float=Decimal)
    )
    house_databases, portal_databases = {}, {}
    for entry in values.pop("databases", ()):
        house_ids = entry.pop("houses", ())
        stores = entry.pop("stores", ())
        options = {
            key: _expand_env_vars(value)
            for key, value in entry.pop("options", {}).items()
        }
        database = Database(_expand_env_vars(entry.pop("url")), options, **entry)
        house_databases |= dict.fromkeys(house_ids, database)
        portal_databases |= dict.fromkeys(stores, database)

    values |= {
        name: section_cls(**values[name])
        for name, section_cls in _SECTIONS.items()
        if name in values
    }
    if "aliases" in values:
        values["aliases"] = tuple(HouseAlias(**alias) for alias in values["aliases"])
    return Config(Settings(**values), house_databases, portal_databases)


def _normalize_toml_value(value: Any) -> Any:
    """Recursively convert lists to tuples and numeric keys (house IDs) to ints, as TOML keys are always strings."""
    if isinstance(value, list):
        return tuple(map(_normalize_toml_value, value))
    if isinstance(value, dict):
        return {
            int(key) if key.isdecimal() else key: _normalize_toml_value(item)
            for key, item in value.items()
        }
    return value


def _expand_env_vars(value: Any) -> str:
    """Substitute environment variables for `${NAME}` placeholders, keeping passwords out of the config file."""
    return Template(str(value)).substitute(os.environ)
