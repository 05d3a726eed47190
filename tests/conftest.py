from __future__ import annotations

import os
from pathlib import Path

import pytest

from bidtrail.session import configure_session, create_session_builder
from bidtrail.sources.folders import Folder
from bidtrail.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # Use only the C1 JIT compiler, which works best for thousands of tiny stages.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
    session = (
        create_session_builder("bidtrail-tests")
        .master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        # Use a time zone with DST; results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Europe/Stockholm")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    configure_session(session)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(Folder(spark, tmp_path / "warehouse"))
