from __future__ import annotations

from pathlib import Path

import pytest

from bidtrail.cli import main
from bidtrail.config import read_config
from bidtrail.jobs.catalog import JOBS
from bidtrail.settings import DEFAULTS
from tests.support import collect_sorted_rows

PROJECT_ROOT = Path(__file__).parents[1]


def test_example_config_matches_defaults():
    assert read_config(PROJECT_ROOT / "settings.example.toml").settings == DEFAULTS


def test_unknown_config_key_raises(tmp_path):
    (tmp_path / "settings.toml").write_text('exclude_months = ["2025-01"]')
    with pytest.raises(TypeError, match="exclude_months"):
        read_config(tmp_path / "settings.toml")


def test_reads_database_secrets_from_environment(tmp_path, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("HOUSE_PASSWORD", "hunter2")
    (tmp_path / "settings.toml").write_text("""
        [[databases]]
        houses = [1, 2]
        url = "jdbc:mysql://db.example/houses"
        options = { password = "${HOUSE_PASSWORD}" }
        connections = 3
        """)
    house_databases = read_config(tmp_path / "settings.toml").house_databases
    assert house_databases[1] is house_databases[2]
    assert (house_databases[1].options, house_databases[1].connections) == (
        {"password": "hunter2"},
        3,
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_runs_with_configured_settings(
    spark, awkward_dir, tmp_path, warehouse, capsys
):
    (tmp_path / "settings.toml").write_text("house_ids = [106]")
    command = [
        "monthly_clicks",
        "--data",
        awkward_dir,
        "--config",
        str(tmp_path / "settings.toml"),
    ]
    main([*command, "--target", warehouse.root.path])
    assert "click_month" in capsys.readouterr().out
    assert set(collect_sorted_rows(warehouse.read("monthly_clicks"), "house_id")) == {
        (106,)
    }

    main([*command, "--output", str(tmp_path / "result")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result"))
    ) == collect_sorted_rows(warehouse.read("monthly_clicks"))
