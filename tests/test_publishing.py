"""Tests that external tools can read published tables without this library."""

from datetime import date
from pathlib import Path

import duckdb
import pytest

from meterflow.cli import main
from meterflow.plans.publishing.editions import TABLE_READERS


def read_with_duckdb(destination, name, columns):
    manifest = Path(destination, name, "current/manifest").read_text()
    files = [line.removeprefix("file:") for line in manifest.splitlines()]
    return duckdb.read_parquet(files).select(columns).fetchall()


def test_every_table_can_be_published_when_empty(warehouse, tmp_path):
    path_args = [f"--warehouse={warehouse.root}", f"--destination={tmp_path}/published"]
    main(["warehouse-publish", *path_args, *TABLE_READERS])
    assert all(
        read_with_duckdb(tmp_path / "published", name, "*") == []
        for name in TABLE_READERS
    )
