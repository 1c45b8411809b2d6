"""Shared fixtures: one local Spark session, input folders and a DuckDB connection."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 input tables."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]")
               .appName("tidepool-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def input_dirs() -> list[Path]:
    root = data_root()
    dirs = [root / "sf0.01"]
    if (root / "odd").is_dir():
        dirs.append(root / "odd")
    return dirs


def duckdb_for(folder: Path):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(folder.glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con
