"""Shared fixtures: one local Spark session per test run, writing every table and
progress folder under a fresh temporary folder."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("corpus_lines", "number_lines", "vector_lines", "point_weights", "center_sets", "lineitem")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def out_dir(spark, tmp_path):
    """Points the jobs' shared output folder at a fresh folder for one test."""
    spark.conf.set("quarry.output.dir", str(tmp_path / "out"))
    yield tmp_path / "out"
    spark.conf.unset("quarry.output.dir")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest scale of the raw tables."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck(small_dir):
    """DuckDB over the smallest tables, one view per raw table."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')")
    return con


def write_parquet(spark, rows, schema, path) -> str:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(path))
    return str(path)
