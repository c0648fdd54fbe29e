"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from plantpulse.session import build_session

STORE_TABLES = ["sensor_log", "assets", "inspections", "feature_records", "health_scores", "recommendations",
                "vibration_captures", "vibration_files", "alert_log", "model_runs", "tuning_trials"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plantpulse-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return sf_dir("sf0.001")


def duck(base: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in STORE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con
