"""Shared fixtures: a session-scoped SparkSession, raw table directories and plan capture."""

import pytest

from crustline.session import build_session
from crustline.sources import files
from tests.messy_data import generate_messy_tables
from tests.support import physical_plan, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def recorded_plans(spark, monkeypatch):
    """Capture the physical plan of each table write in a test, with untruncated paths and filters."""
    plans = []

    def recording_writer(df, mode, original_writer=files.parquet_writer):
        plans.append(physical_plan(df))
        return original_writer(df, mode)

    monkeypatch.setattr(files, "parquet_writer", recording_writer)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield plans
