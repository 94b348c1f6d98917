"""Shared fixtures: a session-scoped SparkSession, a per-test lake, and input directories."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from tests.odd_inputs import write_edge_case_inputs
from tillhouse.session import build_session
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake

# Test time is dominated by query planning, so the JVM's optimizing JIT compiler would not pay off.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "a lake"), f"test_{uuid.uuid4().hex[:8]}_")


@pytest.fixture
def staging(spark):
    with Staging(spark) as staging_area:
        yield staging_area


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths and disable automatic broadcast joins."""
    monkeypatch.setattr("tillhouse.operators.merge.MIN_BYTES_LEFT_IN_PLACE", 0)
    monkeypatch.setattr("tillhouse.jobs.fact_load.MIN_BYTES_JOINED_BY_KEY", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def shared(spark, tmp_path):
    """Configure a per-test checkpoint directory whose name contains glob metacharacters."""
    checkpoint_dir = tmp_path / "shared [1]"
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(checkpoint_dir))
    yield checkpoint_dir
    spark.conf.unset("spark.checkpoint.dir")
    spark.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")


@pytest.fixture(scope="session")
def sample_folder():
    """Return a directory of realistic input tables with about 15,000 payments."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Return a directory of small input tables in which almost every row is an edge case."""
    input_dir = tmp_path_factory.mktemp("odd inputs")
    write_edge_case_inputs(input_dir)
    return str(input_dir)
