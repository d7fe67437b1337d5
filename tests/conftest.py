"""Shared fixtures for the Spark session, empty stores and sample tables."""

import os
from pathlib import Path

import pytest

from terrace.jobs.common import create_schema
from terrace.session import build_session
from terrace.tables.folders import lineage_cutter
from terrace.tables.store import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a half-hour offset with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "3g",
        # Thousands of tiny jobs finish sooner without the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def table(store):
    return store.table("target")


@pytest.fixture
def schema(spark):
    """Create an empty catalog schema."""
    return create_schema(spark)


@pytest.fixture
def cut(spark):
    with lineage_cutter(spark, "test") as truncate_lineage:
        yield truncate_lineage
