from __future__ import annotations

import os

import pytest

from clicksieve.session import LOCAL_CHECKPOINT_CONF, build_session
from tests import awkward
from tests.builders import SCHEMAS, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST and a half-hour offset. Results must not depend on the time zone."""
    settings = {
        **LOCAL_CHECKPOINT_CONF,
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("clicksieve-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input code paths: lower the hot-key threshold, disable auto-broadcast and partition coalescing."""
    monkeypatch.setattr("clicksieve.plans.skew.ROWS_PER_SALT", 5)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
