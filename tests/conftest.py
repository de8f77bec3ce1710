"""Fixtures shared by all tests."""

import os
from contextlib import ExitStack

import pytest

from freshet.operators import sizing
from freshet.session import build_session, temporary_setting
from tests.support import Inputs, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A shared local SparkSession. Uses a non-UTC time zone, as results must not depend on UTC."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """The sf0.01 data folder, preferring the ``odd`` variant with extra nulls and duplicates."""
    odd_dir = sample_dir("odd")
    return odd_dir if os.path.isdir(odd_dir) else sample_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_output(tmp_path_factory):
    """An output folder shared by all jobs run on the sample data, as in production."""
    return str(tmp_path_factory.mktemp("output"))


@pytest.fixture
def inputs(spark, tmp_path):
    """An empty input folder."""
    return Inputs(tmp_path / "input")


@pytest.fixture
def output(tmp_path):
    """An unused output folder."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """A function that overrides a Spark config value for the duration of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            temporary_setting(spark, key, value)
        )


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Treat every table as too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_ROWS", -1)
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_MEMORY", -1)
