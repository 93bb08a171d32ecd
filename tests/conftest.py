"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dayzero.session import build_session
from tests.hostile import AdversarialDataset
from tests.tables import deliver

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a non-UTC Spark session, since results must not depend on the session time zone."""
    session = build_session(
        4,
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "2",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return deliver(
        tmp_path_factory.mktemp("hostile"), **AdversarialDataset(seed=1).tables()
    )


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and adversarial datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def given(spark, tmp_path) -> Callable[..., str]:
    """Return a function that appends rows to this test's tables and returns their directory."""
    return partial(deliver, tmp_path / "data")


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config, and restore the original values on teardown."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
