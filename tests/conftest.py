"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import odd_tables
from tests.support import write_tables
from watchmill import Store, build_session, open_tables
from watchmill.sources.layouts import INDEXES


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        # Use Spark's default, to match sessions created outside this library.
        "spark.sql.caseSensitive": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build(seed=1))


@pytest.fixture(scope="session", params=["odd", "sample"])
def data_dir(request, samples, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_store(spark, samples) -> Store:
    """Return a store with the largest sample, range-partitioned and fully indexed.

    The store is shared, so tests that modify data should seed a new store from it.
    """
    store = Store(spark, seed=open_tables(spark, str(samples / "sf0.1")))
    store.organize(indexes=INDEXES)
    return store


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config options for the duration of one test."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
