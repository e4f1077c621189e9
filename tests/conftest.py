"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from samefirm.queries.dataset import Dataset
from samefirm.session import build_session
from tests import made_up
from tests.brute_force.linkage import Linkage


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare the queries on this folder of TEST_DATA_DIR instead of on made-up rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone far from UTC to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shared_tables():
    """The folder that holds the generated datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Directory of the dataset used to compare queries with their brute-force implementations."""
    dataset_name = request.config.getoption("--tables")
    if dataset_name:
        return str(request.getfixturevalue("shared_tables") / dataset_name)
    return made_up.write_dataset(tmp_path_factory.mktemp("dataset"))


@pytest.fixture(scope="session")
def labelled(data_dir):
    """Brute-force results for the labelled sources."""
    return Linkage(data_dir, "train")


@pytest.fixture(scope="session")
def unlabelled(data_dir):
    """Brute-force results for the unlabelled sources."""
    return Linkage(data_dir, "test")


@pytest.fixture(scope="session")
def dataset(spark, data_dir):
    """The labelled sources in Spark, normalized once and shared by all operator tests."""
    return Dataset(spark, data_dir)


@pytest.fixture
def run(spark, data_dir):
    """Run a predefined query on the dataset."""
    return lambda query: query(spark, data_dir)


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(set_conf):
    """Disable automatic broadcast joins to exercise the code paths used for large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
