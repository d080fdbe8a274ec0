import os
from pathlib import Path

import pytest

from tests import ward as made_up
from wardwatch.session import build_session
from wardwatch.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries failed tasks once.

    Results must not depend on the unusual time zone or the small Arrow batch size.
    """
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def ward_dir(spark, tmp_path_factory):
    return made_up.write_ward(tmp_path_factory.mktemp("ward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return made_up.write_empty_ward(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lakehouse(spark):
    return Lakehouse.scratch(spark)
