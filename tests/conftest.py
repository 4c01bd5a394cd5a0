import os

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tests.settings import NO_BROADCASTS, SMALL_TASKS, session_settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def small_tasks(spark):
    with session_settings(spark, SMALL_TASKS):
        yield


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    return shops.write_shop(tmp_path_factory.mktemp("tiny"), shops.TINY_SHOP)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return shops.write_shop(
        tmp_path_factory.mktemp("awkward"), shops.make_edge_case_shop()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return shops.write_shop(tmp_path_factory.mktemp("empty"), {})
