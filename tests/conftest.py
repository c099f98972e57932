import os

import pytest

from doselens.session import CHECKPOINT_DIR, TASK_CELLS, TASK_ROWS, build_session
from tests.helpers import session_settings
from tests.made_up import write_edge_case_tables, write_planted_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return write_planted_tables(tmp_path_factory.mktemp("planted"))


@pytest.fixture
def tiny_tasks(spark):
    """Lower the task limits so that a few rows exercise the large-data code paths across multiple partitions."""
    settings = {
        TASK_ROWS: "3",
        TASK_CELLS: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["within_task_limits", "beyond_task_limits"])
def any_task_size(request):
    if request.param == "beyond_task_limits":
        request.getfixturevalue("tiny_tasks")
