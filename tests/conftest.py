"""Shared fixtures for the Spark session, data folders and stores."""

from __future__ import annotations

import os
import uuid
from functools import partial

import pytest

from tallydock import FolderStore, build_session
from tallydock.session import overridden
from tests.building import archive, land, write_data_folder
from tests.odd_tables import make_edge_case_tables

# Force many input splits and shuffle partitions even for tiny inputs, and disable auto-broadcast.
MANY_TASKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "100",
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries a failed task once, to mimic retries on a cluster."""
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:+UseParallelGC",
    }
    session = build_session("tallydock-tests", "local[8,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    with overridden(spark, MANY_TASKS_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def landing(spark, tmp_path):
    """Return a function that writes CSV texts, keyed by file id, to the test's landing folder."""
    return partial(land, tmp_path / "landing")


@pytest.fixture(params=["files", "archive"])
def source(request, landing):
    """Return a factory that builds each source type from CSV texts keyed by file id."""
    return landing if request.param == "files" else archive


@pytest.fixture
def folder_store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "tables [1]"))


@pytest.fixture(params=["folder_store", "database_store"])
def store(request):
    return request.getfixturevalue(request.param)
