import os
from pathlib import Path

import pytest

from paylake.session import create_session, using_settings
from tests.awkward import generate_edge_case_inputs
from tests.rows import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST exposes any step that converts through a timezone-aware timestamp.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_settings():
    """Disable partition coalescing and automatic broadcast joins to mimic large-data plans."""
    return {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


@pytest.fixture
def as_on_a_cluster(spark, cluster_settings):
    with using_settings(spark, cluster_settings):
        yield


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_inputs()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
