import os

import pytest

from hazardgrid.runtime import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import create_data_dir

# Test inputs are tiny, so runtime is dominated by JVM startup rather than hot loops.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def checkpoint_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(checkpoint_dir):
    session = build_session(
        "hazardgrid-tests",
        {
            # Allow one task retry to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            # Use a time zone with daylight saving to check that wall-clock times are unaffected.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Sample dataset with about 7,000 accidents."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(data_root):
    """Sample dataset with about 70,000 accidents, enough to measure model accuracy."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_rows():
    """Edge-case rows for every table: ties, boundary values, duplicates and malformed text."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows):
    return create_data_dir(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return create_data_dir(tmp_path_factory.mktemp("empty"))
