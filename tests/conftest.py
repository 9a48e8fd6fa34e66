import os
from pathlib import Path

import hypothesis
import pytest

from captionmill.session import build_session
from tests.awkward_data import write_edge_case_tables

# Property tests check results, not speed. An example's runtime depends on lazy imports and concurrent Spark activity.
hypothesis.settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so the tests use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Lets the Python workers import the test doubles in tests.fakes.
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parent.parent),
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample dataset with default join planning, or the edge-case dataset with shuffle joins."""
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    request.getfixturevalue("no_broadcasts")
    return request.getfixturevalue("awkward_dir")
