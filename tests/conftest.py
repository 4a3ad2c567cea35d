import os
from pathlib import Path

import pytest

from barflow.session import build_session
from barflow.workspace import Workspace
from tests.awkward_tables import build_edge_case_tables
from tests.builders import append_input_files

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Tests run many tiny queries, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory containing the shared sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write the tables from ``build_edge_case_tables`` to a temporary directory and return its path."""
    input_dir = tmp_path_factory.mktemp("awkward")
    append_input_files(input_dir, **build_edge_case_tables())
    return str(input_dir)


@pytest.fixture(params=["sample", "awkward"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    """Create a workspace with an empty input directory."""
    (tmp_path / "inputs").mkdir()
    return Workspace(spark, tmp_path / "inputs", tmp_path / "workspace")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
