import os
from pathlib import Path

import pytest

from aisleflow.session import build_session
from tests import shops

# The tests run thousands of tiny jobs, which don't benefit from a large heap or higher JIT tiers.
FAST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "aisleflow-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            # Use a time zone with daylight saving time to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["recorded", "awkward", "empty"])
def dataset(request, tmp_path_factory) -> str:
    """Return the path to a recorded, synthetic edge-case or empty dataset."""
    if request.param == "recorded":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    tables = shops.generate_edge_case_dataset() if request.param == "awkward" else {}
    return shops.write_dataset(tmp_path_factory.mktemp(request.param), tables)
