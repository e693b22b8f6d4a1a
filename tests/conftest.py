import os
from pathlib import Path

import pytest

from clicktide.session import build_session
from tests.awkward_archive import write_awkward_archive
from tests.support import write_archive


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="what the ready-made jobs run on: a folder in TEST_DATA_DIR, 'awkward' or 'empty'",
    )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to verify that results do not depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tests run many short queries, which are faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def archive(spark, tmp_path_factory):
    """Return a function that resolves a ``--tables`` value to its dataset directory."""

    def get_dataset_path(name: str) -> str:
        writers = {"awkward": write_awkward_archive, "empty": write_archive}
        if name in writers:
            return writers[name](tmp_path_factory.mktemp(name))
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)

    return get_dataset_path


@pytest.fixture(scope="session")
def tables(request, archive) -> str:
    return archive(request.config.getoption("--tables"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
