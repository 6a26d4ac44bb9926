import os
from pathlib import Path

import pytest

from eddyline.session import build_session
from eddyline.sources.feeds import SCHEMAS
from tests.odd_feeds import EdgeCaseFeeds
from tests.support import LARGE_INPUT_CONF, add_file, settings


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        "eddyline-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write each edge-case feed shuffled across three files so tests cannot rely on row order."""
    directory = tmp_path_factory.mktemp("odd")
    for feed in SCHEMAS:
        feeds = EdgeCaseFeeds()
        rows = list(getattr(feeds, feed)())
        feeds.random.shuffle(rows)
        for part in range(3):
            add_file(directory, feed, rows[part::3])
    return str(directory)
