"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tagmill.operators.distribution import BROADCAST_BYTES_SETTING
from tagmill.operators.slicing import SLICE_ROWS_SETTING
from tagmill.session import build_session, session_settings
from tests import odd_rows
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.default.parallelism": "2",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "3",
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the sample data directory: two days of typical plant traffic plus prior history."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def degraded_dir(data_dir) -> str:
    """Return the directory of sample data with injected nulls and duplicate rows and keys."""
    path = os.path.join(os.path.dirname(data_dir), "odd")
    if not os.path.isdir(path):
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return path


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case datasets from ``odd_rows`` to a temporary directory and return it."""
    path = tmp_path_factory.mktemp("odd")
    for dataset, rows in odd_rows.DATASETS.items():
        write_dataset(path, dataset, rows)
    return str(path)


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force small inputs through the large-scale code paths: sliced groups and shuffle joins."""
    low_thresholds = {
        SLICE_ROWS_SETTING: "16",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, low_thresholds):
        yield


@pytest.fixture(params=["ordinary", "odd_with_hot_keys"])
def any_dir(request) -> str:
    """Run a test on the sample data, then on the edge-case data with ``as_if_huge`` applied."""
    if request.param == "ordinary":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("odd_dir")
