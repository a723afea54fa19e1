import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from cohortwise import limits
from cohortwise.session import build_session, local_settings
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = local_settings(cores=4, memory="4g") | {
        "spark.sql.shuffle.partitions": "2",
        # Fail tests on codegen compilation errors, which would otherwise only slow a job down.
        "spark.sql.codegen.fallback": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables, such as sf0.001.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture
def set_limit(spark) -> Iterator[Callable[[limits.Limit, int], None]]:
    """Override a size limit for one test."""
    overridden_limits = []

    def override_limit(limit: limits.Limit, value: int) -> None:
        overridden_limits.append(limit)
        spark.conf.set(limit.setting, str(value))

    yield override_limit
    for limit in overridden_limits:
        spark.conf.unset(limit.setting)


@pytest.fixture
def as_if_large(set_limit) -> None:
    """Lower the size limits so that small tables exercise the large-table code paths."""
    set_limit(limits.GROUP_ROWS, 25)
    set_limit(limits.SUMMARY_ROWS, 5)
    set_limit(limits.BROADCAST_BYTES, 0)
    set_limit(limits.CENTROID_BYTES, 0)
    set_limit(limits.BLOCK_ROWS, 50)
