"""Shared Spark session and warehouse fixtures."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loanloom import build_session
from tests.hostile import generate_adversarial_tables
from tests.rows import write_warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Some tests read stage metrics, and Spark retains only 1,000 stages by default.
            "spark.ui.retainedStages": "1000000",
            # Use a large UTC offset to expose any time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Override a session config value for the duration of one test."""
    with ExitStack() as cleanup:

        def set_conf(name: str, value: str, session: SparkSession = spark) -> None:
            cleanup.callback(session.conf.set, name, session.conf.get(name))
            session.conf.set(name, value)

        yield set_conf


@pytest.fixture(scope="session")
def cluster(spark: SparkSession) -> SparkSession:
    """Return a session that mimics large-table plans by disabling auto broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample warehouses ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples: Path) -> Path:
    return samples / "sf0.01"


@pytest.fixture(scope="session")
def hostile(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_warehouse(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture
def warehouse(tmp_path: Path) -> Callable[..., Path]:
    """Return a function that adds rows, by table name, to a per-test warehouse and returns its folder."""
    return lambda **tables: write_warehouse(tmp_path / "warehouse", **tables)


@pytest.fixture
def target(tmp_path: Path) -> Path:
    return tmp_path / "target"
