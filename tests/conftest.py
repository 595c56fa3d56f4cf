"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chronofleet.session import BROADCAST_ROWS, TASK_ROWS, build_session
from tests import fleets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "2g",
        # Tests run thousands of tiny plans, so the JVM's optimising JIT costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def touchy_spark(spark: SparkSession) -> SparkSession:
    """A session with low thresholds to force large-data paths, in a half-hour DST time zone."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS, "5")
    session.conf.set(BROADCAST_ROWS, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    return session


@pytest.fixture(params=["spark", "touchy_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test both with and without hot-key splitting."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return fleets.write(tmp_path_factory.mktemp("odd"), **fleets.make_edge_case_fleet())


@pytest.fixture(scope="class")
def side_by_side(request: pytest.FixtureRequest) -> Iterator[Callable]:
    """Run a function concurrently for the ``name`` parameter of each selected test in a class.

    Jobs on small inputs spend most of their time waiting, so this greatly speeds up the suite.
    """
    tests = [
        item
        for item in request.session.items
        if getattr(item, "cls", None) is request.cls
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_all(run_job: Callable[[str], object]) -> dict[str, Future]:
        return {name: pool.submit(run_job, name) for name in names}

    yield submit_all
    pool.shutdown(cancel_futures=True)
