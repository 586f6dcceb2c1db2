"""Shared fixtures: the Spark session, landing directories and cached query results."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support.awkward import write_edge_case_landing
from tests.support.builders import write_landing
from tests.support.plans import plan_recorder
from tickframe.catalog import get_all_queries
from tickframe.runtime import CHECKPOINT_DIR_SETTING
from tickframe.session import build_session
from tickframe.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return a landing directory with realistic data volume and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Return a landing directory with many edge cases."""
    return write_edge_case_landing(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Return a landing directory with empty tables."""
    return write_landing(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the non-empty landing directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def runs() -> dict[tuple[str, str], Future]:
    """Cache results and plans by (query, directory), so each pair runs once per session."""
    return {}


@pytest.fixture(scope="module")
def running(request, spark, runs):
    """Run the queries for a module's selected tests concurrently, as each is latency-bound."""
    queries = get_all_queries()

    def run_query(name: str, folder: str) -> tuple[pa.Table, str]:
        result_df, plans = record_plans(queries[name], folder)
        return result_df.toArrow(), plans

    with plan_recorder(spark) as record_plans, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        for test in request.session.items:
            if test.module is request.module and "running" in test.fixturenames:
                name, folder = (test.callspec.params[key] for key in ("name", "folder"))
                if (key := (name, request.getfixturevalue(folder))) not in runs:
                    runs[key] = pool.submit(run_query, *key)
    return runs


@pytest.fixture
def result(running, name, folder) -> pa.Table:
    """Return the result of running the query ``name`` on ``folder``."""
    return running[name, folder].result()[0]


@pytest.fixture
def plans(running, name, folder) -> str:
    """Return the physical plans of the query's result and of every intermediate table it writes."""
    return running[name, folder].result()[1]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
