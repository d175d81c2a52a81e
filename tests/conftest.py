"""Shared fixtures for Spark sessions and test datasets."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest
from hypothesis import Phase, settings
from pyspark.sql import SparkSession

from tapewise.schemas import INPUT_SCHEMAS
from tapewise.session import (
    MAX_BROADCAST_BYTES,
    MAX_INLINE_LEVELS,
    MIN_HOT_ROWS,
    REPLAY_LOAD_ROWS,
    build_session,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.tables import write_tables

# Force small tables through the code paths used for very large ones. Results must not depend on these settings.
LARGE_SCALE_SETTINGS = {
    MIN_HOT_ROWS.key: "10",
    MAX_BROADCAST_BYTES.key: "0",
    MAX_INLINE_LEVELS.key: "2",
    REPLAY_LOAD_ROWS.key: "400",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/St_Johns",
}

MAX_CONCURRENT_QUERIES = 6

# The tests run many short queries, which are best served by the JVM's C1 JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Each Hypothesis example runs a Spark job, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark", max_examples=25, deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@dataclass(frozen=True)
class Scenario:
    spark: SparkSession
    data_dir: str


@dataclass(frozen=True)
class QueryResult:
    """The output of a query run against the tables in ``data_dir``."""

    table: pa.Table
    data_dir: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={tmp_path_factory.mktemp('derby')}",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("tests", "local[*, 2]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale_spark(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in LARGE_SCALE_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "large_scale_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def scenarios(
    spark, large_scale_spark, sample_dir, awkward_dir, tmp_path_factory
) -> dict[str, Scenario]:
    return {
        "sample": Scenario(spark, sample_dir),
        "awkward": Scenario(spark, awkward_dir),
        "large_scale": Scenario(large_scale_spark, awkward_dir),
        "empty": Scenario(
            spark,
            write_tables(
                tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
            ),
        ),
    }


@pytest.fixture(scope="session")
def started_queries(
    request: pytest.FixtureRequest, scenarios: dict[str, Scenario]
) -> Iterator[dict[str, Future]]:
    """Submit the queries of all selected tests to a thread pool, since a single query leaves most cores idle."""

    def run_query(query, scenario: Scenario) -> QueryResult:
        return QueryResult(
            query(scenario.spark, scenario.data_dir).toArrow(), scenario.data_dir
        )

    params = {
        test.nodeid: test.callspec.params
        for test in request.session.items
        if "outcome" in test.fixturenames
    }
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        nodeid: pool.submit(run_query, args["query"], scenarios[args["outcome"]])
        for nodeid, args in params.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["sample", "awkward", "large_scale", "empty"])
def outcome(
    request: pytest.FixtureRequest, query, started_queries: dict[str, Future]
) -> QueryResult:
    """Return the result of the test's ``query``, parametrized by scenario."""
    return started_queries.pop(request.node.nodeid).result()
