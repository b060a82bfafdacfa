import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.__main__ import discover_entry_points
from tallyhouse.session import build_session, materialize
from tallyhouse.sources.lake import Lake
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        # On data this small, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC that observes DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables (sf0.01).",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small tables with many ties, boundary values, hot keys and malformed values."""
    return awkward_data.write(
        awkward_data.tables(seed=1), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of empty tables."""
    return awkward_data.write({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(
        spark, str(tmp_path / "lake"), clock=lambda: datetime(2026, 5, 1, tzinfo=UTC)
    )


@pytest.fixture
def folder(request: pytest.FixtureRequest, tables: str) -> str:
    """Return the data directory from the fixture named by the test's ``tables`` parameter."""
    return request.getfixturevalue(tables)


@pytest.fixture
def result(results: dict[tuple[str, str], Future], name: str, tables: str) -> DataFrame:
    """Return the output of the entry point ``name`` for the test's ``tables`` dataset."""
    return results[name, tables].result()


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the module's selected cases concurrently, since a single query on small data leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in tests
    ]
    queries = discover_entry_points()
    data_dirs = {tables: request.getfixturevalue(tables) for _, tables in cases}

    def run_query(name: str, tables: str) -> DataFrame:
        return materialize(queries[name](spark, data_dirs[tables]))

    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
