"""Fixtures for Spark sessions and for the results of the built-in queries on several datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from fleetwake.plans import all_queries
from fleetwake.session import build_session
from fleetwake.settings import SLICE_SECONDS
from tests.awkward import generate_edge_case_tables, write_tables
from tests.compare import run_reference_sql, to_pandas


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-data code paths, with an unusual slice length and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_SECONDS.key, "47")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


class Fleet:
    """A test dataset that runs queries concurrently, once each, and caches their results and physical plans."""

    def __init__(
        self, name: str, spark: SparkSession, data_dir: str, pool: ThreadPoolExecutor
    ) -> None:
        self.name = name
        self.spark = spark
        self.data_dir = data_dir
        self._pool, self._queries = pool, all_queries()
        self.plans: dict[str, str] = {}
        self._runs: dict[str, Future[pa.Table]] = {}

    def start(self, name: str) -> Future[pa.Table]:
        if name not in self._runs:
            self._runs[name] = self._pool.submit(self._run, name)
        return self._runs[name]

    def result(self, name: str) -> pa.Table:
        return self.start(name).result()

    def frame(self, name: str) -> pd.DataFrame:
        """Return a query's result as a pandas DataFrame."""
        return to_pandas(self.result(name))

    def plain(self, name: str) -> pd.DataFrame:
        """Return the reference SQL result, computed in DuckDB independently of Spark."""
        return to_pandas(run_reference_sql(name, self.data_dir))

    def _run(self, name: str) -> pa.Table:
        df = self._queries[name](self.spark, self.data_dir)
        self.plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return df.toArrow()


@pytest.fixture(scope="session")
def fleets(
    spark: SparkSession,
    shuffling_spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[str, Fleet]]:
    """Provide the recorded, synthetic edge-case and empty datasets, keyed by name."""
    sources = {
        "recorded": (spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")),
        "awkward": (
            shuffling_spark,
            write_tables(
                tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
            ),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: Fleet(name, session, folder, pool)
            for name, (session, folder) in sources.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def head_start(request: pytest.FixtureRequest) -> None:
    """Submit the selected queries up front so that they run in the background during other tests."""
    for item in request.session.items:
        if item.originalname == "test_query":
            request.getfixturevalue("fleets")[item.callspec.params["tables"]].start(
                item.callspec.params["name"]
            )


@pytest.fixture(params=["recorded", "awkward"])
def fleet(request: pytest.FixtureRequest, fleets: dict[str, Fleet]) -> Fleet:
    """Parametrize a test over the non-empty datasets."""
    return fleets[request.param]
