"""Shared fixtures: the Spark session and the input tables for query tests."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from locusflow.runtime.session import create_session
from locusflow.sources.schemas import INPUT_SCHEMAS
from tests.naive.values import Tables
from tests.odd_tables import generate_edge_case_tables
from tests.query_runs import QueryRuns


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder of TEST_DATA_DIR, not on sf0.001 plus made-up rows",
    )
    parser.addoption(
        "--odd-seed", type=int, default=7, help="the seed of the made-up rows"
    )


@pytest.fixture(scope="session")
def event_log(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(event_log):
    settings = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_log),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        # Make the status tracker report each task as soon as it starts.
        "spark.ui.liveUpdate.period": "0",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        # Disable the C2 JIT compiler; it is not worth the overhead on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def spark_with(spark):
    """Return a factory for sessions with custom SQL settings, isolated from the shared session."""

    def create_configured_session(settings):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return create_configured_session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, data_folder, tmp_path_factory):
    if dataset_name := request.config.getoption("--tables", None):
        return Tables(str(data_folder / dataset_name))
    folder = tmp_path_factory.mktemp("tables")
    edge_cases = generate_edge_case_tables(request.config.getoption("--odd-seed", 7))
    for name in INPUT_SCHEMAS:
        base_table = pq.read_table(data_folder / "sf0.001" / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(edge_cases[name], base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, edge_case_table]), folder / f"{name}.parquet"
        )
    return Tables(str(folder))


@pytest.fixture(scope="session")
def results(request, spark, tables):
    """Provide query results on ``tables``, eagerly starting the queries that selected tests use."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    with QueryRuns(spark, tables.folder) as runs:
        for query in (params["query"] for params in test_params if "query" in params):
            runs.start(query)
        yield runs
