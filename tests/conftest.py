import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from spreadloom.session import build_session
from spreadloom.sources.workspace import Workspace
from tests.odd_tables import write_edge_case_tables
from tests.statements import QUERIES


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def tables(request):
    """Parametrize a test over the sample and edge-case input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def query_results(request, spark):
    """Submit each query named in a ``query_name`` parameter; yield futures by name and directory.

    Small Spark jobs spend most of their time waiting, so these run concurrently with the other
    tests, in a separate session.
    """
    session = spark.newSession()
    pool = ThreadPoolExecutor(3)
    futures = {}

    def run_query(name, data_dir):
        return QUERIES[name](session, data_dir).toArrow()

    for item in request.session.items:
        if "query_name" in item.fixturenames:
            params = item.callspec.params
            if params["tables"] == "sample_dir" and "TEST_DATA_DIR" not in os.environ:
                continue
            key = params["query_name"], request.getfixturevalue(params["tables"])
            futures[key] = pool.submit(run_query, *key)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))
