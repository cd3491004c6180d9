import os

import pytest

from tests.awkward_tables import generate_edge_case_rows
from tests.support import write_tables
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with task retries, using a DST time zone to expose any dependence on the session zone."""
    spark_conf = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-Xmn384m -XX:+UseParallelGC -XX:ReservedCodeCacheSize=400m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillroll-tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_sample():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_source(request):
    """Parametrise a test over the realistic, edge-case and empty source tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows as source tables. Omitted tables are empty and omitted columns are null."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
