import os
from pathlib import Path

import pytest

from mapwright.session import build_session
from tests.support.odd_tables import write_edge_case_tables
from tests.support.planar import Planar
from tests.support.plans import install_plan_checks
from tests.support.tables import Tables

BUILT = "built"


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        action="append",
        help=f"a folder under TEST_DATA_DIR to check the jobs on, or '{BUILT}'; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        marks = metafunc.definition.iter_markers("also_on")
        default_datasets = [BUILT, *(name for mark in marks for name in mark.args)]
        datasets = metafunc.config.getoption("--data-set", None) or default_datasets
        metafunc.parametrize("tables", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite's many small jobs run faster with the JVM limited to the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def only_plans_that_scale():
    """Check every query plan for Cartesian joins before a test executes or writes it."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        install_plan_checks(monkeypatch)
        yield


@pytest.fixture(scope="session")
def planar(spark):
    return Planar(spark)


@pytest.fixture(scope="session")
def built_tables(planar, tmp_path_factory):
    """Generate small input tables that cover edge cases."""
    data_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_dir)
    return Tables(data_dir, planar)


@pytest.fixture(scope="session")
def tables(request, planar):
    if request.param == BUILT:
        return request.getfixturevalue("built_tables")
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds the sample data sets.")
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / request.param, planar)
