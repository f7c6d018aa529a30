from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fairtally.plans.staging import checkpoint
from fairtally.queries import reports
from fairtally.session import build_session
from tests import datasets
from tests.support import LOW_LIMITS_CONF, settings

# Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def pytest_addoption(parser):
    parser.addoption(
        "--sample", help="the folder under TEST_DATA_DIR to test on (sf0.001)"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "fairtally-tests",
        {
            "spark.master": "local[8]",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST exposes accidental casts from TIMESTAMP_NTZ to TIMESTAMP.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(pytestconfig) -> str:
    sample = pytestconfig.getoption("sample", None) or "sf0.001"
    return str(Path(os.environ["TEST_DATA_DIR"]) / sample)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def barren_dir(tmp_path_factory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("barren"), datasets.make_tables_without_valid_rows()
    )


@pytest.fixture(scope="session")
def centerless_dir(tmp_path_factory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("centerless"), datasets.make_tables_without_centers()
    )


@pytest.fixture(params=["sample", "awkward", "barren"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def split_plans(spark):
    """Lower the size limits so that small tables use the query plans meant for large ones."""
    with settings(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(params=["one_step", "split"])
def either_plan(request):
    if request.param == "split":
        request.getfixturevalue("split_plans")


@pytest.fixture(scope="session")
def outcomes(request, spark):
    """Run the reports for all selected cases concurrently, as each mostly waits on small jobs."""

    def run_report(case, input_dir):
        session = spark.newSession()
        with settings(session, LOW_LIMITS_CONF if case.plan == "split" else {}):
            return checkpoint(reports()[case.report](session, input_dir))

    tests = [test for test in request.session.items if "outcome" in test.fixturenames]
    cases = [test.callspec.params["case"] for test in tests]
    with ThreadPoolExecutor(5) as pool:
        return {
            c: pool.submit(run_report, c, request.getfixturevalue(f"{c.data}_dir"))
            for c in cases
        }


@pytest.fixture
def outcome(outcomes, case):
    return outcomes[case].result()


@pytest.fixture
def case_dir(request, case) -> str:
    return request.getfixturevalue(f"{case.data}_dir")
