import contextlib
import logging
import os
from pathlib import Path

import pytest

from tablewright.runtime import create_local_dataframe
from tablewright.session import build_session
from tablewright.sources import files
from tablewright.streaming.sinks import Destination
from tests.feeds import FileFeed
from tests.odd_tables import write_edge_case_tables

BUILT = "built"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"a folder under TEST_DATA_DIR to run the jobs on, or '{BUILT}' for the odd tables that the tests build",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        folders = metafunc.config.getoption("tables", None) or ["sf0.01", BUILT]
        metafunc.parametrize("data_dir", folders, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Start outside the checkout so that Python workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("executors")):
        session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if request.param == BUILT:
        return str(write_edge_case_tables(tmp_path_factory.mktemp("tables")))
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins so that operators use their large-table code paths."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def reports(caplog):
    """Capture the library's logs at INFO level and above."""
    caplog.set_level(logging.INFO, logger="tablewright")
    return caplog


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def feed(spark, tmp_path):
    return FileFeed(spark, tmp_path / "in")


@pytest.fixture
def to(spark, tmp_path):
    return Destination.named_after(spark, "captured", f"{tmp_path}/out")


@pytest.fixture
def stop(monkeypatch):
    """Inject one failure, just before the n-th call of a file operation whose first path contains a substring."""

    def inject_failure(operation, nth, path_contains=""):
        original = getattr(files, operation)
        matched_paths = []

        def fail_on_nth_call(spark, path, *args):
            matched_paths.extend([path] * (path_contains in path))
            if len(matched_paths) == nth and path_contains in path:
                raise OSError("stopped")
            return original(spark, path, *args)

        monkeypatch.setattr(files, operation, fail_on_nth_call)

    return inject_failure
