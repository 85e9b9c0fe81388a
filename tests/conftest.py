"""Shared fixtures and the ``background`` marker.

A single small Spark job leaves most cores idle, so marked tests are submitted to a thread pool at
session start and reported in collection order. They may use only parametrized arguments,
``any_tables`` and the session-scoped fixtures in this file. Tests that patch or observe global
state run after them.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from formcast.operators.sampling import with_folds
from formcast.session import SPARK_CONF
from tests import made_up

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
NUM_THREADS = 6
OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        # Tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config(map=SPARK_CONF)
        # Unix domain sockets avoid a 40 ms TCP delay on small packets in each Python task.
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone far from UTC to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def _get_test_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_tables():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, small_tables):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), small_tables, made_up.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, small_tables):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), small_tables, {})


@pytest.fixture(scope="session")
def tables_with(tmp_path_factory, small_tables):
    """Return a factory that writes the given rows for each table to a new data directory."""
    return lambda **rows: made_up.write_tables(
        tmp_path_factory.mktemp("few"), small_tables, rows
    )


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def slope(spark):
    """Return synthetic rows in two folds, with a label nearly linear in two differently scaled features."""
    x, y, noise = np.random.default_rng(4).normal(size=(3, 2000))
    columns = dict(
        id=np.arange(2000), x=500 + 90 * x, y=y / 50, label=3 * x - y + noise / 9
    )
    return with_folds(spark.createDataFrame(pa.table(columns)), ["id"], 2)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


def _get_test_params(item) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def pytest_itemcollected(item):
    """Reject background tests that use fixtures defined outside this file.

    A module's own fixtures cannot be resolved when a test from another module starts the session.
    """
    if item.get_closest_marker("background"):
        arg_names = set(inspect.signature(item.function).parameters)
        if unavailable := arg_names.difference(
            _get_test_params(item), globals(), ["tmp_path_factory"]
        ):
            raise pytest.UsageError(
                f"{item.nodeid} needs {sorted(unavailable)} in tests/conftest.py"
            )


def pytest_collection_modifyitems(items):
    def sort_key(item):
        needs_isolation = not {"monkeypatch", "caplog"}.isdisjoint(item.fixturenames)
        return needs_isolation, item.get_closest_marker("background") is not None

    items.sort(key=sort_key)


@pytest.fixture(scope="session", autouse=True)
def background_tests(request, spark, tmp_path_factory):
    def resolve_arg(item, name):
        params = _get_test_params(item)
        if name == "any_tables":
            return request.getfixturevalue(params[name])
        return params[name] if name in params else request.getfixturevalue(name)

    # The base temp directory is created lazily, so create it now to avoid a race between threads.
    tmp_path_factory.getbasetemp()
    pool = ThreadPoolExecutor(NUM_THREADS)
    for item in request.session.items:
        if item.get_closest_marker("background"):
            arg_names = inspect.signature(item.function).parameters
            item.stash[OUTCOME_KEY] = pool.submit(
                item.function, *[resolve_arg(item, n) for n in arg_names]
            )
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True
