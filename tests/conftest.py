import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.feeds import generate_edge_case_tables, write_feeds
from twinclock.operators.ordered import MAX_GROUP_ROWS
from twinclock.plans.jobs import full_analysis_run
from twinclock.session import build_session
from twinclock.sources.files import Folder
from twinclock.sources.scratch import MAX_BROADCAST_ROWS_KEY

# Force the large-data code paths: split every multi-row group and disable broadcast joins.
TINY_LIMITS = {
    MAX_GROUP_ROWS: 1,
    MAX_BROADCAST_ROWS_KEY: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # On small test data, the optimizing JIT compiler and large memory pages cost more than they save.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        # Use UTC+05:45 to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def recorded() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def recorded_larger() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def built(spark, awkward, tmp_path_factory) -> str:
    """Build the output tables from the edge-case feeds. Tests that modify rows must use a copy."""
    out_dir = str(tmp_path_factory.mktemp("built"))
    full_analysis_run(spark, awkward, out_dir=out_dir)
    return out_dir


@pytest.fixture(scope="module")
def background() -> Iterator[tuple[ThreadPoolExecutor, dict[pytest.Item, Future]]]:
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def overlapped(request, background) -> Callable:
    """Run a check concurrently for all parametrized cases of a test and return this case's result.

    Jobs on small inputs are dominated by query planning, which is single-threaded.
    """
    pool, futures = background

    def run(check: Callable):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(check, **case.callspec.params)
        return futures[request.node].result()

    return run


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    for name, value in TINY_LIMITS.items():
        spark.conf.set(name, value)
    yield
    for name in TINY_LIMITS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def huge_spark(spark) -> SparkSession:
    """Return a separate session with ``TINY_LIMITS`` always applied, for concurrent checks."""
    session = spark.newSession()
    for name, value in TINY_LIMITS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["small", "huge"])
def either_scale(request) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def crash_before_commit() -> Iterator[Callable]:
    """Provide a context manager that fails the n-th table commit after its data is written.

    The context manager asserts that the failure is raised. Concurrent checks pass a directory as
    ``under`` so that only commits below that path are counted.
    """
    original_publish = Folder.publish_text
    countdowns = {}

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        for path_prefix, countdown in list(countdowns.items()):
            is_tracked_commit = name.startswith("_commits") and folder.path.startswith(
                path_prefix
            )
            if is_tracked_commit and next(countdown) == 1:
                raise OSError("simulated crash")
        original_publish(folder, name, text)

    @contextmanager
    def simulate_crash(commit_number: int, under: str = "") -> Iterator[None]:
        countdowns[under] = count(commit_number, -1)
        try:
            with pytest.raises(Exception, match="simulated crash"):
                yield
        finally:
            del countdowns[under]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_crash)
        yield simulate_crash
