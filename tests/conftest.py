import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import build_edge_case_tables, write_tables
from tests.brute_force import BruteForceReference


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session. Its time zone has a DST gap on 14 March 2021, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def crawl(data_root) -> BruteForceReference:
    return BruteForceReference(str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> BruteForceReference:
    return BruteForceReference(
        write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> BruteForceReference:
    return BruteForceReference(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(params=["awkward", "crawl", "empty"])
def tables(request) -> BruteForceReference:
    """Parametrize a test over each input dataset and its expected results."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a setter for Spark session configs and restore the original values after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def logged_failures(monkeypatch, tmp_path_factory) -> Callable[[], list[str]]:
    """Redirect the executor failure log to a file and return a function that reads its lines in sorted order."""
    path = tmp_path_factory.mktemp("log") / "failures"
    path.touch()

    def write(line: str) -> None:
        with path.open("a", encoding="utf-8") as log:
            log.write(f"{line}\n")

    monkeypatch.setattr("crawlsift.failure_log.write", write)
    return lambda: sorted(path.read_text(encoding="utf-8").splitlines())
