import os

import pytest

from fareloom.session import build_session
from tests.samples import make_edge_case_tables, write_data_dir

# The JVM's optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "fareloom-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            # Use a time zone with daylight saving time to expose unintended wall-clock shifts.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings and restore them after the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lookup_csv(tmp_path):
    """A synthetic lookup CSV with CRLF line endings, with zone 2 duplicated and zone 5 missing."""
    lines = [
        "LocationID,Borough,Zone",
        "1,North,Quay",
        "2,N/A,Hill",
        '2,South,"Hill, Upper"',
    ]
    path = tmp_path / "lookup.csv"
    path.write_bytes("\r\n".join([*lines, "3,South,Dock", "4,South,Park", ""]).encode())
    return str(path)
