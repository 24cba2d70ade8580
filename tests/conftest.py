import os
from pathlib import Path

import pytest

from lexloom.runtime.session import build_session
from tests.brute.collection import Collection
from tests.odd_tables import make_edge_case_tables, write_tables

# Results must not depend on the session time zone or the JVM locale.
NON_DEFAULT_TIME_ZONE = "Asia/Kathmandu"
TURKISH_LOCALE_JVM_OPTIONS = "-Duser.language=tr -Duser.country=TR"

# Test jobs are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.sql.session.timeZone": NON_DEFAULT_TIME_ZONE,
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": f"{TURKISH_LOCALE_JVM_OPTIONS} {FAST_STARTUP_JVM_OPTIONS}",
    }
    # Allow one retry per task, so failed tasks are retried as they would be on a cluster.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def odd(odd_dir):
    return Collection(odd_dir)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def folder(tmp_path):
    """Return a temporary output path that does not exist yet."""
    return str(tmp_path / "out")
