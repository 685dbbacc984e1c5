import os
from pathlib import Path

import pytest

from hoopcast import limits
from hoopcast.session import LOCAL_JVM_OPTIONS, build_session, local_settings
from hoopcast.sources.storage import Folder
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # Tests run many small jobs concurrently. Tables this small need few partitions, and the JVM's
    # optimising JIT compiler costs more time than it saves.
    overrides = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "2",
        "spark.driver.extraJavaOptions": f"{LOCAL_JVM_OPTIONS} -XX:TieredStopAtLevel=1",
    }
    session = build_session(local_settings(cores=4) | overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session with no broadcast joins, a low hot-key threshold and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_ROWS.setting, 0)
    session.conf.set(limits.HOT_KEY_ROWS.setting, 12)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def out(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))
