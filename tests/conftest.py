import os
from pathlib import Path

import pytest

from creditloom import TableStore, build_session
from creditloom.sources.ranges import KEYS_PER_RANGE_CONFIG_KEY
from tests.hostile import generate_adversarial_tables
from tests.session import settings
from tests.sources import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a deliberately non-UTC time zone, since results must not depend on it."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("metastore")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def hostile() -> dict[str, list[dict]]:
    return generate_adversarial_tables(seed=1)


@pytest.fixture(scope="session")
def hostile_dir(hostile, tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("hostile"), **hostile)


@pytest.fixture(scope="session")
def scattered_dir(hostile, tmp_path_factory) -> str:
    """Write the adversarial dataset with four files per table, so that partial results have to be merged."""
    return write_source(tmp_path_factory.mktemp("scattered"), files=4, **hostile)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path_factory):
    """Return a factory that writes each table's rows to a new source directory."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def without_auto_broadcast(spark):
    """Disable auto-broadcast so that small tables use the same salted shuffle joins as large ones."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def small_ranges(spark):
    """Reduce the key range size so that small tables span multiple ranges, as large ones do."""
    spark.conf.set(KEYS_PER_RANGE_CONFIG_KEY, "20")
    yield
    spark.conf.unset(KEYS_PER_RANGE_CONFIG_KEY)
