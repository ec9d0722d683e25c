import os

import pytest

from tallyfold.operators.skew import BROADCAST_LIMIT_SETTING
from tallyfold.session import start_session
from tests import odd_rows
from tests.dataset import Dataset


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the jobs on this folder under TEST_DATA_DIR instead of the odd rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a session in a time zone with daylight saving time, to catch results that depend on the zone."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Test inputs are too small to benefit from the optimizing JIT compiler or large memory pages.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data(request, tmp_path_factory) -> Dataset:
    """Return the smallest dataset plus the handwritten edge-case rows, unless ``--tables`` selects another."""
    data_root = os.environ["TEST_DATA_DIR"]
    if tables_dir := request.config.getoption("--tables", None):
        return Dataset(os.path.join(data_root, tables_dir))
    return Dataset.build(
        tmp_path_factory.mktemp("tables"), odd_rows.TABLES, base=f"{data_root}/sf0.001"
    )


@pytest.fixture
def make_data(tmp_path):
    """Return a factory that builds a dataset from a test's own rows. Unspecified tables are empty."""
    return lambda **tables: Dataset.build(tmp_path / "tables", tables)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def set_conf(key: str, value) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def fetched(spark, monkeypatch) -> list[list[str]]:
    """Record the input files of each DataFrame collected to the driver during a test. Cached results have none."""
    df_class, input_files = type(spark.range(0)), []
    for method_name in ("collect", "toLocalIterator"):

        def spy(df, original_method=getattr(df_class, method_name)):
            input_files.append(df.inputFiles())
            return original_method(df)

        monkeypatch.setattr(df_class, method_name, spy)
    return input_files


@pytest.fixture
def no_broadcast(configure):
    """Disable broadcast joins by treating every lookup table as too large."""
    configure(BROADCAST_LIMIT_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
