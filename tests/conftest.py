import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from callyield.operators import ordered
from callyield.storage.database import Database, DatabaseStore
from callyield.storage.stores import ParquetStore, Store
from tests.awkward_tables import build_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. Its half-hour UTC offset exposes any time zone dependence."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tables_root) -> str:
    """Generated campaign data: about 30,000 records and 9,000 messages."""
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small edge-case tables with nulls, ties, boundary values and malformed input."""
    folder = tmp_path_factory.mktemp("awkward")
    for name, table in build_edge_case_tables().items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name, table in build_edge_case_tables().items():
        pq.write_table(table.slice(0, 0), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["files", "database"])
def store(request, spark, tmp_path) -> Store:
    if request.param == "database":
        embedded_db = Database.embedded(spark)
        return DatabaseStore(
            Database(spark, embedded_db.url, embedded_db.options, indexed=True)
        )
    return ParquetStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config values, which are unset after the test."""
    overridden_keys = set()

    def set_conf(overrides: dict) -> None:
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(autouse=True)
def many_key_ranges(monkeypatch):
    """Split even small tables into many key ranges so that tests exercise range boundaries."""
    monkeypatch.setattr(ordered, "MIN_RANGE_ROWS", 3)
