import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from deskwatch.operators.hot_groups import MIN_SLICE_ROWS_SETTING
from deskwatch.session import build_session
from deskwatch.sources.files import Location
from deskwatch.sources.warehouse import Warehouse
from tests.support.awkward import write_edge_case_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.checkpoint.dir": str(folder / "shared"),
        # Use time zones far from UTC, one with DST, to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.extraJavaOptions": "-Duser.timezone=Asia/Kolkata -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
    }
    session = build_session("deskwatch tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def given_tables() -> Path:
    """Return the folder containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return folder


@pytest.fixture(params=["given", "awkward"])
def data_dir(request, given_tables, awkward_tables) -> Path:
    """Parametrize a test over the largest sample dataset and the edge-case tables."""
    return given_tables / "sf0.1" if request.param == "given" else awkward_tables


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark session setting for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def sliced(configure) -> None:
    """Lower the minimum slice size so that groups of a few dozen rows are treated as skewed."""
    configure(MIN_SLICE_ROWS_SETTING, 5)


@pytest.fixture(params=["whole", "sliced"])
def whole_or_sliced(request) -> None:
    if request.param == "sliced":
        request.getfixturevalue("sliced")


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def warehouse(folder) -> Warehouse:
    empty_warehouse = Warehouse(folder / "warehouse")
    empty_warehouse.prepare()
    return empty_warehouse
