import os
from pathlib import Path

import pytest

from paystrata.operators.ordered import SLICE_ROWS_SETTING
from paystrata.plans.warehouse import Warehouse
from paystrata.session import build_session
from tests import awkward, example


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving. No result may depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_slices(spark):
    """Force ordered scans to split even small groups into many slices."""
    spark.conf.set(SLICE_ROWS_SETTING, "7")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def example_roots(spark, tmp_path_factory) -> example.WarehouseRoots:
    return example.build_warehouses(spark, tmp_path_factory.mktemp("example"))


@pytest.fixture
def staged_example(spark, example_roots, tmp_path) -> Warehouse:
    """Return a warehouse with the example data in the staging and dimension tables."""
    return example.copy_warehouse(spark, example_roots.staged, tmp_path / "staged")


@pytest.fixture
def loaded_example(spark, example_roots, tmp_path) -> Warehouse:
    """Return a warehouse with the example data loaded into all layers."""
    return example.copy_warehouse(spark, example_roots.loaded, tmp_path / "loaded")
