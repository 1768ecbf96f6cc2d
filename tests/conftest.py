import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("blightwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding the sf0.001, sf0.01 and sf0.1 feed tables."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """A small copy of the feeds with NULLs, repeated rows and repeated keys."""
    path = data_dir / "odd"
    if not path.exists():
        pytest.skip("no odd-rows copy of the feeds next to the scale folders")
    return str(path)
