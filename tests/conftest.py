import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from statewright.session import configure


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="statewright-test-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("statewright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    configure(s, os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="statewright-run-")
