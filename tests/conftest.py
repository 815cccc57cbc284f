import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from widecell.session import tune


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    """The small scale the query tests run at."""
    return os.path.join(data_dir, os.environ.get("TEST_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="widecell-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("widecell-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    tune(session)
    yield session
    session.stop()
