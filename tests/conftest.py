import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cardstream-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardstream-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables_small():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def tables_mid():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def tables_odd():
    odd = data_root() / "odd"
    return str(odd) if odd.exists() else None


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cardstream-test-")
