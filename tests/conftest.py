import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="callspark-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("callspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir")
    return tempfile.mkdtemp(prefix="case-", dir=root)
