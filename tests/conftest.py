import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tracemill-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tracemill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", work + "/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work + "/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tracemill-case-")
