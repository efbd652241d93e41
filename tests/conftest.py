import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("fleetflow-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetflow-test-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{DATA_DIR}/sf0.01"
