import os
import sys
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

# Collected timestamps are rendered in the process time zone; pin it to UTC
# so expected values can be written as naive UTC datetimes.
os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="millrace-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("millrace-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=[SMALL, ODD], ids=["sf0.001", "odd"])
def folder(request):
    return request.param
