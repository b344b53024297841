import os

import pytest
from pyspark.sql import SparkSession

from holdfast.operators.skew import MAX_BROADCAST_BYTES, MIN_HOT_ROWS
from holdfast.sources.key_index import BUCKETS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a non-UTC time zone to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def as_if_large(spark):
    """Force large-data query plans on small inputs: split hot keys and disable broadcast joins."""
    settings = {
        MIN_HOT_ROWS[0]: "1",
        MAX_BROADCAST_BYTES[0]: "-1",
        BUCKETS[0]: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small_plan", "large_plan"])
def either_plan(request):
    if request.param == "large_plan":
        request.getfixturevalue("as_if_large")
