"""Shared Spark session and input table directory fixtures."""

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.support import sample_tables_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("hitboard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_limit(spark):
    """Override a size threshold for one test, so small inputs exercise the plan for large inputs."""
    overridden_keys = []

    def override_limit(limit, value):
        overridden_keys.append(limit.key)
        spark.conf.set(limit.key, str(value))

    yield override_limit
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins for one test."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def small_tables():
    return sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def large_tables():
    return sample_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), **made_up.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_tables", "small_tables"])
def tables(request):
    return request.getfixturevalue(request.param)
