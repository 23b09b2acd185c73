import os

import pytest

from basketwise.session import BROADCAST_BYTES_SETTING, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # With thousands of tiny jobs, fast JIT compilation matters more than fully optimized code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Use four cores and allow one retry per task to mimic a cluster.
    session = create_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def setting(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(setting):
    """Disable broadcasting to exercise the code path for large tables."""
    setting(BROADCAST_BYTES_SETTING, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["broadcast", "partitioned"])
def either_way(request):
    """Run a test with both the broadcast and partitioned code paths."""
    if request.param == "partitioned":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def sample_dir(request):
    """Run a test on both realistic and handcrafted edge-case tables."""
    return request.getfixturevalue(request.param)
