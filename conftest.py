"""Shared fixtures for the Spark session and the input datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from tallyframe.runtime import MIN_TASK_ROWS_KEY, SESSION_SETTINGS

pytest.register_assert_rewrite("tests.support", "tests.laws")

# Keep small inputs spread across many partitions and disable automatic broadcast joins.
LARGE_SCALE_SPARK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_TASK_ROWS_KEY: "1",
}
# On inputs this small, the optimising JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward,empty",
        help="the table sets to run the queries on: folders in TEST_DATA_DIR, 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session with a non-UTC time zone to expose time zone dependencies.

    Failed tasks are retried once to mimic a cluster. Query plans are validated at each
    checkpoint, because checkpointing truncates the lineage visible in the final plan.
    """
    builder = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    from tests.support import checking_checkpoints

    with checking_checkpoints(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, spark, tmp_path_factory):
    """Return one set of input tables. The edge-case set uses large-scale query plans."""
    from tests.awkward_tables import make_edge_case_rows
    from tests.support import InputTables

    if request.param == "empty":
        return InputTables.build(spark, tmp_path_factory.mktemp("empty"))
    if request.param == "awkward":
        session = spark.newSession()
        for key, value in LARGE_SCALE_SPARK_CONF.items():
            session.conf.set(key, value)
        return InputTables.build(
            session, tmp_path_factory.mktemp("awkward"), **make_edge_case_rows()
        )
    return InputTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_at_scale(configure):
    """Make Spark use large-scale query plans for this test's small inputs."""
    for key, value in LARGE_SCALE_SPARK_CONF.items():
        configure(key, value)
