"""Shared fixtures for the Spark session and test datasets."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from reelsync.sources.table import Table, open_table
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use an unusual UTC offset to expose results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the sample catalogue of 150 films."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample catalogue of 1,500 films."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small catalogue with nulls, duplicates, ties, orphaned links and malformed JSON."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which every input table is empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def written(spark, out_dir):
    """Return a function that reads a job's output table from ``out_dir``."""
    return lambda table_name: open_table(spark, out_dir, table_name).read()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable automatic broadcast joins and AQE coalescing so small inputs stay distributed."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def crash_at(monkeypatch):
    """Return a context manager that injects and expects a failure on the first write to a table."""
    original_write = Table._write

    @contextmanager
    def inject_write_failure(table_name):
        def failing_write(table, *args):
            if table.layout.name == table_name:
                raise OSError("simulated crash")
            original_write(table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(Table, "_write", failing_write)
            yield

    return inject_write_failure
