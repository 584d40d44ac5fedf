import os

import pytest
from pyspark.sql import SparkSession

from drugweave.cli import SPARK_SETTINGS
from drugweave.sources.folders import ensure_checkpoint_dir
from drugweave.sources.listing import WALKED_SCHEMES_CONF
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session)
    return session


@pytest.fixture(autouse=True)
def far_from_utc(spark):
    """Set the session time zone to UTC+14 so that code depending on it fails."""
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")


@pytest.fixture
def no_checkpoint_dir(spark):
    """Unset the checkpoint directory so that the job under test has to configure its own."""
    spark.sparkContext.setCheckpointDir(None)
    yield
    ensure_checkpoint_dir(spark)


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_folder(data_folder):
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium_folder(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["small_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["file", ""], ids=["walked", "indexed"])
def any_listing(spark, request):
    """Run the test in both listing modes: executor-side listing and reading, and Spark's file index and readers."""
    spark.conf.set(WALKED_SCHEMES_CONF, request.param)
    yield
    spark.conf.unset(WALKED_SCHEMES_CONF)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
