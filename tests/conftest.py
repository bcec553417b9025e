"""Shared fixtures for the Spark session and test data directories."""

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.small_cup import EDITION, write_cup_csvs
from tests.support import get_sample_data_dir, write_tables
from touchline.cli import main
from touchline.session import session_builder

# The tables are too small for the optimising JIT compiler to pay off.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("touchline-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def cup_warehouse(spark, tmp_path_factory):
    """Build the small cup warehouse through the CLI. Tests must not modify it."""
    input_dir = write_cup_csvs(tmp_path_factory.mktemp("cup"))
    warehouse_dir = str(tmp_path_factory.mktemp("built"))
    manual_data_args = [
        "--fixes",
        f"{input_dir}/fixes.csv",
        "--history",
        f"{input_dir}/history.csv",
    ]
    assert (
        main(
            [
                "build",
                input_dir,
                warehouse_dir,
                "--edition",
                *map(str, EDITION),
                *manual_data_args,
            ]
        )
        == 0
    )
    return warehouse_dir
