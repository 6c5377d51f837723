import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from landfall.location import Location
from tests.awkward_data import write_edge_case_folder
from tests.support import large_input_paths, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone has a DST change in the data; results must not be affected."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark):
    with large_input_paths(spark):
        yield


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


class _DataDirs(dict):
    """Resolve sample data paths lazily, so only tests that use them require TEST_DATA_DIR."""

    def __missing__(self, name: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the edge-case, empty and sample data directories, keyed by name."""
    return _DataDirs(
        awkward=write_edge_case_folder(tmp_path_factory.mktemp("awkward")),
        empty=write_data_folder(tmp_path_factory.mktemp("empty")),
    )
