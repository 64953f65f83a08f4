"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from firmlake import session
from firmlake.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST. Results must not depend on the time zone."""
    return (
        session.builder("firmlake tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample tables, which contain a few thousand documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    """Return the edge-case rows, keyed by table name."""
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake_of(spark, tmp_path):
    """Return a factory that builds a fresh lake from input rows passed by table name."""

    def make_lake(**tables) -> Lake:
        return Lake(
            spark, write_tables(tmp_path / "data", **tables), str(tmp_path / "lake")
        )

    return make_lake
