import os
from pathlib import Path

import pytest

from fenceline.registry import QUERIES
from fenceline.runtime.session import build_session
from fenceline.storage.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.support import collect_sorted_rows, write_tables


def samples(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Disable the optimizing JIT compiler: it costs more than it saves on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The sample logs span this time zone's DST transition, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the data directory with one month of typical logs."""
    return samples("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the data directory with ten times as many logs as sample_dir, for statistical tests."""
    return samples("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a data directory of small tables with many ties, boundary cases and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Provide a function that runs a named query on the given table rows and returns the sorted result."""

    def run_query(query_name, **rows_by_table):
        return collect_sorted_rows(
            QUERIES[query_name](
                spark,
                write_tables(tmp_path_factory.mktemp(query_name), **rows_by_table),
            )
        )

    return run_query


@pytest.fixture
def lake(spark, tmp_path, request):
    return Lake(
        spark, str(tmp_path / "lake"), database=f"lake_{abs(hash(request.node.nodeid))}"
    )
