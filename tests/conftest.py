import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from copydesk import Store, build_session
from copydesk.queries.index import discover_queries
from tests.portals import (
    generate_messy_tables,
    build_worked_example_tables,
    write_portal,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST, far from the newsroom's, to expose accidental timestamp conversions.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_portal():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_portal():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_portal(tmp_path_factory):
    return write_portal(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def example_portal(tmp_path_factory):
    return write_portal(
        tmp_path_factory.mktemp("example"), build_worked_example_tables()
    )


@pytest.fixture(scope="session")
def empty_portal(tmp_path_factory):
    return write_portal(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def query_results(request, spark):
    """Provide a future for each query `name` and `portal` that the module's selected tests are parametrized with.

    Planning time dominates queries this small, so several run concurrently.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, folder):
        return discover_queries()[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["portal"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["portal"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
