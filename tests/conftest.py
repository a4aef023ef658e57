"""Shared fixtures for the Spark session and input tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import odd_chain
from tests.support import write_tables
from tillcast.operators import backtests
from tillcast.operators.learners import BoostedTrees
from tillcast.sources.tables import read_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to check that results do not depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def start_cases(request):
    """Run the slow part of a parametrized test concurrently for all selected cases.

    Query planning dominates the runtime of small Spark jobs, so running them concurrently saves minutes.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(test_func, run_case):
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test_func
        ]
        futures = {
            frozenset(case.items()): pool.submit(run_case, **case) for case in cases
        }
        return lambda **case: futures[frozenset(case.items())].result()

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of a small retail chain dataset with a realistic history."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a retail chain dataset covering the edge cases the schemas allow, and return its directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_chain.make_input_tables())


@pytest.fixture(scope="session")
def sample_data(spark, sample_dir):
    return backtests.prepare_modelling_data(
        *read_tables(spark, sample_dir, "store_days", "store_master")
    )


@pytest.fixture(scope="session")
def odd_data(spark, odd_dir):
    return backtests.prepare_modelling_data(
        *read_tables(spark, odd_dir, "store_days", "store_master")
    )


@pytest.fixture(scope="session")
def odd_model(odd_data):
    return odd_data.fit(BoostedTrees(trees=3, max_depth=5, learning_rate=0.5))


@pytest.fixture(scope="session")
def odd_model_dir(spark, odd_model, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    odd_model.save(spark, model_dir)
    return model_dir
