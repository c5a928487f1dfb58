import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import Row

from tests.dirty_feeds import generate_dirty_feeds
from tiffin.plans.warehouse import Warehouse
from tiffin.session import build_session


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[Row]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            # Use a time zone with DST to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_folder(data_root, tmp_path_factory) -> str:
    """Return a directory with the smallest sample tables plus ties, boundary values and invalid records."""
    return generate_dirty_feeds(seed=1).write(
        tmp_path_factory.mktemp("dirty"), on_top_of=data_root / "sf0.001"
    )


@pytest.fixture(scope="module")
def running_queries(request, spark, dirty_folder):
    """Run the ``query`` of each selected test in the module concurrently, since none saturates the cores."""

    def run_query(query) -> QueryResult:
        df = query(spark, dirty_folder)
        return QueryResult(df.columns, df.collect())

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        query: pool.submit(run_query, query)
        for query in (test.callspec.params["query"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query) -> QueryResult:
    """Return the result of running the test's ``query`` parameter on the dirty input."""
    return running_queries[query].result()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
