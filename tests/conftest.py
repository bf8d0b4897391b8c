import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import collect_records
from wakemap.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST and a half-hour offset, to expose time-zone-dependent results."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The JVM's optimizing JIT compiler costs more than it saves on hundreds of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("tests", spark_conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample dataset {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def run_ahead(spark):
    """Yield a function that runs ``(query, folder)`` pairs concurrently and returns a blocking result getter.

    Small queries are dominated by single-threaded planning, so this makes the suite several times faster.
    """
    pool = ThreadPoolExecutor(min(os.cpu_count(), 6))

    def run_query(query, folder: str) -> list[dict]:
        return collect_records(query(spark, folder))

    def submit_queries(pairs):
        futures = {pair: pool.submit(run_query, *pair) for pair in pairs}
        return lambda query, folder: futures[query, folder].result()

    yield submit_queries
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def answer(request, run_ahead):
    """Return a query result getter. All tests in the module must be parametrized by ``query`` and ``folder_name``."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return run_ahead(
        [
            (case["query"], request.getfixturevalue(case["folder_name"]))
            for case in cases
        ]
    )
