"""Shared fixtures for the Spark session, test datasets and job results."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from registry_lake import Lake
from registry_lake.jobs import JOBS
from registry_lake.session import session_builder
from tests import samples

# Disable the optimising JIT compiler, whose overhead outweighs its benefit on small inputs.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        # Use a non-UTC time zone to verify that results do not depend on it.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def folder(tmp_path_factory):
    """Resolve a dataset name (``awkward``, ``empty`` or a scale like ``sf0.01``) to its path."""

    @cache
    def get_data_dir(tables: str) -> str:
        if tables not in ("awkward", "empty"):
            return str(Path(os.environ["TEST_DATA_DIR"], tables))
        rows_by_table = samples.make_edge_case_tables() if tables == "awkward" else {}
        return samples.write_tables(tmp_path_factory.mktemp(tables), **rows_by_table)

    return get_data_dir


@pytest.fixture(scope="session")
def results(request, spark, folder, tmp_path_factory):
    """Concurrently run every ``(job, tables)`` combination that the selected tests need.

    On small tables, a job's runtime is dominated by single-threaded query planning. Jobs whose
    tests use ``second_result`` persist their tables to a lake and run against that lake twice.
    """
    pool = ThreadPoolExecutor(5)

    def get_job_params(fixture_name: str) -> list[tuple[str, str]]:
        items = (
            item for item in request.session.items if fixture_name in item.fixturenames
        )
        return [
            (item.callspec.params["job"], item.callspec.params["tables"])
            for item in items
        ]

    @cache
    def submit(job: str, tables: str):
        dirs, n_runs = [folder(tables)], 1
        if (job, tables) in rerun_params:
            dirs, n_runs = [*dirs, str(tmp_path_factory.mktemp("lake"))], 2
        return pool.submit(
            lambda: [JOBS[job](spark, *dirs).toArrow() for _ in range(n_runs)]
        )

    rerun_params = set(get_job_params("second_result"))
    for job, tables in get_job_params("result"):
        submit(job, tables)
    yield submit
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, job, tables):
    """Return the output of ``job`` on ``tables`` as an Arrow table."""
    return results(job, tables).result()[0]


@pytest.fixture
def second_result(results, job, tables):
    """Return the output of rerunning ``job`` against the lake written by its first run."""
    return results(job, tables).result()[1]
