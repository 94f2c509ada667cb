"""Spark session setup, configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on these settings, so the library also runs in a caller-provided session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid generated methods too large for the JVM to JIT-compile, which wide tables can produce.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Monthly runs and iterative jobs repeat their query plans, so keep the compiled code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression is slow for tables this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "registry-lake") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The deployment sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run jobs concurrently and return their results in submission order.

    This avoids leaving the cluster idle while a small table is processed. If one job fails, the
    others still finish before its exception is raised.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
